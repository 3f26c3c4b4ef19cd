"""Order-insensitive comparison of a Spark result with reference rows."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating, float)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    try:
        if v is not None and not isinstance(v, (str, bytes)) and pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_pandas(pdf):
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same_rows(actual, expected):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    a, e = sorted(actual, key=key), sorted(expected, key=key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert all(_same(p, q) for p, q in zip(x, y)) and len(x) == len(y), f"{x} != {y}"
