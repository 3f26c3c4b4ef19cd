"""Exact percentiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not hold for a full column at scale. Here an
approximate sketch (``percentile_approx``) brackets each wanted rank, and a
counting pass checks the brackets; one that the sketch missed is widened to the
column's extremes. Within the brackets, rows are counted per distinct value, and
a distributed running total of these counts locates the ranks, however many
values a bracket holds and however often one repeats. The result is the exact
order statistic, interpolated linearly between closest ranks (position
p x (n - 1), from 0), as in NumPy's default and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ranking import with_running_total

DEFAULT_ACCURACY = 20_000


@dataclass
class _Bracket:
    """Values of one column in [lo, hi], holding the wanted ranks ``ranks``."""

    column: str
    ranks: list[int]
    lo: float
    hi: float
    below: int = 0
    inside: int = 0

    def holds(self) -> Column:
        return F.col(self.column).between(F.lit(self.lo), F.lit(self.hi))


def _merge(brackets: list[_Bracket]) -> list[_Bracket]:
    """Merge overlapping brackets of the same column."""
    out: list[_Bracket] = []
    for b in sorted(brackets, key=lambda b: (b.column, b.lo, b.hi)):
        last = out[-1] if out else None
        if last is not None and last.column == b.column and b.lo <= last.hi:
            last.hi = max(last.hi, b.hi)
            last.ranks = sorted(set(last.ranks) | set(b.ranks))
        else:
            out.append(_Bracket(b.column, list(b.ranks), b.lo, b.hi))
    return out


def _count(df: DataFrame, brackets: list[_Bracket]) -> None:
    """Set how many values lie below and inside each bracket."""
    below = [F.count_if(F.col(b.column) < F.lit(b.lo)).alias(f"below{i}") for i, b in enumerate(brackets)]
    inside = [F.count_if(b.holds()).alias(f"inside{i}") for i, b in enumerate(brackets)]
    row = df.agg(*below, *inside).first()
    for i, b in enumerate(brackets):
        b.below, b.inside = int(row[f"below{i}"]), int(row[f"inside{i}"])


def order_statistics(df: DataFrame, ranks: dict[str, list[int]], counts: dict[str, int], *, accuracy: int = DEFAULT_ACCURACY) -> dict[tuple[str, int], float]:
    """Exact values at 0-based ``ranks`` of each column's non-null values (ascending)."""
    wanted = {c: sorted(set(rs)) for c, rs in ranks.items() if counts.get(c, 0) > 0 and rs}
    if not wanted:
        return {}
    margin = 2.0 / accuracy
    aggs = []
    for j, (c, rs) in enumerate(wanted.items()):
        n = counts[c]
        fractions = [f for r in rs for f in (max(0.0, (r - 1) / n - margin), min(1.0, (r + 2) / n + margin))]
        aggs += [F.percentile_approx(c, fractions, accuracy).alias(f"s{j}"), F.min(c).alias(f"min{j}"), F.max(c).alias(f"max{j}")]
    row = df.agg(*aggs).first()
    brackets = _merge(
        [_Bracket(c, [r], float(row[f"s{j}"][2 * i]), float(row[f"s{j}"][2 * i + 1])) for j, (c, rs) in enumerate(wanted.items()) for i, r in enumerate(rs)]
    )
    _count(df, brackets)
    extremes = {c: (float(row[f"min{j}"]), float(row[f"max{j}"])) for j, c in enumerate(wanted)}
    missed = [b for b in brackets if b.ranks[0] < b.below or b.ranks[-1] >= b.below + b.inside]
    if missed:
        for b in missed:
            b.lo, b.hi = extremes[b.column]
        brackets = _merge(brackets)
        _count(df, brackets)
    found = {(b.column, r): b.lo for b in brackets if b.lo == b.hi for r in b.ranks}
    return found | _located(df, [b for b in brackets if b.lo != b.hi])


def _located(df: DataFrame, brackets: list[_Bracket]) -> dict[tuple[str, int], float]:
    """The values at the wanted ranks of each bracket, from the counts of its distinct values."""
    if not brackets:
        return {}
    entries = [F.when(b.holds(), F.struct(F.lit(i).alias("bracket"), F.col(b.column).cast("double").alias("x"))) for i, b in enumerate(brackets)]
    values = df.select(F.explode(F.array_compact(F.array(*entries))).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    # The brackets follow each other in one order, so a rank's place counts the values of those before its own.
    starts = accumulate([b.inside for b in brackets], initial=0)
    places = {start + r - b.below: (b.column, r) for start, b in zip(starts, brackets) for r in b.ranks}
    here = F.filter(F.array(*[F.lit(p).cast("long") for p in places]), lambda p: (p >= F.col("before")) & (p < F.col("before") + F.col("n")))
    rows = with_running_total(values, "value", "n", "before").select("value.x", F.explode(here).alias("place")).collect()  # one row per wanted rank
    return {places[row["place"]]: row["x"] for row in rows}


def percentiles(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    *,
    counts: dict[str, int] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[str, list[float | None]]:
    """Exact linear-interpolated percentiles of each column over its non-null values.

    Returns {column: [value per prob]}, None for a column without values.
    """
    if counts is None:
        row = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)]).first()
        counts = {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}
    ranks: dict[str, list[int]] = {}
    for c in columns:
        n = counts[c]
        if n == 0:
            continue
        rs = []
        for p in probs:
            pos = p * (n - 1)
            rs += [int(math.floor(pos)), int(math.ceil(pos))]
        ranks[c] = rs
    stats = order_statistics(df, ranks, counts, accuracy=accuracy)
    out: dict[str, list[float | None]] = {}
    for c in columns:
        n = counts[c]
        if n == 0:
            out[c] = [None] * len(probs)
            continue
        vals = []
        for p in probs:
            pos = p * (n - 1)
            lo_r, hi_r = int(math.floor(pos)), int(math.ceil(pos))
            lo_v, hi_v = stats[(c, lo_r)], stats[(c, hi_r)]
            vals.append(lo_v + (pos - lo_r) * (hi_v - lo_v) if hi_r != lo_r else lo_v)
        out[c] = vals
    return out


def medians(df: DataFrame, columns: list[str], counts: dict[str, int] | None = None) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count)."""
    res = percentiles(df, columns, [0.5], counts=counts)
    return {c: v[0] for c, v in res.items()}
