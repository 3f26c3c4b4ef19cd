"""Scorecard bins of an application and its scorecard credit score.

The default and exposure models and the scorecard read an application as a set
of named bins such as ``grade:A`` or ``int_rate:<9.548``. Bins are column
predicates evaluated row by row; the active ones are kept as an array of names
(long form), which is what the coefficient and points lookups consume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.coefficients import sum_over_names

# Inputs whose absence makes the bin derivation fall back (as served).
BIN_INPUTS = [
    "loan_tenure",
    "employment_length",
    "interest_rate",
    "annual_income",
    "months_since_last_delinquency",
]

# Loan purpose text -> purpose bin label.
PURPOSE_BINS = [
    ("credit_card", "CREDIT CARD"),
    ("debt_consolidation", "DEBT"),
    ("oth__med__vacation", "OTHER"),
    ("major_purch__car__home_impr", "PURCHASE"),
]

# Annual-income bins: (label, low, high) on annual_income / INCOME_DIVISOR, inclusive as written.
INCOME_DIVISOR = 76.0
INCOME_BINS = [
    ("20K-30K", 20000, 30000),
    ("30K-40K", 30001, 40000),
    ("40K-50K", 40001, 50000),
    ("50K-60K", 50001, 60000),
    ("60K-70K", 60001, 70000),
    ("70K-80K", 70001, 80000),
    ("80K-90K", 80001, 90000),
    ("90K-100K", 90001, 100000),
    ("100K-120K", 100001, 120000),
    ("120K-140K", 120001, 140000),
]
INCOME_TOP = (">140K", 140001)

# Interest-rate bins: (label, low, high), inclusive as written.
RATE_BINS = [
    ("9.548-12.025", 9.5, 12.0),
    ("12.025-15.74", 12.1, 15.8),
    ("15.74-20.281", 15.9, 21.5),
]
RATE_BOTTOM = ("<9.548", 9.5)

# Employment-length bins: (label, low, high), inclusive.
EMPLOYMENT_BINS = [("1", 1, 1), ("2-4", 2, 4), ("5-6", 5, 6), ("7-9", 7, 9), ("10", 10, 10)]


def _between(c: Column, lo: float, hi: float) -> Column:
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def bin_predicates(semantics: str = "served") -> list[tuple[str, Column]]:
    """Ordered (bin name, predicate) pairs of every bin that can be active."""
    grade = F.col("grade")
    tenure = F.col("loan_tenure")
    emp = F.col("employment_length")
    rate = F.col("interest_rate")
    inc = F.col("annual_income") / F.lit(INCOME_DIVISOR)
    mths = F.col("months_since_last_delinquency")
    corrected = semantics == "corrected"

    bins: list[tuple[str, Column]] = [(f"grade:{g}", grade == F.lit(g)) for g in "ABCDEF"]
    bins += [
        ("home_ownership:OWN", F.col("home_ownership") == F.lit("OWN")),
        ("home_ownership:MORTGAGE", F.col("home_ownership") == F.lit("MORTGAGE")),
    ]
    bins += [(f"purpose:{label}", F.col("loan_purpose") == F.lit(text)) for label, text in PURPOSE_BINS]
    bins.append(("term:36", (tenure == F.lit(36.0)) if corrected else (tenure > F.lit(100.0))))
    if corrected:
        edges = [(1, 2), (2, 5), (5, 7), (7, 10)]
        bins += [
            (f"emp_length:{label}", (emp >= F.lit(lo)) & (emp < F.lit(hi)))
            for (label, _, _), (lo, hi) in zip(EMPLOYMENT_BINS[:4], edges)
        ]
        bins.append(("emp_length:10", emp >= F.lit(10.0)))
        bins.append(("int_rate:<9.548", rate < F.lit(9.548)))
        for label, lo, hi in [("9.548-12.025", 9.548, 12.025), ("12.025-15.74", 12.025, 15.74)]:
            bins.append((f"int_rate:{label}", (rate >= F.lit(lo)) & (rate < F.lit(hi))))
        bins.append(("int_rate:15.74-20.281", rate >= F.lit(15.74)))
        income_edges = [20000, 30000, 40000, 50000, 60000, 70000, 80000, 90000, 100000, 120000, 140000]
        for (label, _, _), lo, hi in zip(INCOME_BINS, income_edges[:-1], income_edges[1:]):
            bins.append((f"annual_inc:{label}", (inc >= F.lit(lo)) & (inc < F.lit(hi))))
        bins.append((f"annual_inc:{INCOME_TOP[0]}", inc >= F.lit(140000)))
        bins.append(
            ("mths_since_last_delinq:Missing", mths.isNull() & F.coalesce(F.col("existing_loan_flag"), F.lit(False)))
        )
        bins.append(("mths_since_last_delinq:4-30", (mths >= F.lit(4)) & (mths < F.lit(31))))
        bins.append(("mths_since_last_delinq:31-56", (mths >= F.lit(31)) & (mths < F.lit(57))))
        bins.append(("mths_since_last_delinq:>=57", mths >= F.lit(57)))
        return bins
    bins += [(f"emp_length:{label}", _between(emp, lo, hi)) for label, lo, hi in EMPLOYMENT_BINS]
    bins.append((f"int_rate:{RATE_BOTTOM[0]}", rate <= F.lit(RATE_BOTTOM[1])))
    bins += [(f"int_rate:{label}", _between(rate, lo, hi)) for label, lo, hi in RATE_BINS]
    bins += [(f"annual_inc:{label}", _between(inc, lo, hi)) for label, lo, hi in INCOME_BINS]
    bins.append((f"annual_inc:{INCOME_TOP[0]}", inc >= F.lit(INCOME_TOP[1])))
    bins.append(("mths_since_last_delinq:4-30", _between(mths, 4, 30)))
    bins.append(("mths_since_last_delinq:31-56", _between(mths, 31, 56)))
    # The top delinquency bin tests "<= 57", as the served scorecard code does.
    bins.append(("mths_since_last_delinq:>=57", mths <= F.lit(57)))
    return bins


def bins_fell_back(semantics: str = "served") -> Column:
    """True when a bin input is missing, which makes the served bin code fail."""
    if semantics == "corrected":
        return F.lit(False)
    missing = F.lit(False)
    for name in BIN_INPUTS:
        missing = missing | F.col(name).isNull()
    return missing


def active_bins(semantics: str = "served") -> Column:
    """``array<string>`` of active bin names in bin order; empty on fallback."""
    names = F.array_compact(
        F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in bin_predicates(semantics)])
    )
    return F.when(bins_fell_back(semantics), F.array().cast("array<string>")).otherwise(names)


def with_scorecard_bins(df: DataFrame, semantics: str = "served") -> DataFrame:
    """Add ``bins`` and ``bins_fell_back``."""
    return df.withColumns({"bins": active_bins(semantics), "bins_fell_back": bins_fell_back(semantics)})


def with_credit_score(df: DataFrame, points: dict[str, float]) -> DataFrame:
    """Add ``credit_score``: points of the active bins (exact names), 0 on fallback.

    Needs ``bins`` and ``bins_fell_back``. Names such as 'Intercept' match no bin
    and add nothing; there is no intercept.
    """
    score = sum_over_names(F.col("bins"), points)
    return df.withColumns(
        {
            "credit_score": F.when(F.col("bins_fell_back"), F.lit(0.0)).otherwise(score),
            "credit_score_fell_back": F.col("bins_fell_back"),
        }
    )


def with_score_reasons(df: DataFrame, points: dict[str, float], most: int = 4, semantics: str = "served") -> DataFrame:
    """Add ``reasons``, the characteristics that cost an application the most points, and ``lost_points``.

    A characteristic is the part of a bin's name before the colon. It costs the points of
    its best bin less those of the application's active bins. Needs ``bins`` and
    ``bins_fell_back``; both lists are empty on fallback.
    """
    characteristics: dict[str, dict[str, float]] = {}
    for name, _ in bin_predicates(semantics):
        characteristics.setdefault(name.partition(":")[0], {})[name] = points.get(name, 0.0)
    # Sorted by what is gained, so the greatest loss comes first and ties follow by name.
    gained = [F.struct((sum_over_names(F.col("bins"), own) - F.lit(max(own.values()))).alias("gain"), F.lit(c).alias("name")) for c, own in characteristics.items()]
    costly = F.slice(F.array_sort(F.filter(F.array(*gained), lambda g: g["gain"] < 0)), 1, most)
    costly = F.when(~F.col("bins_fell_back"), costly).otherwise(F.slice(costly, 1, 0))
    return df.withColumns({"reasons": F.transform(costly, lambda g: g["name"]), "lost_points": F.transform(costly, lambda g: -g["gain"])})
