"""Development of a points scorecard: bins that tell defaulters apart, and what each adds to a score."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ranking import with_running_totals

_FINE = 50  # bins of about equally many rows that the final ones are merged from
_SIGNIFICANT = 1.92  # loss of log likelihood at which two bins differ at the 5% level


@dataclass
class Bin:
    """Values up to ``upper`` (none: no bound) above those of the bin before."""

    upper: float | None
    rows: int
    defaults: int


def _likelihood(rows: int, defaults: int) -> float:
    return sum(n * math.log(n / rows) for n in (defaults, rows - defaults) if n)


def merge_bins(bins: list[Bin], most: int) -> list[Bin]:
    """Join neighbouring bins that differ least in their default rate, until ``most`` are left and all neighbours differ."""
    bins = list(bins)
    while len(bins) > 1:
        joined = [Bin(b.upper, a.rows + b.rows, a.defaults + b.defaults) for a, b in zip(bins, bins[1:])]
        loss = [_likelihood(a.rows, a.defaults) + _likelihood(b.rows, b.defaults) - _likelihood(j.rows, j.defaults) for a, b, j in zip(bins, bins[1:], joined)]
        at = min(range(len(loss)), key=loss.__getitem__)
        if len(bins) <= most and loss[at] >= _SIGNIFICANT:
            break
        bins[at : at + 2] = [joined[at]]
    return bins


def _fine_bins(train: DataFrame, features: list[str], label: str) -> tuple[dict[str, list[Bin]], dict[str, Bin]]:
    """Bins of about equally many rows, made of whole distinct values, and the nulls of each feature."""
    long = train.select(F.col(label).cast("long").alias("y"), F.explode(F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f"`{c}`").cast("double").alias("value")) for i, c in enumerate(features)])).alias("cell"))
    values = long.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("bad"))
    nulls = {features[r["cell"]["feature"]]: Bin(None, r["n"], r["bad"]) for r in values.where("cell.value is null").collect()}
    placed = with_running_totals(values.where("cell.value is not null"), "cell", {"before": "n"}).select("cell.*", "n", "bad", "before")
    whole = placed.groupBy("feature").agg(F.min("before").alias("start"), F.sum("n").alias("rows"))  # one row for each feature
    fine = F.floor((F.col("before") - F.col("start")) * _FINE / F.col("rows"))
    found = placed.join(F.broadcast(whole), "feature").groupBy("feature", fine.alias("fine")).agg(F.max("value").alias("upper"), F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    bins: dict[str, list[Bin]] = {c: [] for c in features}
    for r in found.orderBy("feature", "fine").collect():  # _FINE rows for each feature at most
        bins[features[r["feature"]]].append(Bin(r["upper"], r["n"], r["bad"]))
    return bins, nulls


def bin_of(value: Column, uppers: list[float]) -> Column:
    """0 for null, else 1 plus the number of ``uppers`` below ``value``."""
    return F.when(value.isNull(), F.lit(0)).otherwise(sum(((value > F.lit(u)).cast("int") for u in uppers), F.lit(1)))


def develop_scorecard(rows: DataFrame, train: DataFrame, features: list[str], label: str, lowest: float = 300.0, highest: float = 850.0, most_bins: int = 8) -> DataFrame:
    """feature, bin, lower, upper, applicants, defaults and points, learned from ``train`` and counted over ``rows``.

    A bin's weight of evidence is the log of its odds of repayment over those of all rows. A
    logistic regression with no negative weights tells how much each feature's evidence
    counts beside the others. The sums of points are then scaled so that the worst bins of
    all features make up ``lowest`` and the best ones ``highest``. Where nothing tells
    defaulters apart, every score is ``lowest``.
    """
    fine, nulls = _fine_bins(train, features, label)
    uppers, evidence = {}, {}
    totals = train.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).alias("bad")).first()
    good, bad = totals["rows"] - totals["bad"] + 0.5, totals["bad"] + 0.5
    for c in features:
        bins = merge_bins(fine[c], most_bins)
        uppers[c] = [b.upper for b in bins[:-1]]
        evidence[c] = [math.log((b.rows - b.defaults + 0.5) / good * bad / (b.defaults + 0.5)) if b.rows else 0.0 for b in [nulls.get(c, Bin(None, 0, 0)), *(bins or [Bin(None, 0, 0)])]]
    place = {c: bin_of(F.col(f"`{c}`"), uppers[c]) for c in features}
    weights = [0.0] * len(features)
    if 0 < totals["bad"] < totals["rows"]:
        coded = array_to_vector(F.array(*[F.element_at(F.array(*map(F.lit, evidence[c])), place[c] + 1) for c in features]))
        regression = LogisticRegression(standardization=False, maxIter=200, lowerBoundsOnCoefficients=DenseMatrix(1, len(features), [0.0] * len(features)))
        weights = regression.fit(train.select((1 - F.col(label)).cast("double").alias("label"), coded.alias("features")).cache()).coefficients.toArray().tolist()
    worth = {c: [weight * e for e in evidence[c]] for c, weight in zip(features, weights)}
    least, most = (sum(pick(w) for w in worth.values()) for pick in (min, max))
    scale = (highest - lowest) / (most - least) if most > least else 0.0
    card = [
        (c, i, None if i < 2 else uppers[c][i - 2], None if i in (0, len(worth[c]) - 1) else uppers[c][i - 1], scale * (w - min(worth[c])) + lowest / len(features))
        for c in features
        for i, w in enumerate(worth[c])
    ]
    cells = rows.select(F.col(label).alias("y"), F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), place[c].alias("bin")) for c in features])).alias("cell"))
    counts = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("applicants"), F.count_if(F.col("y") == 1).alias("defaults")).select("cell.*", "applicants", "defaults")
    points = rows.sparkSession.createDataFrame(card, "feature string, bin int, lower double, upper double, points double")
    zero = F.lit(0).cast("long")
    return points.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lower", "upper", F.coalesce("applicants", zero).alias("applicants"), F.coalesce("defaults", zero).alias("defaults"), "points"
    )


def scorecard_score(scorecard: list) -> Column:
    """The sum of points of a row, from the collected rows of a scorecard."""
    total = F.lit(0.0)
    for feature in sorted({r["feature"] for r in scorecard}):
        bins = sorted((r for r in scorecard if r["feature"] == feature), key=lambda r: r["bin"])
        place = bin_of(F.col(f"`{feature}`"), [r["upper"] for r in bins[1:-1]])
        total = total + F.element_at(F.array(*[F.lit(r["points"]) for r in bins]), place + 1)
    return total
