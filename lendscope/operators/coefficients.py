"""Fixed model coefficients and scorecard points as lookup maps.

Coefficient tables and scorecards are small configuration tables. They are
aggregated in Spark, their size is checked, and the result becomes a literal map
that every task evaluates locally: the scoring plan then needs no join and no
shuffle, in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(intercept)"
MAX_LOOKUP_ENTRIES = 100_000


def _collect_bounded(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_LOOKUP_ENTRIES + 1).collect()
    if len(rows) > MAX_LOOKUP_ENTRIES:
        raise ValueError(f"{what} has more than {MAX_LOOKUP_ENTRIES} entries; not a lookup table")
    return rows


def coefficient_weights(coefficients: DataFrame, model: str) -> dict[str, float]:
    """{feature: weight} of one fixed model (rows of one (model, feature) are copies)."""
    agg = (
        coefficients.filter(F.col("model") == F.lit(model))
        .groupBy("feature")
        .agg(F.first("weight").alias("weight"))
    )
    return {r["feature"]: float(r["weight"]) for r in _collect_bounded(agg, f"model {model}")}


def all_coefficient_weights(coefficients: DataFrame) -> dict[str, dict[str, float]]:
    """{model: {feature: weight}} of every fixed model, in one bounded collect."""
    agg = coefficients.groupBy("model", "feature").agg(F.first("weight").alias("weight"))
    out: dict[str, dict[str, float]] = {}
    for r in _collect_bounded(agg, "model coefficients"):
        out.setdefault(r["model"], {})[r["feature"]] = float(r["weight"])
    return out


def scorecard_points(scorecard: DataFrame) -> dict[str, float]:
    """{bin name: total points}; a name repeated in the scorecard counts once per row."""
    agg = scorecard.groupBy("feature_name").agg(F.sum("score_final").alias("points"))
    return {r["feature_name"]: float(r["points"]) for r in _collect_bounded(agg, "scorecard")}


def literal_map(values: dict[str, float]) -> Column:
    if not values:
        return F.create_map().cast("map<string,double>")
    args: list[Column] = []
    for k in sorted(values):
        args += [F.lit(k), F.lit(float(values[k]))]
    return F.create_map(*args)


def sum_over_names(names: Column, values: dict[str, float]) -> Column:
    """Sum of ``values[name]`` over an array of names; unknown names add 0."""
    m = literal_map(values)
    return F.aggregate(
        names,
        F.lit(0.0),
        lambda acc, n: acc + F.coalesce(F.try_element_at(m, n), F.lit(0.0)),
    )


def linear_predictor(weights: dict[str, float], features: dict[str, Column]) -> Column:
    """intercept + sum of weight * feature over the model's features (missing weights are 0)."""
    z = F.lit(float(weights.get(INTERCEPT, 0.0)))
    for name, col in features.items():
        w = weights.get(name)
        if w is not None and w != 0.0:
            z = z + F.lit(float(w)) * col
    return z
