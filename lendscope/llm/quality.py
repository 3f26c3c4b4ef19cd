"""Quality classifier: a factorisation machine over hashed words, text structure and metadata.

The machine adds to a linear model an interaction of every pair of features, the
dot product of their low-rank factors. The sum over all pairs equals half the
difference between the squared sum and the sum of squares of the weighted
factors, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import materialise, words

TRAINING_ROWS = 10_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÂÄÇÈÉÊËÍÑÓÖÜÚ"


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.when(whole > 0, whole), F.lit(0.0))


def _features(docs: DataFrame, text: str, metadata: list[str]) -> DataFrame:
    """Columns _words and _shape: the words of a text, and numbers from 0 to about 4 on its structure."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    named = docs.withColumns({"_words": words(body), "_lines": F.array_remove(F.split(body, "\n"), ""), "_n": F.length(body)})
    n_words, n_lines = F.size("_words"), F.size("_lines")

    def without(letters: str) -> Column:
        return F.col("_n") - F.length(F.translate(body, letters, ""))

    shape = [
        4 * _share(without("#*$%&|<>!"), F.col("_n")),
        4 * _share(without(_CAPITALS), F.col("_n")),
        2 * _share(without("0123456789"), F.col("_n")),
        2 * (1 - _share(F.size(F.array_distinct("_words")), n_words)),
        2 * (1 - _share(F.size(F.array_distinct("_lines")), n_lines)),
        F.least(_share(F.col("_n"), n_words) / 10, F.lit(4.0)),
        F.least(_share(n_words, n_lines) / 50, F.lit(4.0)),
        F.log1p(n_words) / 4,
        *[x for c in metadata for x in (F.coalesce(F.log1p(F.greatest(F.col(f"`{c}`").cast("double"), F.lit(0.0))) / 5, F.lit(0.0)), F.col(f"`{c}`").isNull().cast("double"))],
    ]
    return named.withColumn("_shape", F.array(*[x.cast("double") for x in shape])).drop("_lines", "_n")


def train_quality(labelled: DataFrame, text: str = "text", metadata: tuple[str, ...] = ("n_chars",), label: str = "quality", buckets: int = 1 << 12, factors: int = 4, seed: int = 7) -> PipelineModel | float:
    """Fit the machine to rows with a 0/1 label.

    ``metadata`` names number columns; null values are a feature of their own.
    Without rows of both labels there is nothing to learn: the result is then the
    share of label 1, 0.5 for no rows at all.
    """
    from pyspark.ml.functions import array_to_vector

    rows = _features(labelled, text, list(metadata)).select("_words", array_to_vector("_shape").alias("_shape"), F.col(f"`{label}`").cast("double").alias("_label"))
    stages = PipelineModel([HashingTF(inputCol="_words", outputCol="_counts", numFeatures=buckets), Normalizer(inputCol="_counts", outputCol="_unit"), VectorSizeHint(inputCol="_shape", size=8 + 2 * len(metadata)), VectorAssembler(inputCols=["_unit", "_shape"], outputCol="_features")])
    rows = materialise(stages.transform(rows).select("_features", "_label"), "training_rows")
    counts = {row["_label"]: row["count"] for row in rows.groupBy("_label").count().collect()}
    if len(counts) < 2:
        return float(next(iter(counts), 0.5))
    machine = FMClassifier(featuresCol="_features", labelCol="_label", probabilityCol="_probability", predictionCol="_predicted", rawPredictionCol="_raw", factorSize=factors, maxIter=60, stepSize=0.1, regParam=1e-5, seed=seed)
    return PipelineModel([*stages.stages, machine.fit(rows)])


def score_quality(docs: DataFrame, model: PipelineModel | float, text: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """Add score, the probability of label 1, to every row; null and empty texts are scored by their structure."""
    from pyspark.ml.functions import array_to_vector

    if isinstance(model, float):
        return docs.withColumn("score", F.lit(model))
    rows = _features(docs, text, list(metadata)).withColumn("_shape", array_to_vector("_shape"))
    return model.transform(rows).withColumn("score", vector_to_array("_probability")[1]).select(*[F.col(f"`{c}`") for c in docs.columns], "score")


def held_out(id: Column) -> Column:
    """One third of all documents, by id, that no training reads."""
    return F.coalesce(F.crc32(id.cast("string")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality", rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled documents outside the held-out third, about ``rows`` of them, chosen by a hash of the id."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col(id))).select(F.col(id).alias("_id"), F.col(label).alias("_quality"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).dropDuplicates(["_id"])
    return docs.join(F.broadcast(chosen), F.col(f"`{id}`") == F.col("_id")).drop("_id", label).withColumnRenamed("_quality", label)
