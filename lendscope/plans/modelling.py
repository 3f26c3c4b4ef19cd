"""Model jobs: splits and resampling, the individual learners, and the
cross-validated comparison and randomised search on the delinquency table."""

from __future__ import annotations

import itertools
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models import learners as L
from lendscope.models.adaboost import AdaBoostStumps
from lendscope.models.histogram_boosting import boosted_scores
from lendscope.models.kernel_svm import KernelSVM
from lendscope.models.naive_bayes import GaussianNaiveBayes
from lendscope.models.preprocess import MedianFiller
from lendscope.operators import metrics as M
from lendscope.operators import sampling as S
from lendscope.operators.features import apply_min_max, fill_values, fit_medians, fit_ranges
from lendscope.operators.neighbours import approx_knn, exact_knn
from lendscope.plans.common import for_training
from lendscope.plans.inputs import (
    credit_frames,
    credit_preprocessing,
    home_loan_frames,
    home_loan_preprocessing,
    segment_frame,
)
from lendscope.schemas import DELINQUENCY_FEATURES, DELINQUENCY_LABEL, SEGMENT_NUMERIC_COLUMNS
from lendscope.session import checkpoint_root
from lendscope.sources import read_table

# ---------------------------------------------------------------- splits and resampling


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    ch = read_table(spark, data_dir, "credit_history").select("row_id")
    return S.random_split(ch, "row_id", 0.7, seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    hl = read_table(spark, data_dir, "home_loans").select("SK_ID_CURR", "TARGET")
    return S.stratified_split(hl, "SK_ID_CURR", "TARGET", 0.8, seed).select("SK_ID_CURR", "TARGET", "split")


def kfold_assignment(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    ch = read_table(spark, data_dir, "credit_history").select("row_id")
    return S.contiguous_folds(ch, "row_id", k).select("row_id", "fold")


def random_undersample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    ch = read_table(spark, data_dir, "credit_history").select("row_id", DELINQUENCY_LABEL)
    return S.random_undersample(ch, "row_id", DELINQUENCY_LABEL, 0.75, seed)


def smote_oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    ch = read_table(spark, data_dir, "credit_history")
    return S.smote(ch, "row_id", DELINQUENCY_LABEL, DELINQUENCY_FEATURES, 0.25, 5, seed)


# ---------------------------------------------------------------- delinquency-table learners


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = read_table(spark, data_dir, "credit_history")
    filled = fill_values(ch, fit_medians(ch, DELINQUENCY_FEATURES))
    model = GaussianNaiveBayes(inputCols=DELINQUENCY_FEATURES, labelCol=DELINQUENCY_LABEL, outputCol="probability").fit(filled)
    return model.transform(filled).select("row_id", "probability")


def _credit_model(spark: SparkSession, data_dir: str, learner, weighted: bool = False) -> DataFrame:
    checkpoint_root(spark)
    train, test = credit_frames(spark, data_dir)
    if weighted:
        train = train.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(20.0)).otherwise(F.lit(1.0)))
    train = for_training(train)
    model = Pipeline(stages=credit_preprocessing().getStages() + [learner(train)]).fit(train)
    train.unpersist()
    scored = model.transform(test)
    return scored.select("row_id", L.positive_probability(scored).alias("probability"))


def logistic_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit_model(spark, data_dir, lambda train: L.logistic_regression(train.count(), 1.0))


def weighted_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit_model(spark, data_dir, lambda train: L.weighted_boosting(), weighted=True)


# ---------------------------------------------------------------- home-loan learners


def _home_loan_model(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    checkpoint_root(spark)
    train, test = home_loan_frames(spark, data_dir)
    model = Pipeline(stages=[home_loan_preprocessing(train), estimator]).fit(for_training(train))
    out = model.transform(test)
    return out.select("SK_ID_CURR", L.positive_probability(out).alias("probability"))


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _home_loan_model(spark, data_dir, L.random_forest())


def adaboost_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _home_loan_model(spark, data_dir, AdaBoostStumps(rounds=200, seed=42))


def leaf_limited_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _home_loan_model(spark, data_dir, L.leaf_limited_boosting())


def random_forest_regressor(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Annuity from the other numeric home-loan columns; fit on train and test splits.

    Writes the model's parameter settings beside the report.
    """
    from pyspark.ml.feature import VectorAssembler

    from lendscope.session import fresh_path

    checkpoint_root(spark)
    hl = read_table(spark, data_dir, "home_loans").filter(F.col("AMT_ANNUITY").isNotNull())
    feats = [f.name for f in hl.schema.fields if f.dataType.typeName() == "double" and f.name != "AMT_ANNUITY"]
    hl = S.random_split(hl, "SK_ID_CURR", 0.8, seed)
    train = hl.filter(F.col("split") == "train")
    forest = L.forest_regressor(100, seed, label="AMT_ANNUITY")
    pipe = Pipeline(stages=[MedianFiller(inputCols=feats), VectorAssembler(inputCols=feats, outputCol="features"), forest])
    model = pipe.fit(for_training(train))
    params = {p.name: str(v) for p, v in model.stages[-1].extractParamMap().items() if p.name != "stats"}
    spark.createDataFrame(sorted(params.items()), "param string, value string").coalesce(1).write.json(
        fresh_path(spark, "forest_regressor_params")
    )
    scored = model.transform(hl)
    rows = []
    for split in ("train", "test"):
        n, r2, mse = M.regression_fit(scored.filter(F.col("split") == split), "AMT_ANNUITY", "prediction")
        rows.append((split, n, r2, mse))
    return spark.createDataFrame(rows, "split string, rows bigint, r2 double, mse double")


# ---------------------------------------------------------------- segment learners


def _segment_knn_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    train = read_table(spark, data_dir, "segment_loans")
    test = read_table(spark, data_dir, "segment_loans_test")
    meds = fit_medians(train, SEGMENT_NUMERIC_COLUMNS)
    train_f = fill_values(train, meds)
    ranges = fit_ranges(train_f, SEGMENT_NUMERIC_COLUMNS)
    return apply_min_max(train_f, ranges), apply_min_max(fill_values(test, meds), ranges)


def _vote(neighbours: DataFrame, train: DataFrame, with_found: bool) -> DataFrame:
    labelled = neighbours.join(
        train.select(F.col("Loan_ID").alias("r_key"), (F.col("Loan_Status") == "N").cast("double").alias("reject")), "r_key"
    )
    agg = labelled.groupBy("q_key").agg(F.avg("reject").alias("p_reject"), F.count(F.lit(1)).cast("int").alias("found"))
    out = agg.select(
        F.col("q_key").alias("Loan_ID"),
        *(["found"] if with_found else []),
        "p_reject",
        F.when(F.col("p_reject") > F.lit(0.5), F.lit("N")).otherwise(F.lit("Y")).alias("prediction"),
    )
    return out


def knn_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    checkpoint_root(spark)
    train, test = _segment_knn_features(spark, data_dir)
    nb = exact_knn(test, train, "Loan_ID", "Loan_ID", SEGMENT_NUMERIC_COLUMNS, k)
    return _vote(nb, train, with_found=False)


def approx_knn_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    train, test = _segment_knn_features(spark, data_dir)
    nb = approx_knn(test, train, "Loan_ID", "Loan_ID", SEGMENT_NUMERIC_COLUMNS, k)
    voted = _vote(nb, train, with_found=True)
    # Test rows whose search found nothing still get a row.
    missing = test.select("Loan_ID").join(voted.select("Loan_ID"), "Loan_ID", "left_anti")
    return voted.unionByName(
        missing.select(
            "Loan_ID",
            F.lit(0).alias("found"),
            F.lit(None).cast("double").alias("p_reject"),
            F.lit("Y").alias("prediction"),
        )
    )


def kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    both, _ = segment_frame(spark, data_dir)
    both = both.cache()
    train = both.filter(F.col("source") == "train")
    model = KernelSVM(kernel="rbf", C=1.0).fit(train)
    test = both.filter(F.col("source") == "test")
    return model.transform(test).select(
        "Loan_ID", F.when(F.col("prediction") == 1.0, F.lit("N")).otherwise(F.lit("Y")).alias("prediction")
    )


# ---------------------------------------------------------------- comparison and search

CLASSIFIERS = ["gaussian_nb", "knn", "logistic_regression", "random_forest", "gradient_boosting"]


def _classifier_scores(name: str, train: DataFrame, valid: DataFrame) -> DataFrame:
    """(label, score) of ``valid`` after fitting classifier ``name`` on ``train`` (both preprocessed)."""
    if name == "gaussian_nb":
        model = GaussianNaiveBayes(inputCols=DELINQUENCY_FEATURES, labelCol="label", outputCol="score").fit(train)
        return model.transform(valid).select("label", "score")
    if name == "knn":
        nb = exact_knn(valid, train, "row_id", "row_id", DELINQUENCY_FEATURES, 5)
        votes = nb.join(train.select(F.col("row_id").alias("r_key"), F.col("label").alias("y")), "r_key")
        p = votes.groupBy("q_key").agg(F.avg("y").alias("score"))
        return valid.select(F.col("row_id").alias("q_key"), "label").join(p, "q_key").select("label", "score")
    learners = {
        "logistic_regression": lambda: L.logistic_regression(train.count(), 1.0),
        "random_forest": lambda: L.random_forest(100, 25, 42),
        "gradient_boosting": lambda: L.default_boosting(42),
    }
    scored = learners[name]().fit(train).transform(valid)
    return scored.select("label", L.positive_probability(scored).alias("score"))


def _fold_auc(name: str, train: DataFrame, valid: DataFrame) -> float | None:
    scores = _classifier_scores(name, train, valid).cache()  # the AUC reads them more than once
    auc, _, _ = M.roc_auc(scores)
    scores.unpersist()
    return auc


def _prepared(fit_rows: DataFrame, other: DataFrame) -> tuple[DataFrame, DataFrame]:
    pre = credit_preprocessing().fit(fit_rows)
    keep = ["row_id", "label", "features", *DELINQUENCY_FEATURES]
    return pre.transform(fit_rows).select(*keep), pre.transform(other).select(*keep)


def cross_validated_comparison(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Five classifier families by three-fold cross-validated AUC and fit time."""
    checkpoint_root(spark)
    train, _ = credit_frames(spark, data_dir)
    train = S.contiguous_folds(train, "row_id", folds).cache()
    results = []

    def prepare(fold: int) -> tuple[DataFrame, DataFrame]:
        fit_rows, valid_rows = _prepared(train.filter(F.col("fold") != fold), train.filter(F.col("fold") == fold))
        return for_training(fit_rows), for_training(valid_rows)

    # Folds don't need each other's results and are worked on at the same time.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        prepared = list(pool.map(prepare, range(folds)))
        for name in CLASSIFIERS:
            t0 = time.time()
            aucs = list(pool.map(lambda frames, name=name: _fold_auc(name, *frames), prepared))
            seconds = time.time() - t0
            valid = [a for a in aucs if a is not None]
            mean = sum(valid) / len(valid) if valid else None
            std = (sum((a - mean) ** 2 for a in valid) / len(valid)) ** 0.5 if valid else None
            results.append((name, mean, std, seconds))
    return spark.createDataFrame(results, "classifier string, auc_mean double, auc_std double, seconds double")


SEARCH_GRID = {
    "max_depth": [4, 5, 6, 7, 8, 9],
    "learning_rate": [0.01, 0.1, 0.2, 0.3],
    "rounds": [400, 500, 600, 700, 800, 900],
    "subsample": [0.5, 0.6, 0.7, 0.8, 0.9],
    "positive_weight": [10.0, 15.0, 20.0],
}


def draw_settings(n: int = 20, seed: int = 42) -> list[dict]:
    """``n`` distinct settings drawn from the 2,160-point grid, reproducibly."""
    keys = list(SEARCH_GRID)
    grid = list(itertools.product(*[SEARCH_GRID[k] for k in keys]))
    picked = random.Random(seed).sample(grid, n)
    return [dict(zip(keys, p)) for p in picked]


def randomized_search(spark: SparkSession, data_dir: str, n_settings: int = 20, folds: int = 5, seed: int = 42, search_rows: int = 20_000) -> DataFrame:
    """Mean five-fold stratified AUC of 20 drawn boosting settings, ranked.

    The search compares settings on about ``search_rows`` training rows, chosen by a
    hash of the key; the final model is fitted to all of them elsewhere. Every pair of
    setting and fold is one task, the longest first.
    """
    checkpoint_root(spark)
    train, _ = credit_frames(spark, data_dir)
    share = min(1.0, search_rows / max(1, train.count()))
    train = train.where(F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))
    train = S.hash_folds(train, "row_id", folds, seed, label="label").cache()
    prepared = []
    for f in range(folds):
        frames = _prepared(train.filter(F.col("fold") != f), train.filter(F.col("fold") == f))
        prepared.append([frame.select("label", *DELINQUENCY_FEATURES).toPandas().to_numpy(float) for frame in frames])
    train.unpersist()
    settings = draw_settings(n_settings, seed)
    jobs = sorted(itertools.product(range(n_settings), range(folds)), key=lambda job: -settings[job[0]]["rounds"] * settings[job[0]]["max_depth"])
    data = spark.sparkContext.broadcast(prepared)

    def run(batches):
        for batch in batches:
            for at in batch["id"]:
                setting, fold = jobs[at]
                fit, valid = data.value[fold]
                labels = valid[:, 0]
                positives, negatives = (labels == 1).sum(), (labels == 0).sum()
                if not len(fit) or not positives or not negatives:
                    continue
                ranks = pd.Series(boosted_scores(fit[:, 1:], fit[:, 0], valid[:, 1:], **settings[setting], seed=seed)).rank()
                auc = (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (positives * negatives)
                yield pd.DataFrame({"setting": [setting], "auc": [auc]})

    scores = spark.range(0, len(jobs), 1, len(jobs)).mapInPandas(run, "setting int, auc double").groupBy("setting").agg(F.avg("auc").alias("auc"))
    means = {row["setting"]: row["auc"] for row in scores.collect()}
    order = sorted(range(n_settings), key=lambda i: (-means.get(i, float("-inf")), i))
    rows = [(*settings[i].values(), means.get(i), order.index(i) + 1) for i in range(n_settings)]
    return spark.createDataFrame(rows, "max_depth int, learning_rate double, rounds int, subsample double, positive_weight double, auc_mean double, rank int")
