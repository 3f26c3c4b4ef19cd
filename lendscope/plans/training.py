"""End-to-end training jobs and scoring with saved models.

* ``home_loan_training``: clean, stratified 80/20 split, derive features, fit the
  column preprocessor on training rows, rebalance training rows (SMOTE to 0.25,
  then undersampling to 0.75), fit forest, AdaBoost and leaf-limited boosting,
  evaluate on train and validation, save each model with its preprocessing and
  write forest probabilities for the test applicants.
* ``home_loan_scoring``: score test applicants with a saved model by name.
* ``model_save_load``: save a fitted forest pipeline and load it in a fresh session.
* ``default_model_training``: profile the delinquency table, split, compare five
  families, search boosting settings, fit the fixed final model, save it and
  predict the test rows.
* ``segment_model_training``: prepare both segment tables, fit kernel SVMs over a
  small grid and report validation accuracy per setting.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models import learners as L
from lendscope.models.adaboost import AdaBoostStumps
from lendscope.models.kernel_svm import KernelSVM
from lendscope.models.points import develop_scorecard
from lendscope.operators import metrics as M
from lendscope.operators import sampling as S
from lendscope.operators.ranking import with_row_number
from lendscope.plans import modelling, profiling
from lendscope.plans.common import data_key, for_training
from lendscope.plans.inputs import credit_frames, credit_preprocessing, home_loan_frames, home_loan_preprocessing, segment_frame
from lendscope.schemas import DELINQUENCY_FEATURES, DELINQUENCY_LABEL
from lendscope.session import checkpoint_root, fresh_path, latest_version, new_version, publish, work_path
from lendscope.sources import read_table

HOME_LOAN_MODELS = {
    "random_forest": lambda: L.random_forest(100, 25, 42),
    "adaboost": lambda: AdaBoostStumps(rounds=200, seed=42),
    "lgbm_like": lambda: L.leaf_limited_boosting(500, 42),
}
# Names the scoring service accepts (any case) -> saved model.
SERVED_MODELS = {"RDF": "random_forest", "ADA": "adaboost"}


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the model trained on the home loans of ``data_dir``, as they are now, is saved."""
    return work_path(spark, "models", "home_loan", data_key(spark, data_dir, "home_loans"), name)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save ``model`` as the newest version below ``path``; returns where."""
    version = new_version(path)
    model.write().save(version)
    publish(spark, version)
    return version


def _probability(df: DataFrame) -> DataFrame:
    return df.withColumn("p1", L.positive_probability(df))


def _rebalance(features: DataFrame, seed: int = 42) -> DataFrame:
    """SMOTE the default class up to 0.25 of the others, then undersample the others to 0.75.

    Works on preprocessed training rows (``features`` vector, ``label``, key), with
    the features kept as one packed array throughout.
    """
    packed = features.select(
        "SK_ID_CURR", F.col("label").cast("int").alias("label"), vector_to_array("features").alias("v")
    )
    synthetic = S.smote_vectors(packed, "SK_ID_CURR", "label", "v", 0.25, 5, seed)
    # Synthetic rows get fresh negative keys so that undersampling and joins stay keyed.
    synthetic = with_row_number(synthetic, ["parent_row_id", "neighbour_row_id", "u"], "_n").select(
        (-F.col("_n")).alias("SK_ID_CURR"), F.col("label"), F.col("v")
    )
    grown = packed.unionByName(synthetic).checkpoint(eager=True)
    balanced = S.random_undersample(grown, "SK_ID_CURR", "label", 0.75, seed)
    return balanced.select(
        "SK_ID_CURR", F.col("label").cast("double").alias("label"), array_to_vector(F.col("v")).alias("features")
    )


def _home_loan_split(spark: SparkSession, data_dir: str, seed: int = 42):
    checkpoint_root(spark)
    labelled, test = home_loan_frames(spark, data_dir)
    split = S.stratified_split(labelled, "SK_ID_CURR", "TARGET", 0.8, seed).checkpoint(eager=True)
    train = split.filter(F.col("split") == "train")
    valid = split.filter(F.col("split") == "validation")
    pre = home_loan_preprocessing(train).fit(train)
    return pre, pre.transform(train), pre.transform(valid), pre.transform(test)


def _evaluate(name: str, scored: DataFrame, split: str) -> tuple:
    scored = _probability(scored).select("label", F.col("p1").alias("score"), (F.col("p1") > F.lit(0.5)).cast("int").alias("prediction")).cache()  # scored once for both
    auc, _, _ = M.roc_auc(scored)
    c = M.confusion_counts(scored)
    scored.unpersist()
    return (name, split, auc, c[(0, 0)], c[(0, 1)], c[(1, 0)], c[(1, 1)])


def _fit_home_loan_model(name: str, pre, balanced: DataFrame) -> PipelineModel:
    fitted = HOME_LOAN_MODELS[name]().fit(balanced)
    return PipelineModel(stages=[pre, fitted])


def home_loan_training(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    pre, train, valid, test = _home_loan_split(spark, data_dir, seed)
    cores = spark.sparkContext.defaultParallelism
    balanced, train, valid = for_training(_rebalance(train, seed)), for_training(train, least=cores), for_training(valid, least=cores)

    def fit_and_evaluate(name: str) -> list[tuple]:
        model = _fit_home_loan_model(name, pre, balanced)
        save_model(spark, model, model_path(spark, data_dir, name))
        classifier = model.stages[-1]
        if name == "random_forest":
            _probability(classifier.transform(test)).select("SK_ID_CURR", F.col("p1").alias("probability")).write.parquet(
                fresh_path(spark, "home_loan_test_probabilities")
            )
        return [_evaluate(name, classifier.transform(train), "train"), _evaluate(name, classifier.transform(valid), "validation")]

    # The models do not depend on each other and are fitted at the same time.
    with ThreadPoolExecutor(max_workers=len(HOME_LOAN_MODELS)) as pool:
        rows = [row for found in pool.map(fit_and_evaluate, HOME_LOAN_MODELS) for row in found]
    return spark.createDataFrame(rows, "model string, split string, auc double, tn bigint, fp bigint, fn bigint, tp bigint")


def _saved_or_trained(spark: SparkSession, data_dir: str, name: str) -> PipelineModel:
    """The saved model of ``name``; trained and saved as home_loan_training does when absent."""
    path = model_path(spark, data_dir, name)
    saved = latest_version(spark, path)
    if saved is None:
        pre, train, _, _ = _home_loan_split(spark, data_dir)
        model = _fit_home_loan_model(name, pre, for_training(_rebalance(train)))
        saved = save_model(spark, model, path)
    return PipelineModel.load(saved)


def home_loan_scoring(spark: SparkSession, data_dir: str, model_name: str = "RDF") -> DataFrame:
    """SK_ID_CURR and P(default) of every test applicant from the named saved model."""
    key = SERVED_MODELS.get(str(model_name).upper())
    if key is None:
        raise ValueError(f"unknown model {model_name!r}; choose one of {sorted(SERVED_MODELS)}")
    model = _saved_or_trained(spark, data_dir, key)
    _, test = home_loan_frames(spark, data_dir)
    return _probability(model.transform(test)).select("SK_ID_CURR", F.col("p1").alias("probability"))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest pipeline scored before saving and after loading in a fresh session."""
    checkpoint_root(spark)
    train, test = home_loan_frames(spark, data_dir)
    pipe = Pipeline(stages=[home_loan_preprocessing(train), L.random_forest(100, 25, 42)])
    model = pipe.fit(for_training(train))
    path = save_model(spark, model, work_path(spark, "models", "home_loan_forest", data_key(spark, data_dir, "home_loans")))
    before = _probability(model.transform(test)).select("SK_ID_CURR", F.col("p1").alias("probability_before"))
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    _, test_again = home_loan_frames(fresh, data_dir)
    after = _probability(loaded.transform(test_again)).select("SK_ID_CURR", F.col("p1").alias("probability_after"))
    after.write.parquet(scores := fresh_path(spark, "scores_after_load"))
    return before.join(spark.read.parquet(scores), "SK_ID_CURR")


def default_model_training(spark: SparkSession, data_dir: str, seed: int = 42, run: str | None = None) -> DataFrame:
    """Profiles, model comparison, parameter search and final model of the delinquency table.

    Every stage writes a table of its own below the folder ``run``, by default a new one.
    A run that broke off goes on from its finished stages when its folder is named again.
    The stages don't need each other's results and run at the same time.
    """
    checkpoint_root(spark)
    run = run or fresh_path(spark, "default_model")

    def predictions() -> DataFrame:
        train, test = credit_frames(spark, data_dir, seed)
        train = for_training(train.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(20.0)).otherwise(F.lit(1.0))))
        final = Pipeline(stages=credit_preprocessing().getStages() + [L.weighted_boosting(seed=seed)]).fit(train)
        train.unpersist()
        save_model(spark, final, work_path(spark, "models", "default_probability", data_key(spark, data_dir, "credit_history")))
        scored = final.transform(test)
        return with_row_number(scored.select("row_id", L.positive_probability(scored).alias("probability")), ["row_id"], "id").select("id", "row_id", "probability")

    stages = {
        "predictions": predictions,
        "comparison": lambda: modelling.cross_validated_comparison(spark, data_dir),
        "search": lambda: modelling.randomized_search(spark, data_dir, seed=seed),
        "null_profile": lambda: profiling.null_profile_of(spark, data_dir, "credit_history"),
        "nulls_per_row": lambda: profiling.nulls_per_row(spark, data_dir),
        "describe": lambda: profiling.describe_numeric(spark, data_dir),
        "outliers": lambda: profiling.iqr_outlier_counts(spark, data_dir),
        "duplicates": lambda: profiling.duplicate_histogram(spark, data_dir),
    }

    def finish(name: str) -> None:
        if latest_version(spark, f"{run}/{name}") is None:  # attempts that broke off stay beside the new one
            version = new_version(f"{run}/{name}")
            stages[name]().write.parquet(version)
            publish(spark, version)

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(finish, stages))
    return spark.read.parquet(latest_version(spark, f"{run}/predictions"))


def scorecard_training(spark: SparkSession, data_dir: str, lowest: float = 300.0, highest: float = 850.0, seed: int = 42) -> DataFrame:
    """A points scorecard developed from the delinquency table, saved where scoring jobs find its newest version."""
    checkpoint_root(spark)
    rows = read_table(spark, data_dir, "credit_history").select("row_id", DELINQUENCY_LABEL, *DELINQUENCY_FEATURES)
    train = S.random_split(rows, "row_id", 0.7, seed).where("split = 'train'")
    card = develop_scorecard(rows, train, DELINQUENCY_FEATURES, DELINQUENCY_LABEL, lowest, highest)
    version = new_version(work_path(spark, "scorecards", data_key(spark, data_dir, "credit_history")))
    card.coalesce(1).write.parquet(version)
    publish(spark, version)
    return spark.read.parquet(version)


SVM_GRID = [(c, g, k) for c in (0.1, 1.0, 1.5, 2.0) for g in (0.01, 0.1) for k in ("rbf", "sigmoid")]


def segment_model_training(spark: SparkSession, data_dir: str, seed: int = 42, parallelism: int = 8) -> DataFrame:
    checkpoint_root(spark)
    both, _ = segment_frame(spark, data_dir)
    both = both.checkpoint(eager=True)
    labelled = S.random_split(both.filter(F.col("source") == "train"), "Loan_ID", 0.7, seed)
    train = labelled.filter(F.col("split") == "train").cache()
    valid = labelled.filter(F.col("split") == "test").cache()
    reports = fresh_path(spark, "segment_model_reports")
    default = KernelSVM(kernel="rbf", C=1.0).fit(train)
    scored = default.transform(valid).withColumn("prediction", F.col("prediction").cast("int")).withColumn(
        "label", F.col("label").cast("int")
    )
    M.confusion_matrix(scored).write.parquet(f"{reports}/confusion_matrix")
    report = M.classification_report(scored)
    report.write.parquet(f"{reports}/classification_report")
    report.filter(F.col("class_label") == "weighted avg").select("precision", "recall", "f1").write.parquet(
        f"{reports}/weighted_scores"
    )
    test = both.filter(F.col("source") == "test")
    default.transform(test).select(
        "Loan_ID", F.when(F.col("prediction") == 1.0, F.lit("N")).otherwise(F.lit("Y")).alias("prediction")
    ).write.parquet(f"{reports}/test_predictions")

    def run(kernel_setting) -> dict:
        gamma, kernel = kernel_setting
        costs = sorted({c for c, g, k in SVM_GRID if (g, k) == kernel_setting})
        models = KernelSVM(kernel=kernel, gamma=gamma).fit_costs(train, costs)
        return {(cost, gamma, kernel): M.accuracy(model.transform(valid)) for cost, model in zip(costs, models)}

    # Settings that differ in C alone share their kernel features; the others are independent fits, run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = {setting: accuracy for part in pool.map(run, dict.fromkeys((g, k) for _, g, k in SVM_GRID)) for setting, accuracy in part.items()}
    rows = [(*setting, found[setting]) for setting in SVM_GRID]
    return spark.createDataFrame(rows, "cost double, gamma double, kernel string, accuracy double")
