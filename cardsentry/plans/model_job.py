"""The batch model job and the queries that look inside it.

``fraud_detection_batch`` runs the whole job: rules and features on the
whole table (as the production job does, so the whole-table encodings see
test rows), the time split, zero-filled model input, SMOTE on the
labelled training rows, standardisation with the oversampled rows'
statistics, a 300-tree boosted model, and the predictions table of the
test split.  Each step writes its result to a folder of its own run:

* ``rows``        every transaction's rules, features and split
* ``balanced``    the oversampled training rows
* ``model``       the fitted ``PipelineModel`` (scaler, assembler, trees), with
                  ``scaler`` (feature, mean, scale) and ``features`` (position, feature)
* ``predictions`` every test row with every rule flag, feature and verdict

Within a Spark application a step is reused as long as the transaction files
are the same in name, size and time, and so are the settings of the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import classifier as clf
from cardsentry.operators import features as feat
from cardsentry.operators import rules
from cardsentry.operators.card_activity import with_card_activity
from cardsentry.operators.events import PART_COLUMNS
from cardsentry.operators.oversampling import class_balance, smote
from cardsentry.operators.reports import probability_threshold_sweep, verdict_disagreements
from cardsentry.operators.split import temporal_split
from cardsentry.sources.predictions import read_predictions, write_predictions
from cardsentry.sources.storage import input_version, new_output
from cardsentry.sources.transactions import (
    TRANSACTIONS_TABLE, distinct_transactions, load_transactions_table, read_table, table_path)

ROW_KEYS = ("txn_id", "split", "row_idx")


@dataclass
class BatchRun:
    """A fitted model and the folder where it is saved."""

    base: str
    features: list
    stats: list
    model: PipelineModel

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"


_KEPT: dict = {}


def _once(spark: SparkSession, data_dir: str, step: tuple, make):
    """``make()``, or its earlier result for the same application, transaction files and step."""
    version = input_version(spark, table_path(data_dir, TRANSACTIONS_TABLE))
    key = (spark.sparkContext.applicationId, version, *step)
    if key not in _KEPT:
        _KEPT[key] = make()
    return _KEPT[key]


#: Delivered columns that rules, features and split are made from, and those of them that later steps read often.
_INPUTS = ("txn_id", "trans_date_trans_time", "cc_num", "category", "amt", "gender", "state", "city_pop", "dob", "is_fraud")
_KEPT_INPUTS = ("txn_id", "cc_num", "category", "amt", "is_fraud")


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its rule columns, features and split.

    What is computed is read from a written table.  The other delivered columns
    are joined from the transactions, and only for queries that use them.
    """
    delivered = read_table(spark, data_dir, TRANSACTIONS_TABLE)

    def write() -> str:
        path = f"{new_output(spark, 'batch', data_dir)}/rows"
        # Per-card statistics once, shared by the rule and feature stages.
        inputs = distinct_transactions(delivered.select(*[c for c in delivered.columns if c in _INPUTS]))
        # The split moves every row, so it comes before the columns that rules and features add.
        split = temporal_split(with_card_activity(inputs))
        rows = feat.engineer_features(rules.apply_rules(split), fit_on=inputs)
        left_out = [c for c in _INPUTS if c not in _KEPT_INPUTS]
        rows.drop(*PART_COLUMNS, "card_mean_amt", *left_out).write.parquet(path)
        return path

    computed = spark.read.parquet(_once(spark, data_dir, ("rows",), write))
    others = [c for c in delivered.columns if c not in computed.columns]
    whole = computed.join(delivered.select("txn_id", *others).dropDuplicates(["txn_id"]), "txn_id", "left")
    return whole.select(*delivered.columns, *[c for c in computed.columns if c not in delivered.columns])


def model_input(rows: DataFrame, features: list) -> DataFrame:
    """Keys, label and zero-filled features of every row."""
    return feat.prepare_for_ml(rows, features, keys=ROW_KEYS)


def training_rows(rows: DataFrame, features: list) -> DataFrame:
    """Labelled training rows as model input."""
    prepared = model_input(rows.filter(F.col("split") == "train"), features)
    return prepared.filter(F.col("is_fraud").isNotNull()).select("txn_id", "is_fraud", *features)


def write_balanced(training: DataFrame, features: list, path: str) -> DataFrame:
    """Training rows with their synthetic frauds, written to ``path`` and read back.

    A fixed total order (a distributed sort) makes the written rows, and so the
    trees fitted on them, the same on every run over the same data.
    """
    smote(training, features).orderBy(F.col("txn_id").asc_nulls_last(), *features).write.parquet(path)
    return training.sparkSession.read.parquet(path)


def balanced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training rows and the synthetic fraud rows, read from a written table."""
    def write() -> str:
        path = f"{new_output(spark, 'batch', data_dir)}/balanced"
        rows = split_rows(spark, data_dir)
        features = feat.select_features(rows.columns)
        write_balanced(training_rows(rows, features), features, path)
        return path

    return spark.read.parquet(_once(spark, data_dir, ("balanced",), write))


def scaling(spark: SparkSession, data_dir: str) -> list:
    """(feature, mean, scale) over the oversampled training rows."""
    balanced = balanced_rows(spark, data_dir)
    return _once(spark, data_dir, ("scaler",), lambda: clf.scaler_statistics(balanced, feat.select_features(balanced.columns)))


def fit_batch(spark: SparkSession, data_dir: str, trees: int = clf.TREES) -> BatchRun:
    """Fit the classifier and save it with its scaling and feature order."""
    def fit() -> BatchRun:
        balanced, stats = balanced_rows(spark, data_dir), scaling(spark, data_dir)
        features = [feature for feature, _, _ in stats]
        run = BatchRun(new_output(spark, "batch", data_dir), features, stats, clf.fit_classifier(balanced, features, stats, trees=trees))
        run.model.write().save(run.path("model"))
        spark.createDataFrame(stats, "feature string, mean double, scale double").coalesce(1).write.parquet(run.path("scaler"))
        spark.createDataFrame(list(enumerate(features)), "position int, feature string").coalesce(1).write.parquet(
            run.path("features"))
        return run

    return _once(spark, data_dir, ("fit", trees), fit)


def held_out_input(spark: SparkSession, data_dir: str, run: BatchRun) -> DataFrame:
    """Model input of the test split's rows."""
    return model_input(split_rows(spark, data_dir).filter(F.col("split") == "test"), run.features)


def scored_rows(rows: DataFrame, model: PipelineModel, features: list) -> DataFrame:
    """``rows`` with all their columns and the model's probability, verdict and risk level."""
    carried = rows.withColumn("_row", F.struct("*"))
    scored = clf.score(model, feat.prepare_for_ml(carried, features, keys=("_row",)), ["_row"])
    return scored.select("_row.*", "ml_probability", "ml_prediction", "ml_risk_level")


def batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictions table: written with every column of every test row, and read back."""
    run = fit_batch(spark, data_dir)
    path = f"{new_output(spark, 'predictions', data_dir)}"
    test = split_rows(spark, data_dir).filter(F.col("split") == "test")
    write_predictions(scored_rows(test, run.model, run.features), path)
    return read_predictions(spark, path)


def fraud_detection_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job; returns the test split's verdicts."""
    return batch_predictions(spark, data_dir).select(
        "txn_id", "row_idx", "is_fraud", "rules_triggered", "rule_based_prediction",
        "ml_prediction", "ml_probability", "ml_risk_level",
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows plus synthetic fraud rows, exact 5-nearest-neighbour SMOTE."""
    return balanced_rows(spark, data_dir)


def smote_oversample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As smote_oversample, with neighbours from an approximate search."""
    rows = split_rows(spark, data_dir)
    features = feat.select_features(rows.columns)
    return smote(training_rows(rows, features), features, exact=False)


def class_balance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud share of the training split before and after oversampling."""
    return class_balance(temporal_split(load_transactions_table(spark, data_dir)).filter(F.col("split") == "train"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature on the training split: values filled, then mean, std, min, max."""
    rows = split_rows(spark, data_dir).filter(F.col("split") == "train")
    features = feat.select_features(rows.columns)
    filled = feat.prepare_for_ml(rows, features, keys=())
    raw = rows.agg(*[F.count(F.when(F.col(f).isNull() | F.isnan(F.col(f).cast("double")), 1)).alias(f) for f in features]).first()
    stats = filled.agg(
        *[x for i, f in enumerate(features) for x in (
            F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}"), F.min(f).alias(f"lo{i}"), F.max(f).alias(f"hi{i}"))]
    ).first()
    data = [(f, int(raw[f]), stats[f"m{i}"], stats[f"s{i}"], stats[f"lo{i}"], stats[f"hi{i}"]) for i, f in enumerate(features)]
    return spark.createDataFrame(data, "feature string, filled bigint, mean double, std double, min double, max double")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: mean and population deviation of the oversampled training rows."""
    return spark.createDataFrame(scaling(spark, data_dir), "feature string, mean double, scale double")


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the fitted boosted-tree model and its training rows."""
    run = fit_batch(spark, data_dir)
    trees = clf.tree_model(run.model)
    balanced = balanced_rows(spark, data_dir)
    counts = balanced.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_fraud") == 1, 1)).alias("f")).first()
    return spark.createDataFrame(
        [(trees.getNumTrees, trees.getOrDefault("maxDepth"), float(trees.getOrDefault("stepSize")),
          len(run.features), counts["n"], counts["f"])],
        "trees int, max_depth int, learning_rate double, features int, train_rows bigint, fraud_rows bigint",
    )


def logloss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split log loss after each boosting round."""
    run = fit_batch(spark, data_dir)
    labelled = held_out_input(spark, data_dir, run).filter(F.col("is_fraud").isNotNull())
    losses = clf.logloss_per_round(run.model, labelled)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "round int, test_logloss double")


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability and verdict of every test transaction."""
    run = fit_batch(spark, data_dir)
    return clf.score(run.model, held_out_input(spark, data_dir, run), ["txn_id"]).select("txn_id", "ml_probability", "ml_prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the model's total split gain."""
    run = fit_batch(spark, data_dir)
    return spark.createDataFrame(clf.feature_importances(run.model, run.features), "feature string, importance double")


def load_saved_model(spark: SparkSession, base: str):
    """Reload the pipeline, scaler statistics and feature order saved by the batch job."""
    model = PipelineModel.load(f"{base}/model")
    features = [r["feature"] for r in spark.read.parquet(f"{base}/features").orderBy("position").collect()]
    stats = [(r["feature"], r["mean"], r["scale"]) for r in spark.read.parquet(f"{base}/scaler").collect()]
    return model, features, stats


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with the reloaded model and compare with the fitted one."""
    run = fit_batch(spark, data_dir)
    model, features, _ = load_saved_model(spark, run.base)
    if features != run.features:
        raise ValueError(f"saved feature order {features} differs from {run.features}")
    rows = held_out_input(spark, data_dir, run)
    reloaded = clf.score(model, rows, ["txn_id"]).select("txn_id", "ml_probability")
    fitted = clf.score(run.model, rows, ["txn_id"]).select("txn_id", F.col("ml_probability").alias("_fitted"))
    return reloaded.join(fitted, "txn_id").select(
        "txn_id", "ml_probability",
        F.coalesce(F.col("ml_probability") == F.col("_fitted"), F.lit(False)).alias("same_as_fitted"),
    )


def model_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-verdict precision, recall and F1 at probability cut-offs 0.1 to 0.9."""
    return probability_threshold_sweep(batch_predictions(spark, data_dir))


def rule_model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test transactions on which the rules and the model disagree."""
    return verdict_disagreements(batch_predictions(spark, data_dir))
