"""Queries that review the verdicts: errors, ranking, drift, leaks, case files and a backtest."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.columns import risk_level
from cardsentry.operators import classifier as clf
from cardsentry.operators import features as feat
from cardsentry.operators import calibration, explanations, investigations, model_checks, reports, rule_search, rules
from cardsentry.operators.oversampling import NEIGHBOURS
from cardsentry.operators.spending import spending_shifts as find_spending_shifts
from cardsentry.operators.split import time_positions
from cardsentry.plans import queries
from cardsentry.plans.model_job import batch_predictions, fit_batch, held_out_input, scored_rows, split_rows, write_balanced
from cardsentry.sources.predictions import read_predictions, write_predictions
from cardsentry.sources.storage import new_output


def outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets missed frauds and false alarms apart: mean rule flags and features per outcome.

    Writes the predictions table with every flag and feature of every test row.
    """
    path = new_output(spark, "predictions_profiled", data_dir)
    test = split_rows(spark, data_dir).filter(F.col("split") == "test")
    write_predictions(queries.with_stand_in_verdicts(test), path)
    pred = read_predictions(spark, path)
    features = feat.select_features(pred.columns)
    filled = feat.prepare_for_ml(pred, features, keys=("rule_based_prediction", "ml_prediction", *rules.RULE_NAMES))
    return model_checks.outcome_profile(filled, [*rules.RULE_NAMES, *features])


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well rules and score rank frauds above legitimate transactions, whatever the cut-off."""
    return model_checks.ranking_quality(queries.stand_in_predictions(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model features moved between the training and the test period."""
    rows = split_rows(spark, data_dir)
    features = feat.select_features(rows.columns)
    return model_checks.feature_drift(feat.prepare_for_ml(rows, features, keys=("split",)), features)


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants by the share of their customers' cards that saw fraud afterwards."""
    return investigations.compromised_merchants(queries.transactions(spark, data_dir))


def case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every answered lookup: the transaction and its card's day before, with both verdicts."""
    rows = queries.with_stand_in_verdicts(split_rows(spark, data_dir))
    tested = F.col("split") == "test"
    rows = rows.withColumns({c: F.when(tested, F.col(c)) for c in ("ml_probability", "ml_prediction")})
    found = queries.transaction_lookup(spark, data_dir).filter("status = 'ok'")
    return investigations.case_files(found.select("request_id", "txn_id"), rows)


def fraud_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds that hang together through cards or merchants, as incidents; every fraud's incident is written."""
    path = f"{new_output(spark, 'incidents', data_dir)}/members"
    investigations.incident_members(queries.transactions(spark, data_dir)).write.parquet(path)
    return investigations.incident_summary(spark.read.parquet(path))


def spending_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a card's spending rose and stayed high, which rules on single amounts miss."""
    return find_spending_shifts(queries.transactions(spark, data_dir))


def f1_gain_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of both approaches and the gain, with how far the choice of tested transactions may move them."""
    return model_checks.f1_margins(queries.stand_in_predictions(spark, data_dir))


def learned_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rules learned from the training period, and what each catches first, then and afterwards.

    Writes the rules' precision, recall and F1 on the test period, beside those of the hand-set rules.
    """
    base = new_output(spark, "learned_rules", data_dir)
    rows = split_rows(spark, data_dir).filter("is_fraud is not null")
    steps = rule_search.percentile_steps(rows.filter("split = 'train'"))
    rule_search.cells(rows, steps, keys=["split"]).write.parquet(f"{base}/cells")
    cells = spark.read.parquet(f"{base}/cells")
    learned = rule_search.learn_rules(cells.filter("split = 'train'"), steps)

    tested = rows.filter("split = 'test'").withColumn("learned_prediction", rule_search.flagged_by_any(learned))
    approaches = [("learned_rules", "learned_prediction"), ("rules", "rule_based_prediction")]
    reports.classification_metrics(reports.confusion_matrix(tested, approaches)).write.parquet(f"{base}/test_metrics")

    caught = lambda what, split: F.coalesce(F.sum(F.when(F.col("split") == split, F.col(what))), F.lit(0))
    counts = cells.groupBy(rule_search.first_rule(learned).alias("rule")).agg(
        caught("rows", "train").alias("flagged"), caught("frauds", "train").alias("frauds"),
        caught("rows", "test").alias("test_flagged"), caught("frauds", "test").alias("test_frauds"))
    listed = spark.createDataFrame(
        [(number, *rule.values()) for number, rule in enumerate(learned, 1)],
        "rule int, category string, min_amt double, min_ratio double, min_count bigint, from_hour int, to_hour int")
    return listed.join(counts, "rule")


def verdict_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every feature pushed each test transaction's fraud score up or down."""
    run = fit_batch(spark, data_dir)
    explainer = explanations.load_explainer(spark, run.path("model"), run.model)
    return explanations.explain(held_out_input(spark, data_dir, run), run.model, explainer, run.features)


def calibrated_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's probabilities corrected by the first half of the test period, with the risk levels they give.

    Writes the correction, for scores to come, the corrected rows, and the
    squared errors before and after on the other half.
    """
    base = new_output(spark, "calibration", data_dir)
    scored = batch_predictions(spark, data_dir).select("txn_id", "row_idx", "is_fraud", "ml_probability")
    scored = scored.withColumn("is_calibration", F.col("row_idx") < scored.count() // 2)
    calibration.fit_correction(scored.filter("is_calibration")).coalesce(1).write.parquet(f"{base}/correction")
    correction = spark.read.parquet(f"{base}/correction")
    rows = scored.withColumn("calibrated_probability", calibration.corrected(correction))
    rows.withColumn("calibrated_risk_level", risk_level("calibrated_probability")).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    calibration.squared_errors(rows.filter("not is_calibration")).coalesce(1).write.parquet(f"{base}/errors")
    return rows.select("txn_id", "row_idx", "is_fraud", "is_calibration", "ml_probability", "calibrated_probability",
                       "calibrated_risk_level")


FOLDS = 4


def walk_forward_backtest(spark: SparkSession, data_dir: str, trees: int = clf.TREES) -> DataFrame:
    """Rules and model on each next fifth of the time order, the model refitted on all fifths before it.

    Every fold's training rows are oversampled, scaled and fitted as in the
    batch job.  The folds are independent, so their fits share the cluster.
    """
    blocks = FOLDS + 1
    ranked = time_positions(split_rows(spark, data_dir))
    passed = sum((F.col("_position") >= F.expr(f"_rows * {b} div {blocks}")).cast("int") for b in range(1, blocks))
    rows = ranked.filter(F.col("is_fraud").isNotNull()).withColumn("block", passed + 1).drop("_position", "_rows")
    path = new_output(spark, "backtest", data_dir)
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    features = feat.select_features(rows.columns)
    sizes = {r["block"]: r for r in rows.groupBy("block").agg(F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").alias("frauds")).collect()}
    size = lambda block, what: sizes[block][what] if block in sizes else 0

    def quality(pred: DataFrame, approach: tuple) -> tuple:
        found = reports.classification_metrics(reports.confusion_matrix(pred, [approach])).first()
        return found["precision"], found["recall"], found["f1"]

    def fold(number: int) -> tuple:
        trained = [size(b, "rows") for b in range(1, number + 1)]
        frauds = sum(size(b, "frauds") for b in range(1, number + 1))
        test = rows.filter(F.col("block") == number + 1)
        ml = (None, None, None)
        if NEIGHBOURS < frauds < sum(trained):
            training = feat.prepare_for_ml(rows.filter(F.col("block") <= number), features)
            balanced = write_balanced(training, features, f"{path}/balanced-{number}")
            model = clf.fit_classifier(balanced, features, clf.scaler_statistics(balanced, features), trees=trees)
            ml = quality(scored_rows(test, model, features), ("ml", "ml_prediction"))
        return (number, sum(trained), size(number + 1, "rows"), size(number + 1, "frauds"),
                *quality(test, ("rules", "rule_based_prediction")), *ml)

    with ThreadPoolExecutor(FOLDS) as pool:
        found = list(pool.map(fold, range(1, FOLDS + 1)))
    scores = ", ".join(f"{a}_{m} double" for a in ("rules", "ml") for m in reports.METRICS)
    return spark.createDataFrame(found, f"fold int, train_rows bigint, test_rows bigint, test_frauds bigint, {scores}")
