"""One function per named query: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the Parquet tables ``card_txns``, ``export_lines`` and
``lookup_requests``.  Every query reads the whole tables; redelivered
transactions count once.  Result columns are exactly the documented ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import features as feat
from cardsentry.operators import profiles, reports, rules
from cardsentry.operators.split import split_profile, temporal_split
from cardsentry.sources.storage import new_output, newest_output
from cardsentry.sources.transactions import (
    LOOKUP_REQUESTS_TABLE,
    TRANSACTIONS_TABLE,
    UPLOAD_LINES_TABLE,
    load_transactions_table,
    read_table,
)


# ------------------------------------------------------------ building blocks

def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered transactions, each once, with parsed event time."""
    return load_transactions_table(spark, data_dir)


def scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with every rule column."""
    return rules.apply_rules(transactions(spark, data_dir))


def featured_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with every model feature."""
    return feat.engineer_features(transactions(spark, data_dir))


def with_stand_in_verdicts(rows: DataFrame) -> DataFrame:
    """Rows with the stand-in score and the verdict and risk level it gives."""
    return reports.with_verdict_columns(rows.withColumn("ml_probability", reports.stand_in_probability()))


def stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split rows with rule verdicts and the stand-in score."""
    scored = temporal_split(scored_transactions(spark, data_dir))
    return with_stand_in_verdicts(scored.filter(F.col("split") == "test")).select(*reports.PREDICTION_COLUMNS)


# ------------------------------------------------------------------- rules

def parse_event_time(spark, data_dir):
    """Each transaction's strictly parsed zone-less event time and its hour."""
    return transactions(spark, data_dir).select("txn_id", "trans_datetime", "hour")


def card_hour_counts(spark, data_dir):
    """Per transaction: rows of the same card in the same calendar date and clock hour."""
    return scored_transactions(spark, data_dir).select("txn_id", "cc_num", "txn_count_1h")


def _rule_column(name):
    def query(spark, data_dir):
        return scored_transactions(spark, data_dir).select("txn_id", name)

    query.__name__ = name
    query.__doc__ = f"Per transaction: ``{name}``."
    return query


rule_high_frequency = _rule_column("rule_high_frequency")
rule_night_transaction = _rule_column("rule_night_transaction")
rule_high_amount = _rule_column("rule_high_amount")
rule_round_amount = _rule_column("rule_round_amount")
rule_risky_category = _rule_column("rule_risky_category")
rules_triggered = _rule_column("rules_triggered")
rule_based_prediction = _rule_column("rule_based_prediction")


def apply_rules(spark, data_dir):
    """Every transaction with time, hourly count, the five rule flags, their sum and the verdict."""
    return scored_transactions(spark, data_dir).select("txn_id", *rules.RULE_OUTPUT_COLUMNS)


def rule_hit_summary(spark, data_dir):
    """How many transactions each rule fired on, and how many the vote flagged."""
    return rules.rule_hit_summary(scored_transactions(spark, data_dir))


def rule_explanations(spark, data_dir):
    """One reason row per transaction and fired rule, with the rule's description."""
    return rules.rule_explanations(scored_transactions(spark, data_dir))


def rule_precision_check(spark, data_dir):
    """Flagged transactions, frauds among them and their ratio, over the whole table."""
    return reports.rule_precision_check(scored_transactions(spark, data_dir))


def fraud_stats(spark, data_dir):
    """Total, fraud count, fraud rate (unlabelled rows in the divisor) and legitimate count."""
    return reports.fraud_stats(transactions(spark, data_dir))


def daily_rule_kpis(spark, data_dir):
    """Per event date: transactions, frauds, rule-flagged and flagged frauds."""
    return profiles.daily_rule_kpis(scored_transactions(spark, data_dir))


def card_rule_profile(spark, data_dir):
    """Per card: activity, frauds, flags, busiest clock hour and mean amount."""
    return profiles.card_rule_profile(scored_transactions(spark, data_dir))


def category_fraud_report(spark, data_dir):
    """Per exact category text: volume, fraud rate, flags and rule precision."""
    return profiles.category_fraud_report(scored_transactions(spark, data_dir))


def hour_of_day_profile(spark, data_dir):
    """Per hour of day: transactions, frauds and fraud rate, to check both night windows."""
    return profiles.hour_of_day_profile(transactions(spark, data_dir))


def vote_threshold_sweep(spark, data_dir):
    """Rule-verdict quality if flagging at one to five fired rules."""
    return profiles.vote_threshold_sweep(scored_transactions(spark, data_dir))


def rule_cooccurrence(spark, data_dir):
    """How often each pair of rules fires on the same transaction."""
    return profiles.rule_cooccurrence(scored_transactions(spark, data_dir))


def flagged_alerts(spark, data_dir):
    """The alert queue: every flagged transaction with the names of the rules that fired."""
    return profiles.flagged_alerts(scored_transactions(spark, data_dir))


def late_arrival_profile(spark, data_dir):
    """Arrival delays in buckets, to size how long streaming jobs wait for late rows."""
    return profiles.late_arrival_profile(transactions(spark, data_dir))


# ---------------------------------------------------------------- features

def _feature_column(name, stage):
    def query(spark, data_dir):
        return stage(transactions(spark, data_dir)).select("txn_id", name)

    query.__name__ = name.lower()
    query.__doc__ = f"Per transaction: ``{name}``."
    return query


day_of_week = _feature_column("day_of_week", feat.with_time_features)
is_weekend = _feature_column("is_weekend", feat.with_time_features)
is_night = _feature_column("is_night", feat.with_time_features)
is_morning = _feature_column("is_morning", feat.with_time_features)
txn_count_total = _feature_column("txn_count_total", feat.with_card_features)
avg_amount_expanding = _feature_column("avg_amount_expanding", feat.with_card_features)
std_amount_expanding = _feature_column("std_amount_expanding", feat.with_card_features)
amount_vs_avg_ratio = _feature_column("amount_vs_avg_ratio", feat.with_card_features)
gender_m = _feature_column("gender_M", feat.with_holder_features)
state_frequency = _feature_column("state_frequency", lambda txns: feat.with_frequency_features(txns, columns=("state",)))
category_frequency = _feature_column(
    "category_frequency", lambda txns: feat.with_frequency_features(txns, columns=("category",)))
city_pop_log = _feature_column("city_pop_log", feat.with_holder_features)
age = _feature_column("age", feat.with_holder_features)

ENGINEERED_COLUMNS = (
    "trans_datetime", "hour", "day_of_week", "is_weekend", "is_night", "is_morning",
    "txn_count_total", "avg_amount_expanding", "std_amount_expanding", "amount_vs_avg_ratio",
    "gender_M", "state_frequency", "category_frequency", "city_pop_log", "age",
)


def engineer_features(spark, data_dir):
    """Every transaction with all time, per-card running and categorical features."""
    return featured_transactions(spark, data_dir).select("txn_id", *ENGINEERED_COLUMNS)


def select_features(spark, data_dir):
    """The ordered model input features present after feature engineering."""
    names = feat.engineered_features(read_table(spark, data_dir, TRANSACTIONS_TABLE).columns)
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


def prepare_for_ml(spark, data_dir):
    """Model input rows: features as doubles with missing values filled by 0, label unfilled."""
    featured = featured_transactions(spark, data_dir)
    return feat.prepare_for_ml(featured, feat.select_features(featured.columns))


# ------------------------------------------------------------------- split

def temporal_split_query(spark, data_dir):
    """Train/test assignment by time (first 70%) and each test row's position."""
    return temporal_split(transactions(spark, data_dir)).select("txn_id", "split", "row_idx")


def split_profile_query(spark, data_dir):
    """Size, fraud count, labelled count and fraud rate of each split."""
    return split_profile(temporal_split(transactions(spark, data_dir)))


# --------------------------------------------------- predictions and reports


def risk_level(spark, data_dir):
    """Per test transaction: the stand-in score and its High / Medium / Low level."""
    return stand_in_predictions(spark, data_dir).select("txn_id", "ml_probability", "ml_risk_level")


def risk_level_summary(spark, data_dir):
    """Prediction rows, frauds and fraud rate per risk level (all three present)."""
    return reports.risk_level_summary(stand_in_predictions(spark, data_dir))


def overview_kpis(spark, data_dir):
    """Headline figures of the predictions table."""
    return reports.overview_kpis(stand_in_predictions(spark, data_dir))


def label_distribution(spark, data_dir):
    """Prediction rows per label value, most frequent first."""
    return reports.label_distribution(stand_in_predictions(spark, data_dir))


def confusion_matrix(spark, data_dir):
    """TN, FP, FN, TP of the rule verdict and of the model verdict."""
    return reports.confusion_matrix(stand_in_predictions(spark, data_dir))


def classification_metrics(spark, data_dir):
    """Precision, recall and F1 of the fraud class per approach."""
    return reports.classification_metrics(reports.confusion_matrix(stand_in_predictions(spark, data_dir)))


def approach_comparison(spark, data_dir):
    """Metrics side by side, with the model's relative F1 gain over the rules."""
    return reports.approach_comparison(classification_metrics(spark, data_dir))


def run_summary(spark, data_dir):
    """Dataset size and fraud rate, split sizes, both F1 scores and the gain."""
    rows = with_stand_in_verdicts(temporal_split(scored_transactions(spark, data_dir)))
    test, labelled = F.col("split") == "test", F.col("is_fraud").isNotNull()
    right = {a: test & labelled & (F.col(c) == 1) & (F.col("is_fraud") == 1) for a, c in reports.APPROACHES}
    flagged = {a: test & labelled & (F.col(c) == 1) for a, c in reports.APPROACHES}
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    data = rows.agg(
        F.count(F.lit(1)).alias("dataset_rows"), F.avg(F.col("is_fraud").cast("double")).alias("dataset_fraud_rate"),
        count(~test, "train"), count(test, "test"), count(test & (F.col("is_fraud") == 1), "frauds"),
        *[count(c, f"right_{a}") for a, c in right.items()], *[count(c, f"flagged_{a}") for a, c in flagged.items()],
    ).first()
    f1 = {a: 2 * data[f"right_{a}"] / max(data["frauds"] + data[f"flagged_{a}"], 1) for a, _ in reports.APPROACHES}
    gain = 0.0 if f1["rules"] == 0 else (f1["ml"] - f1["rules"]) / f1["rules"] * 100.0
    return spark.createDataFrame(
        [(data["dataset_rows"], data["dataset_fraud_rate"], data["train"], data["test"],
          f1["rules"], f1["ml"], gain)],
        "dataset_rows bigint, dataset_fraud_rate double, train_rows bigint, test_rows bigint, "
        "f1_rules double, f1_ml double, f1_gain_pct double",
    )


def sample_transactions(spark, data_dir, seed: int | None = None):
    """Five distinct test positions drawn uniformly, for users to look up."""
    return reports.sample_positions(stand_in_predictions(spark, data_dir), 5, seed)


def transaction_verdicts(spark, data_dir):
    """Per prediction row: each approach's verdict and whether it matches the label."""
    return reports.transaction_verdicts(stand_in_predictions(spark, data_dir))


# ------------------------------------------------------- uploads and ingest


def ingest_card_txns(spark, data_dir):
    """Validated, deduplicated transactions written partitioned by event date; rejects are set aside."""
    from cardsentry.sources.ingest import CLEAN_COLUMNS, write_ingest

    base = new_output(spark, "ingest", data_dir)
    write_ingest(read_table(spark, data_dir, TRANSACTIONS_TABLE), f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/clean").select(*CLEAN_COLUMNS)


def quarantine_bad_rows(spark, data_dir):
    """Every rejected delivery with the first check it failed."""
    from cardsentry.sources.ingest import ingest

    return ingest(read_table(spark, data_dir, TRANSACTIONS_TABLE))[1]


def incremental_ingest(spark, data_dir, max_files: int = 1000):
    """File-by-file ingest over several runs; returns the clean table."""
    from cardsentry.sources.ingest import CLEAN_COLUMNS, ingest_all, read_clean

    deliveries, state = read_table(spark, data_dir, TRANSACTIONS_TABLE), new_output(spark, "incremental", data_dir)
    ingest_all(spark, deliveries, state, max_files)
    return read_clean(spark, deliveries, state).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- sketches

def approx_amount_quantiles(spark, data_dir):
    """Approximate median, 90th and 99th percentile amount per category."""
    from cardsentry.operators.sketches import approx_amount_quantiles as quantiles

    return quantiles(transactions(spark, data_dir))


def approx_distinct_cards(spark, data_dir):
    """Approximate distinct cards per cardholder state."""
    from cardsentry.operators.sketches import approx_distinct_cards as distinct_cards

    return distinct_cards(transactions(spark, data_dir))
