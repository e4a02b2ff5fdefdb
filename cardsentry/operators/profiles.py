"""Operational profiles over rule-scored transactions.

Every profile is a grouped aggregate (partial aggregation before the
shuffle, so a hot key costs one small partial row per task) or a
projection; none holds a group's rows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import ratio_or_null, ratio_or_zero
from cardsentry.operators.rules import RULE_NAMES, fired_rule_names


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def _fraud():
    return F.col("is_fraud") == 1


def _flagged():
    return F.col("rule_based_prediction") == 1


def daily_rule_kpis(scored: DataFrame) -> DataFrame:
    """Per event date (NULL for no time): transactions, frauds, flags."""
    return scored.groupBy(F.to_date("trans_datetime").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        _count_if(_fraud()).alias("frauds"),
        _count_if(_flagged()).alias("flagged"),
        _count_if(_flagged() & _fraud()).alias("flagged_frauds"),
    )


def card_rule_profile(scored: DataFrame) -> DataFrame:
    """Per card: activity, frauds, flags, busiest clock hour, mean amount."""
    return (
        scored.filter(F.col("cc_num").isNotNull())
        .groupBy("cc_num")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("transactions"),
            _count_if(_fraud()).alias("frauds"),
            _count_if(_flagged()).alias("flagged"),
            F.max("txn_count_1h").cast("bigint").alias("max_hour_count"),
            F.avg("amt").alias("mean_amt"),
        )
    )


def category_fraud_report(scored: DataFrame) -> DataFrame:
    """Per exact category text (and NULL): volume, fraud rate, rule precision."""
    agg = scored.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        _count_if(_fraud()).alias("frauds"),
        F.count("is_fraud").alias("_labelled"),
        _count_if(_flagged()).alias("flagged"),
        _count_if(_flagged() & _fraud()).alias("_flagged_frauds"),
    )
    return agg.select(
        "category", "transactions", "frauds",
        ratio_or_null(F.col("frauds"), F.col("_labelled")).alias("fraud_rate"),
        "flagged",
        ratio_or_null(F.col("_flagged_frauds"), F.col("flagged")).alias("precision"),
    )


def hour_of_day_profile(df: DataFrame) -> DataFrame:
    """Per hour of day (and NULL): transactions, frauds, fraud rate."""
    agg = df.groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        _count_if(_fraud()).alias("frauds"),
        F.count("is_fraud").alias("_labelled"),
    )
    return agg.select(
        F.col("hour").cast("int"), "transactions", "frauds",
        ratio_or_null(F.col("frauds"), F.col("_labelled")).alias("fraud_rate"),
    )


def vote_threshold_sweep(scored: DataFrame, thresholds=range(1, 6)) -> DataFrame:
    """Verdict quality if flagging at 1..5 fired rules, on labelled rows."""
    labelled = scored.filter(F.col("is_fraud").isNotNull())
    # One aggregate: a histogram of (rules_triggered, label) is enough.
    cells = []
    for t in thresholds:
        hit = F.col("rules_triggered") >= t
        cells += [
            _count_if(hit).alias(f"flagged_{t}"),
            _count_if(hit & _fraud()).alias(f"tp_{t}"),
            _count_if(~hit & _fraud()).alias(f"fn_{t}"),
        ]
    wide = labelled.agg(*cells)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(t).cast("int").alias("threshold"),
                    F.col(f"flagged_{t}").alias("flagged"),
                    F.col(f"tp_{t}").alias("tp"),
                    F.col(f"fn_{t}").alias("fn"),
                )
                for t in thresholds
            ]
        )
    )
    out = wide.select(rows)
    flagged, tp, fn = F.col("flagged"), F.col("tp"), F.col("fn")
    return out.select(
        "threshold", "flagged", "tp", "fn",
        ratio_or_zero(tp, flagged).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, flagged + tp + fn).alias("f1"),
    )


def rule_cooccurrence(scored: DataFrame) -> DataFrame:
    """Transactions where both rules of each ordered pair fire (15 pairs)."""
    pairs = [(a, b) for i, a in enumerate(RULE_NAMES) for b in RULE_NAMES[i:]]
    wide = scored.agg(
        *[_count_if((F.col(a) == 1) & (F.col(b) == 1)).alias(f"{a}__{b}") for a, b in pairs]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(a).alias("rule_a"), F.lit(b).alias("rule_b"), F.col(f"{a}__{b}").alias("both"))
                for a, b in pairs
            ]
        )
    )
    return wide.select(rows)


def flagged_alerts(scored: DataFrame) -> DataFrame:
    """Every flagged transaction with the names of the rules that fired."""
    return scored.filter(_flagged()).select(
        "txn_id", "cc_num", "trans_datetime", "amt", "rules_triggered",
        fired_rule_names().alias("reasons"),
    )


def rule_engine_measures(scored: DataFrame) -> DataFrame:
    """Hits, frauds among them and precision per rule, verdict and overall."""
    measures = [(n, F.col(n) == 1) for n in RULE_NAMES]
    measures += [("flagged", _flagged()), ("transactions", F.lit(True))]
    wide = scored.agg(
        *[x for name, cond in measures for x in (
            _count_if(cond).alias(f"{name}__hits"),
            _count_if(cond & _fraud()).alias(f"{name}__frauds"),
        )]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("measure"),
                    F.col(f"{name}__hits").alias("hits"),
                    F.col(f"{name}__frauds").alias("frauds"),
                )
                for name, _ in measures
            ]
        )
    )
    return wide.select(rows).select(
        "measure", "hits", "frauds", ratio_or_null(F.col("frauds"), F.col("hits")).alias("precision")
    )


# Arrival-delay buckets: (name, lower bound in hours inclusive, upper bound exclusive).
DELAY_BUCKETS = (
    ("under_1h", None, 1),
    ("1h_to_24h", 1, 24),
    ("1d_to_7d", 24, 168),
    ("over_7d", 168, None),
)


def late_arrival_profile(df: DataFrame) -> DataFrame:
    """How late rows arrive: count and largest delay per delay bucket.

    ``ingested_at`` is read on the same zone-less clock as the event time.
    """
    ingested = F.col("ingested_at").cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", F.col("trans_datetime"), ingested) / F.lit(3.6e9)
    bucket = F.when(F.col("trans_datetime").isNull(), F.lit("no_time"))
    for name, lo, hi in DELAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (hours >= lo)
        if hi is not None:
            cond = cond & (hours < hi)
        bucket = bucket.when(cond, F.lit(name))
    agg = df.select(bucket.alias("bucket"), F.when(F.col("trans_datetime").isNotNull(), hours).alias("h")).groupBy(
        "bucket"
    ).agg(F.count(F.lit(1)).alias("transactions"), F.max("h").alias("max_delay_hours"))
    names = df.sparkSession.createDataFrame(
        [(b[0],) for b in DELAY_BUCKETS] + [("no_time",)], "bucket string"
    )
    return names.join(F.broadcast(agg), "bucket", "left").select(
        "bucket",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        "max_delay_hours",
    )
