"""Structured Streaming jobs over arriving card transactions.

The input is any streaming DataFrame with the delivery columns of
``card_txns`` (a file landing folder, a message bus, ...), read in arrival
order.  Every job keeps its progress in a streaming checkpoint and its
state in tables under a state folder, so a restart neither loses nor
doubles anything.

* ``card_hour_alerts``  Spark's own stateful operator: per day and group
  of cards, a running count for each card and clock hour, watermarked on arrival time; an hour is final
  once arrivals are more than 24 hours past its end, and its alert is
  emitted then, exactly once.
* ``rule_scoring``      keeps the rule-scored transaction table current.  A
  state for every card (``card_state``) finds the rows whose values change, and
  a micro-batch appends a new version of each; a reader takes the newest
  version per ``txn_id``.  What the changes add to or take from a day's counters
  is appended with them, so late rows move the counters of their own day.
  ``compact_scored`` gathers the newest versions, so that readers need not go
  through all earlier ones.
* ``model_scoring``     scores each arriving transaction once with the saved
  model, on features from the rows that arrived before it and itself.

Redelivered transactions are dropped by the stream's own state.  Every micro-batch writes its own
``batch_id`` partitions, so repeating one after a failure replaces what it
wrote before.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from cardsentry.operators import classifier as clf
from cardsentry.operators import features as feat
from cardsentry.operators import rules
from cardsentry.operators.arrivals import arrival_features
from cardsentry.operators.events import with_event_time
from cardsentry.sources.storage import newest_table, path_exists, ship_package
from cardsentry.streaming.card_state import rule_versions

ARRIVAL_LIMIT_HOURS = 24
ALERT_THRESHOLD = 5
RULE_STREAM_COLUMNS = (
    "txn_id", "txn_count_1h", *rules.RULE_NAMES, "rules_triggered", "rule_based_prediction",
)


# ------------------------------------------------------------------ alerts

_ALERT_OUT = "cc_num long, hour_start timestamp_ntz, transactions long"
_ALERT_STATE = "cards array<long>, hours array<long>, deadlines array<long>, counts array<long>"
#: The cards of a day share this many states; one for each card and hour would cost a call for every few rows.
CARD_GROUPS = 16


def _alert_state_fn(key, frames, state):
    """Count one day's transactions per card and hour in a group of cards; give an hour's alerts once it is final."""
    cards, hours, deadlines, numbers = state.get if state.exists else ((), (), (), ())
    counts = Counter(dict(zip(zip(cards, hours, deadlines), numbers)))
    if state.hasTimedOut:
        now = state.getCurrentWatermarkMs()
        final = {of: n for of, n in counts.items() if of[2] < now}
        counts = {of: n for of, n in counts.items() if of not in final}
        busy = [(card, pd.Timestamp(key[0]) + pd.Timedelta(hours=hour), n)
                for (card, hour, _), n in final.items() if n > ALERT_THRESHOLD]
        if busy:
            yield pd.DataFrame(busy, columns=["cc_num", "hour_start", "transactions"])
    for pdf in () if state.hasTimedOut else frames:
        counts.update(zip(pdf["cc_num"].tolist(), pdf["hour"].tolist(), pdf["deadline_ms"].tolist()))
    if counts:
        state.update((*map(list, zip(*counts)), list(counts.values())))
        state.setTimeoutTimestamp(min(deadline for _, _, deadline in counts))
    else:
        state.remove()


def card_hour_alerts(stream: DataFrame, watermark_delay: str = "1 hour") -> DataFrame:
    """Streaming alerts (cc_num, hour_start, transactions) for busy card-hours.

    A transaction counts for its card and clock hour only if it arrived
    less than 24 hours after the hour ended.  The watermark runs on the
    arrival clock; any row (even one without card or time) advances it.
    """
    ship_package(stream.sparkSession)
    arrival = F.col("ingested_at").cast("timestamp")
    df = stream.withColumn("_arrival", arrival).withWatermark("_arrival", watermark_delay)
    df = with_event_time(df)
    df = df.withColumn("hour_start", F.date_trunc("hour", F.col("trans_datetime")).cast("timestamp_ntz"))
    limit = F.col("hour_start") + F.expr(f"INTERVAL {ARRIVAL_LIMIT_HOURS + 1} HOURS")
    # One condition on the arrival: Spark applies others before the watermark, and the rows they drop would not move it.
    counted = F.col("cc_num").isNotNull() & F.col("trans_datetime").isNotNull() & F.col("_arrival").isNotNull()
    df = df.filter(F.col("ingested_at") < F.when(counted, limit))
    df = df.dropDuplicatesWithinWatermark(["txn_id"])
    df = df.select(
        "cc_num", F.hour("hour_start").cast("long").alias("hour"), "_arrival",
        F.unix_millis(limit.cast("timestamp")).alias("deadline_ms"),
        F.to_date("hour_start").alias("day"), F.pmod(F.xxhash64("cc_num"), F.lit(CARD_GROUPS)).alias("card_group"),
    )
    return df.groupBy("day", "card_group").applyInPandasWithState(
        _alert_state_fn, _ALERT_OUT, _ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def run_card_hour_alerts(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append final alerts to Parquet at ``out_path``; returns the query."""
    writer = (
        card_hour_alerts(stream).writeStream.format("parquet").option("path", out_path)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ----------------------------------------------------------- rule scoring

class RuleStateTables:
    """Locations of the rule-scoring state."""

    def __init__(self, state_dir: str):
        self.scored = f"{state_dir}/scored"
        self.compacted = f"{state_dir}/compacted"
        self.kpi_changes = f"{state_dir}/daily_changes"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append the micro-batch's rows, or replace them if it is repeated."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _before(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """What earlier micro-batches wrote."""
    known = StructType([*schema, StructField("batch_id", LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], known)
    return spark.read.schema(known).option("basePath", path).parquet(path).filter(F.col("batch_id") < batch_id)


def _newest(versions: DataFrame) -> DataFrame:
    """The last version of every transaction."""
    columns = [c for c in versions.columns if c not in ("txn_id", "batch_id")]
    return versions.groupBy("txn_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("_row")).select("txn_id", "_row.*")


_KPI_COLUMNS = ("transactions", "frauds", "flagged", "flagged_frauds")
_VERSION_COLUMNS = ("cc_num", "trans_datetime", "is_fraud", *RULE_STREAM_COLUMNS[1:])
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_PARTS = "spark.sql.shuffle.partitions"


def _counter_changes(versions: DataFrame) -> DataFrame:
    """What new versions add to the counters of their days."""
    new, fraud = F.col("was_flagged").isNull().cast("int"), F.coalesce((F.col("is_fraud") == 1).cast("int"), F.lit(0))
    flagged = F.col("rule_based_prediction") - F.coalesce("was_flagged", F.lit(0))
    changes = dict(zip(_KPI_COLUMNS, (new, new * fraud, flagged, flagged * fraud)))
    return versions.groupBy(F.to_date("trans_datetime").alias("event_date")).agg(*[F.sum(c).alias(n) for n, c in changes.items()])


def rule_scoring_batch(tables: RuleStateTables):
    """The foreachBatch function of the rule-scoring stream, whose rows are new versions."""

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, tables.scored, batch_id)
        # Read back: computing the batch a second time would go through the cards' state again.
        written = batch.sparkSession.read.schema(batch.schema).parquet(f"{tables.scored}/batch_id={batch_id}")
        _write_batch(_counter_changes(written), tables.kpi_changes, batch_id)

    return process


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).outputMode("update")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_rule_scoring(stream: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True):
    """Keep the scored table and the daily counters current; returns the query.

    The cards' state needs the RocksDB store.  Each part of it costs a store and a
    Python process in every batch, so a new query has no more parts than the cluster
    has cores; one that goes on keeps its number.  Both are set for this query only.
    """
    spark = stream.sparkSession
    ship_package(spark)
    store, parts = spark.conf.get(STATE_STORE, None), spark.conf.get(STATE_PARTS)
    spark.conf.set(STATE_STORE, ROCKSDB)
    spark.conf.set(STATE_PARTS, str(min(int(parts), spark.sparkContext.defaultParallelism)))
    try:
        return _start(rule_versions(stream), rule_scoring_batch(RuleStateTables(state_dir)), checkpoint, available_now)
    finally:
        spark.conf.set(STATE_PARTS, parts)
        spark.conf.set(STATE_STORE, store) if store else spark.conf.unset(STATE_STORE)


def _scored_versions(spark: SparkSession, tables: RuleStateTables) -> DataFrame:
    """The newest compacted table and every version written since."""
    versions = spark.read.parquet(tables.scored).select("txn_id", *_VERSION_COLUMNS, F.col("batch_id").cast("bigint"))
    path = newest_table(spark, tables.compacted)
    if path is None:
        return versions
    compacted = spark.read.parquet(path)
    through = int(path.rpartition("=")[2])
    return versions.filter(F.col("batch_id") > through).unionByName(compacted.withColumn("batch_id", F.lit(through).cast("bigint")))


def read_scored(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current rule-scored transaction table."""
    return _newest(_scored_versions(spark, RuleStateTables(state_dir)))


def compact_scored(spark: SparkSession, state_dir: str) -> None:
    """Write the current table once, for readers to start from; run it now and then, while no batch is running."""
    tables = RuleStateTables(state_dir)
    versions = _scored_versions(spark, tables)
    last = versions.agg(F.max("batch_id")).first()[0]
    if last is not None:
        _newest(versions).write.mode("overwrite").parquet(f"{tables.compacted}/through={last:012d}")


def read_daily_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current daily counters: all changes summed per event date."""
    changes = spark.read.parquet(RuleStateTables(state_dir).kpi_changes)
    return changes.groupBy("event_date").agg(*[F.sum(c).cast("bigint").alias(c) for c in _KPI_COLUMNS])


# ---------------------------------------------------------- model scoring

_HISTORY_COLUMNS = ("txn_id", "cc_num", "trans_datetime", "amt", *feat.FREQUENCY_ENCODED)


def model_scoring_batch(model, features: list, state_dir: str):
    """The foreachBatch function that scores arriving transactions; its input holds no redeliveries."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = f"{state_dir}/arrived"
        _write_batch(with_event_time(batch), arrived, batch_id)
        new = spark.read.parquet(f"{arrived}/batch_id={batch_id}")
        history = _before(spark, arrived, batch_id, new.schema).select(*_HISTORY_COLUMNS)
        timed = arrival_features(new, history).filter("trans_datetime is not null")
        prepared = feat.prepare_for_ml(timed, features)
        _write_batch(clf.score(model, prepared, ["txn_id"]), f"{state_dir}/scores", batch_id)

    return process


def run_model_scoring(stream: DataFrame, model, features: list, state_dir: str, checkpoint: str,
                      available_now: bool = True):
    """Score arriving transactions with a loaded model; returns the query."""
    return _start(stream.dropDuplicates(["txn_id"]), model_scoring_batch(model, features, state_dir), checkpoint, available_now)


def read_model_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """The score of every scored transaction."""
    return spark.read.parquet(f"{state_dir}/scores").select("txn_id", "ml_probability", "ml_prediction", "ml_risk_level")
