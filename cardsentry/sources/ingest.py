"""Ingest delivered transactions into a clean, typed table.

A delivery is valid when its time text is exactly ``yyyy-MM-dd HH:mm:ss``
and a real calendar time, and it has a card number and an amount.  Valid
transactions become the clean table (partitioned by ``event_date``);
invalid ones are kept in a quarantine table with the first failing check
(``bad_time``, ``no_card``, ``no_amount``), so nothing is lost.  A
transaction delivered more than once is kept once.

``ingest_increment`` does the same file by file.  Each run picks the
export files not yet committed, in order of their earliest arrival,
appends their new transactions and only then records the files as
committed.  A run that stops before the commit is simply repeated: rows
already in the clean or quarantine table are recognised by ``txn_id`` and not
added again.  Only the clean table's partitions of the arriving event dates
and the quarantine's of the arriving ids are read for that.

New files are looked for among the rows that arrived since the last committed
file first came, so a run does not go through the history of deliveries.  Only
a run that finds none there looks at all of them, in case a file was added
with an earlier arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.columns import strict_date
from cardsentry.operators.events import with_event_time
from cardsentry.sources.storage import clustered_by, path_exists

CLEAN_COLUMNS = (
    "txn_id", "trans_num", "trans_datetime", "cc_num", "merchant", "category", "amt", "first", "last",
    "gender", "city", "state", "city_pop", "dob", "is_fraud", "export_file", "ingested_at", "event_date",
)
QUARANTINE_COLUMNS = ("txn_id", "reason", "raw_time", "export_file", "ingested_at")


def with_ingest_checks(deliveries: DataFrame) -> DataFrame:
    """Add ``trans_datetime`` and ``reason`` (NULL when the row is valid)."""
    df = with_event_time(deliveries)
    reason = (
        F.when(F.col("trans_datetime").isNull(), F.lit("bad_time"))
        .when(F.col("cc_num").isNull(), F.lit("no_card"))
        .when(F.col("amt").isNull(), F.lit("no_amount"))
    )
    return df.withColumn("reason", reason)


def clean_rows(checked: DataFrame) -> DataFrame:
    dob = F.col("dob") if dict(checked.dtypes).get("dob") == "date" else strict_date(F.col("dob"))
    return checked.filter(F.col("reason").isNull()).withColumns(
        {"dob": dob, "event_date": F.to_date("trans_datetime")}
    ).select(*CLEAN_COLUMNS)


def quarantine_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(
        "txn_id", "reason", F.col("trans_date_trans_time").alias("raw_time"), "export_file", "ingested_at"
    )


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per ``txn_id`` (redeliveries are exact copies)."""
    return deliveries.dropDuplicates(["txn_id"])


def ingest(deliveries: DataFrame) -> tuple:
    """(clean, quarantine) DataFrames of all deliveries.

    Copies of a delivery pass or fail alike, so each side removes its own.
    """
    checked = with_ingest_checks(deliveries)
    return (clean_rows(distinct_deliveries(checked.filter(F.col("reason").isNull()))),
            quarantine_rows(distinct_deliveries(checked.filter(F.col("reason").isNotNull()))))


def write_ingest(deliveries: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write both tables."""
    clean, quarantine = ingest(deliveries)
    clustered_by(clean, "event_date", "txn_id").write.partitionBy("event_date").parquet(clean_path)
    quarantine.write.parquet(quarantine_path)


# ------------------------------------------------------------ incremental

_LOG_SCHEMA = "export_file string, first_arrival timestamp_ntz, committed_at timestamp"
#: The quarantine has one partition for each 2^24 consecutive ids.
ID_RANGE_BITS = 24


def pending_files(deliveries: DataFrame, committed: DataFrame | None = None, since=None) -> DataFrame:
    """Files not yet ``committed`` with rows that arrived at ``since`` or later, and their earliest arrival."""
    arrived = deliveries if since is None else deliveries.filter(F.col("ingested_at") >= F.lit(since))
    files = arrived.groupBy("export_file").agg(F.min("ingested_at").cast("timestamp_ntz").alias("first_arrival"))
    return files if committed is None else files.join(committed, "export_file", "left_anti")


def _next_files(spark: SparkSession, deliveries: DataFrame, log_path: str, max_files: int) -> list:
    """The next uncommitted files, as (name, earliest arrival)."""
    first = lambda files: [tuple(r) for r in files.orderBy("first_arrival", "export_file").limit(max_files).collect()]
    if not path_exists(spark, log_path):
        return first(pending_files(deliveries))
    committed = spark.read.schema(_LOG_SCHEMA).parquet(log_path)
    since = committed.agg(F.max("first_arrival")).first()[0]
    return first(pending_files(deliveries, committed, since)) or first(pending_files(deliveries, committed))


def ingest_increment(spark: SparkSession, deliveries: DataFrame, state_dir: str, max_files: int = 1000,
                     commit: bool = True) -> int:
    """Ingest the next ``max_files`` uncommitted files; returns how many.

    ``commit=False`` leaves the files uncommitted after appending, which is
    what a run that stops between the two steps leaves behind.
    """
    clean_path, quarantine_path, log_path = (f"{state_dir}/clean", f"{state_dir}/quarantine", f"{state_dir}/committed")
    batch = _next_files(spark, deliveries, log_path, max_files)
    if not batch:
        return 0
    # Literal names reach the scan, which skips row groups of other files.
    new_clean, new_bad = ingest(deliveries.filter(F.col("export_file").isin([name for name, _ in batch])))
    new_bad = new_bad.withColumn("id_range", F.shiftright("txn_id", ID_RANGE_BITS))
    if path_exists(spark, clean_path):
        dates = [r["event_date"] for r in new_clean.select("event_date").distinct().collect()]
        seen = spark.read.schema(new_clean.schema).parquet(clean_path).filter(F.col("event_date").isin(dates))
        new_clean = new_clean.join(seen.select("event_date", "txn_id"), ["event_date", "txn_id"], "left_anti")
    if path_exists(spark, quarantine_path):
        ranges = [r["id_range"] for r in new_bad.select("id_range").distinct().collect()]
        seen_bad = spark.read.schema(new_bad.schema).parquet(quarantine_path).filter(F.col("id_range").isin(ranges))
        new_bad = new_bad.join(seen_bad.select("id_range", "txn_id"), ["id_range", "txn_id"], "left_anti")
    # Rows now valid but quarantined earlier cannot occur: copies are identical.
    clustered_by(new_clean, "event_date", "txn_id").write.mode("append").partitionBy("event_date").parquet(clean_path)
    clustered_by(new_bad, "id_range", "txn_id").write.mode("append").partitionBy("id_range").parquet(quarantine_path)
    if commit:
        spark.createDataFrame(batch, "export_file string, first_arrival timestamp_ntz").withColumn(
            "committed_at", F.current_timestamp()
        ).write.mode("append").parquet(log_path)
    return len(batch)


def ingest_all(spark: SparkSession, deliveries: DataFrame, state_dir: str, max_files: int = 1000) -> None:
    """Run increments until every file is committed."""
    while ingest_increment(spark, deliveries, state_dir, max_files):
        pass


def read_clean(spark: SparkSession, deliveries: DataFrame, state_dir: str) -> DataFrame:
    """The clean table of an incremental ingest, typed as its deliveries make it even when no row is in it."""
    return spark.read.schema(ingest(deliveries)[0].schema).parquet(f"{state_dir}/clean")
