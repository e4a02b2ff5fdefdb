"""Exact global positions without sorting everything in one task.

``row_number()`` over an unpartitioned window moves every row to one
task.  Here the order key is cut into buckets: rows are counted per
bucket, a running sum over the (small) bucket table gives each bucket's
offset, and a row number inside each bucket finishes the position.  The
large side is shuffled once, by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.sources.storage import shared_dir


def global_positions(
    df: DataFrame,
    bucket: list,
    order: list,
    out: str = "position",
    total_out: str | None = None,
) -> DataFrame:
    """Add a 0-based position ``out`` in the order ``bucket`` then ``order``.

    ``bucket`` columns must be non-null and monotone with ``order`` (every
    row of an earlier bucket comes earlier in ``order``).  With
    ``total_out`` the number of rows is added as well.
    """
    names = [f"_pb{i}" for i in range(len(bucket))]
    keyed = df.withColumns({n: b for n, b in zip(names, bucket)})
    counts = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_pb_rows"))
    # The bucket table is an aggregate; its running sum runs in one task.
    along = Window.orderBy(*names)
    offsets = counts.select(
        *names,
        F.coalesce(
            F.sum("_pb_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_pb_offset"),
        F.sum("_pb_rows").over(along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_pb_total"),
    )
    joined = keyed.join(offsets, on=names, how="inner")
    inside = Window.partitionBy(*names).orderBy(*order)
    out_df = joined.withColumn(out, (F.col("_pb_offset") + F.row_number().over(inside) - 1).cast("bigint"))
    if total_out:
        out_df = out_df.withColumn(total_out, F.col("_pb_total").cast("bigint"))
    return out_df.drop(*names, "_pb_offset", "_pb_total")


def time_buckets(ts: Column, tie: Column) -> list:
    """Minute buckets for (time NULLs last, tie) order.

    Rows without a time share a far-future bucket, split by ``tie >> 16``
    so that no bucket holds more than 65,536 of them.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    return [
        F.coalesce(F.date_trunc("minute", ts), far),
        F.when(ts.isNull(), F.shiftright(tie, 16)).otherwise(F.lit(0).cast("bigint")),
    ]


def key_buckets(key: Column, bits: int = 16) -> list:
    """Buckets of consecutive ``key`` values, for ordering by one key."""
    return [F.shiftright(key, bits)]


def running(table: DataFrame, group: str, order: str, values: list, merge=F.sum, suffix: str = "_so_far") -> DataFrame:
    """Add ``<value><suffix>``: ``merge`` (``F.sum``, ``F.min`` or ``F.max``) within ``group`` up to the row, by ``order``.

    ``table`` has one row per (group, order).  Rows are range-partitioned and
    kept on shared storage, each partition is merged, and the few partition
    results give every partition its start, so no group is scanned by one task.
    """
    shared_dir(table.sparkSession)
    ranged = table.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(group, "_part").agg(*[merge(v).alias(v) for v in values]).select(
        group, "_part", *[merge(v).over(earlier).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = {F.sum: lambda a, b: F.coalesce(a, F.lit(0)) + b, F.min: F.least, F.max: F.greatest}[merge]
    return ranged.join(starts, [group, "_part"]).select(
        *table.columns, *[joined(F.col(f"_before_{v}"), merge(v).over(within)).alias(f"{v}{suffix}") for v in values])


def running_sums(table: DataFrame, group: str, order: str, values: list) -> DataFrame:
    """``running`` with sums."""
    return running(table, group, order, values)
