"""Lasting rises in a card's spending, by a cumulative sum of its deviations.

Every purchase is compared with the card's mean in units of its deviation.  What
exceeds half a deviation adds up, what falls short takes away, and the sum
never falls below zero.  A high sum means that spending rose and stayed high;
one purchase alone counts for at most three deviations.

The sum at a row is the running total of all steps less its lowest point so
far, so it comes from running sums and minima.  An ordinary card is one window;
a busy card's rows are divided between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.events import with_event_time
from cardsentry.operators.lookup import small_or_none
from cardsentry.operators.positions import running

SLACK = 0.5
MOST_DEVIATIONS = 3.0
ALARM = 5.0
#: A sum below this is zero but for rounding.
NOTHING = 1e-6
BUSY_CARD_ROWS = 100_000


def _in_window(rows: DataFrame, value: str, merge, out: str) -> DataFrame:
    along = Window.partitionBy("cc_num").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(out, merge(value).over(along))


def _in_parts(rows: DataFrame, value: str, merge, out: str) -> DataFrame:
    return running(rows, "cc_num", "moment", [value], merge).withColumnRenamed(f"{value}_so_far", out)


def _episodes(rows: DataFrame, running_value) -> DataFrame:
    """One row per rise, from rows with ``step``; ``running_value`` merges along a card's rows."""
    rows = running_value(rows, "step", F.sum, "total")
    rows = running_value(rows, "total", F.min, "lowest")
    level = F.col("total") - F.least("lowest", F.lit(0.0))
    rows = rows.withColumn("level", F.when(level < NOTHING, 0.0).otherwise(level))
    rows = running_value(rows.withColumn("rest", (F.col("level") == 0).cast("bigint")), "rest", F.sum, "rests")
    alarmed = F.col("level") > ALARM
    return rows.filter("level > 0").groupBy("cc_num", "rests").agg(
        F.min("moment").alias("first"), F.max("moment").alias("last"), F.min(F.when(alarmed, F.col("moment"))).alias("alarm"),
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("frauds"), F.avg("amt").alias("mean_amt"),
    ).filter("alarm is not null")


def spending_shifts(txns: DataFrame, busy_rows: int = BUSY_CARD_ROWS) -> DataFrame:
    """Every lasting rise of every card, with its first row, its alarm and its end.

    ``txns`` holds each transaction once; rows without card, amount or valid
    time are left out, and a card whose amounts are all equal has no rise.
    """
    rows = with_event_time(txns).filter("cc_num is not null and amt is not null and trans_datetime is not null").select(
        "cc_num", F.struct("trans_datetime", "txn_id").alias("moment"), "amt", "is_fraud")
    step = F.least((F.col("amt") - F.col("mean")) / F.col("deviation"), F.lit(MOST_DEVIATIONS)) - SLACK
    usual = {"mean": F.avg("amt"), "deviation": F.stddev_pop("amt"), "low": F.min("amt"), "high": F.max("amt")}
    steps = lambda some: some.filter("low < high").withColumn("step", step)
    busy = rows.groupBy("cc_num").agg(F.count(F.lit(1)).alias("n"), *[c.alias(n) for n, c in usual.items()]).filter(
        F.col("n") > busy_rows)
    any_busy = not busy.isEmpty()
    if any_busy:
        busy = small_or_none(busy) or busy
    ordinary = rows.join(busy.select("cc_num"), "cc_num", "left_anti") if any_busy else rows
    card = Window.partitionBy("cc_num")
    found = _episodes(steps(ordinary.withColumns({n: c.over(card) for n, c in usual.items()})), _in_window)
    if any_busy:
        found = found.unionByName(_episodes(steps(rows.join(busy, "cc_num")), _in_parts))
    return found.select(
        "cc_num", F.col("first.txn_id").alias("first_txn_id"), F.col("first.trans_datetime").alias("started_at"),
        F.col("alarm.trans_datetime").alias("alarm_at"), F.col("last.trans_datetime").alias("ended_at"),
        "transactions", "frauds", "mean_amt")
