"""Per-card statistics without putting a whole card into one task.

Five per-row numbers depend on a transaction's card:

* ``txn_count_1h``   rows of the card in the same calendar date and hour
* ``card_mean_amt``  mean amount of the card over the whole table
* ``txn_count_total`` 1-based position in the card's time order
* ``avg_amount_expanding`` / ``std_amount_expanding`` running mean and
  sample deviation of the card's amounts, current row included

Rows are hash-partitioned once by (card, part) (``operators.events``).  An
ordinary card is one part, and plain windows over it give all five.  A busy
card, which alone could fill a task, is divided into minutes, and what its
windows find is completed by a two-level scan:

1. each minute of a busy card is summarised (rows, amount count, sum, second
   moment, min, max), and the summaries are scanned per card for the card's
   totals and for what came before each minute;
2. they are joined back on (card, part), where the rows already lie, and merged
   with the running values inside the minute.

Without a busy card the second scan does not take place.

Running second moments are merged with Chan et al.'s pairwise formula.
The moment of the earlier minutes is formed from deviations from the
card's own mean, so it stays accurate, and a run of equal amounts gives a
deviation of exactly 0 through an exact min/max check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.events import CARD_PART, MINUTES_PER_HOUR, has_busy_cards, with_card_part

ACTIVITY_COLUMNS = [
    "txn_count_1h",
    "card_mean_amt",
    "txn_count_total",
    "avg_amount_expanding",
    "std_amount_expanding",
]
PRIOR_COLUMNS = (
    "hour_rows", "prior_mean", "prior_rows", "prior_n", "prior_sum", "prior_dev", "prior_sq", "prior_min", "prior_max")


def busy_card_summary(df: DataFrame) -> DataFrame:
    """One row per part of every busy card: hour and card totals, and totals of its earlier parts."""
    slots = (
        df.filter(F.col("cc_num").isNotNull() & (F.col("card_part") > 0))
        .groupBy(*CARD_PART)
        .agg(
            F.count(F.lit(1)).alias("slot_rows"),
            F.count("amt").alias("slot_n"),
            F.sum("amt").alias("slot_sum"),
            (F.var_pop("amt") * F.count("amt")).alias("slot_m2"),
            F.min("amt").alias("slot_min"),
            F.max("amt").alias("slot_max"),
        )
    )
    card = Window.partitionBy("cc_num")
    before = (
        Window.partitionBy("cc_num")
        .orderBy("card_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    card_mean = F.try_divide(F.sum("slot_sum").over(card), F.sum("slot_n").over(card))
    slots = slots.withColumn("card_mean_amt", card_mean)
    dev = F.col("slot_sum") / F.col("slot_n") - F.col("card_mean_amt")
    slots = slots.withColumns(
        {
            # n * (slot mean - card mean): signed deviation mass of the slot
            "slot_dev": F.when(F.col("slot_n") > 0, F.col("slot_n") * dev).otherwise(0.0),
            # sum over the slot of (amt - card mean)^2, from non-negative parts
            "slot_sq": F.when(
                F.col("slot_n") > 0, F.col("slot_m2") + F.col("slot_n") * dev * dev
            ).otherwise(0.0),
        }
    )
    hour = Window.partitionBy("cc_num", F.expr(f"(card_part - 1) div {MINUTES_PER_HOUR}"))
    return slots.select(
        *CARD_PART,
        F.col("card_mean_amt").alias("prior_mean"),
        F.sum("slot_rows").over(hour).alias("hour_rows"),
        F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("prior_rows"),
        F.coalesce(F.sum("slot_n").over(before), F.lit(0)).alias("prior_n"),
        F.coalesce(F.sum("slot_sum").over(before), F.lit(0.0)).alias("prior_sum"),
        F.coalesce(F.sum("slot_dev").over(before), F.lit(0.0)).alias("prior_dev"),
        F.coalesce(F.sum("slot_sq").over(before), F.lit(0.0)).alias("prior_sq"),
        F.min("slot_min").over(before).alias("prior_min"),
        F.max("slot_max").over(before).alias("prior_max"),
    )


def _running_std(
    has_card: Column,
    n: Column,
    prior_n: Column,
    prior_sum: Column,
    prior_dev: Column,
    prior_sq: Column,
    b_n: Column,
    b_sum: Column,
    b_m2: Column,
    lo: Column,
    hi: Column,
) -> Column:
    prior_m2 = F.greatest(prior_sq - prior_dev * prior_dev / prior_n, F.lit(0.0))
    prior_mean = prior_sum / prior_n
    b_mean = b_sum / b_n
    merged = (
        F.when(prior_n == 0, b_m2)
        .when(b_n == 0, prior_m2)
        .otherwise(
            prior_m2 + b_m2 + (b_mean - prior_mean) * (b_mean - prior_mean) * prior_n * b_n / n
        )
    )
    return (
        F.when(~has_card | (n < 2) | (lo == hi), F.lit(0.0))
        .otherwise(F.sqrt(F.greatest(merged, F.lit(0.0)) / (n - 1)))
    )


def with_card_activity(df: DataFrame) -> DataFrame:
    """Add the five per-card columns of :data:`ACTIVITY_COLUMNS`.

    Rows without a card get NULL counts and means and a deviation of 0;
    rows without a valid time count in no hourly bucket and come last in
    their card's order, by ``txn_id``.
    """
    df = with_card_part(df).drop(*[c for c in ACTIVITY_COLUMNS if c in df.columns])
    part = Window.partitionBy(*CARD_PART)
    in_hour = Window.partitionBy(*CARD_PART, F.to_date("trans_datetime"), F.hour("trans_datetime"))
    running = part.orderBy(F.col("trans_datetime").asc_nulls_last(), "txn_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    busy = has_busy_cards(df)
    joined = df.join(busy_card_summary(df), CARD_PART, "left") if busy else df
    joined = joined.withColumns(
        {
            "_b_hour": F.count(F.lit(1)).over(in_hour),
            "_b_mean": F.try_divide(F.sum("amt").over(part), F.count("amt").over(part)),
            "_b_rows": F.row_number().over(running),
            "_b_n": F.count("amt").over(running),
            "_b_sum": F.sum("amt").over(running),
            "_b_m2": F.coalesce(F.var_pop("amt").over(running) * F.count("amt").over(running), F.lit(0.0)),
            "_b_min": F.min("amt").over(running),
            "_b_max": F.max("amt").over(running),
        }
    )
    return _merged(joined, busy).drop(*[c for c in joined.columns if c.startswith("_b_") or c in PRIOR_COLUMNS])


def _merged(joined: DataFrame, busy: bool) -> DataFrame:
    """The five columns from the values within a part and, for busy cards, those of the parts before it."""
    prior = {c: F.col(c) if busy else F.lit(None).cast("double") for c in PRIOR_COLUMNS}
    known = lambda name, zero: F.coalesce(prior[name], F.lit(zero))
    has_card = F.col("cc_num").isNotNull()
    prior_n = known("prior_n", 0)
    n = prior_n + F.col("_b_n")
    total = known("prior_sum", 0.0) + F.coalesce(F.col("_b_sum"), F.lit(0.0))
    return joined.withColumns(
        {
            "txn_count_1h": F.when(
                has_card & F.col("trans_datetime").isNotNull(), F.coalesce(prior["hour_rows"], F.col("_b_hour"))
            ).cast("bigint"),
            "card_mean_amt": F.when(has_card, F.coalesce(prior["prior_mean"], F.col("_b_mean"))),
            "txn_count_total": F.when(has_card, known("prior_rows", 0) + F.col("_b_rows")).cast("int"),
            "avg_amount_expanding": F.when(has_card & (n > 0), total / n),
            "std_amount_expanding": _running_std(
                has_card, n, prior_n, known("prior_sum", 0.0), known("prior_dev", 0.0), known("prior_sq", 0.0),
                F.col("_b_n"), F.col("_b_sum"), F.col("_b_m2"),
                F.least(prior["prior_min"], F.col("_b_min")), F.greatest(prior["prior_max"], F.col("_b_max")),
            ),
        }
    )
