"""Event time, and how the rows of one card are divided between tasks.

Per-card work (hourly counts, whole-card means, running statistics) is
partitioned by ``(cc_num, card_part)``.  An ordinary card is a single part.  A
card with over ``BUSY_CARD_ROWS`` rows, which may hold a large share of the
table, has one part for each minute; its rows without a valid time are divided
by their ``txn_id``.  Rows without a card need no common place and are divided
the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import strict_timestamp_ntz
from cardsentry.operators.lookup import join_lookup

#: Rows of a card from which it is divided; fewer are one window's work.
BUSY_CARD_ROWS = 100_000
#: Part numbers of rows without a valid time start here, after every minute's.
NO_TIME_PART = 1 << 40
#: Rows are divided by ``txn_id >> ID_BITS`` where there is no time.
ID_BITS = 16
MINUTES_PER_HOUR = 60
DAYS_BEFORE_1970 = 719_162  # from 0001-01-01

CARD_PART = ["cc_num", "card_part"]
PART_COLUMNS = ["card_part"]


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``trans_datetime`` (zone-less) and ``hour`` unless present."""
    if "trans_datetime" not in df.columns:
        df = df.withColumn(
            "trans_datetime", strict_timestamp_ntz("trans_date_trans_time")
        )
    if "hour" not in df.columns:
        df = df.withColumn("hour", F.hour("trans_datetime"))
    return df


def with_card_part(df: DataFrame, busy_rows: int | None = None) -> DataFrame:
    """Add ``card_part`` (never null) unless present.

    The cards are counted first.  Whether any is busy is kept with the column,
    for later stages to know (``has_busy_cards``).
    """
    df = with_event_time(df)
    if "card_part" in df.columns:
        return df
    busy_rows = BUSY_CARD_ROWS if busy_rows is None else busy_rows
    counts = df.filter(F.col("cc_num").isNotNull()).groupBy(F.col("cc_num").alias("_busy")).agg(F.count(F.lit(1)).alias("_n"))
    busy = counts.filter(F.col("_n") > busy_rows).select("_busy", F.lit(True).alias("_split"))
    any_busy = not busy.isEmpty()
    by_id = F.shiftright("txn_id", ID_BITS) + NO_TIME_PART
    part = F.when(F.col("cc_num").isNull(), by_id)
    if any_busy:
        df = join_lookup(df, busy, F.col("cc_num"), "_busy")
        # From the parts of the clock time, so that no session time zone moves it.
        days = F.unix_date(F.to_date("trans_datetime")) + DAYS_BEFORE_1970
        minute = (days.cast("bigint") * 24 + F.hour("trans_datetime")) * MINUTES_PER_HOUR + F.minute("trans_datetime") + 1
        part = part.when(F.col("_split"), F.coalesce(minute, by_id))
    return df.withColumn("card_part", part.otherwise(F.lit(0)).cast("bigint")).drop("_split").withMetadata(
        "card_part", {"busy_cards": any_busy})


def has_busy_cards(df: DataFrame) -> bool:
    """Whether some card of a table with ``card_part`` has more than one part."""
    return df.schema["card_part"].metadata.get("busy_cards", True)
