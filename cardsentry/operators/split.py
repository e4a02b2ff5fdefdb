"""Time-ordered train/test split.

Rows are ordered by ``trans_datetime`` (NULL times last), ties by
``txn_id``.  The first ``floor(n * train_ratio)`` rows, computed in double
precision, are ``train``; the rest are ``test`` with ``row_idx``, their
0-based position among test rows.  Equal times may fall on both sides of
the cut.  Positions are exact and computed without a single-task sort
(``operators.positions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import ratio_or_null
from cardsentry.operators.events import with_event_time
from cardsentry.operators.positions import global_positions, time_buckets

TRAIN_RATIO = 0.7


def time_positions(df: DataFrame) -> DataFrame:
    """Add ``_position``, the 0-based place in time order, and ``_rows``, their number."""
    return global_positions(
        with_event_time(df),
        bucket=time_buckets(F.col("trans_datetime"), F.col("txn_id")),
        order=[F.col("trans_datetime").asc_nulls_last(), F.col("txn_id")],
        out="_position",
        total_out="_rows",
    )


def temporal_split(df: DataFrame, train_ratio: float = TRAIN_RATIO) -> DataFrame:
    """Add ``split`` ('train' / 'test') and ``row_idx`` (test rows only)."""
    ranked = time_positions(df)
    # Double-precision cut: 90 rows * 0.7 gives 62, as in floating point.
    cut = F.floor(F.col("_rows").cast("double") * F.lit(float(train_ratio))).cast("bigint")
    is_train = F.col("_position") < cut
    return ranked.withColumns(
        {
            "split": F.when(is_train, F.lit("train")).otherwise(F.lit("test")),
            "row_idx": F.when(~is_train, F.col("_position") - cut),
        }
    ).drop("_position", "_rows")


def split_profile(split_df: DataFrame) -> DataFrame:
    """Rows, frauds, labelled rows and fraud rate of each split."""
    agg = split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("frauds"),
        F.count("is_fraud").alias("labelled"),
    )
    names = split_df.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return names.join(agg, "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("frauds", F.lit(0)).cast("bigint").alias("frauds"),
        F.coalesce("labelled", F.lit(0)).cast("bigint").alias("labelled"),
        ratio_or_null(F.col("frauds"), F.col("labelled")).alias("fraud_rate"),
    )
