"""Approximate summaries that merge across partitions.

Both aggregate partially before the shuffle (quantile sketches and
HyperLogLog++ registers), so a hot category or state costs one small
sketch per task, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error 1/QUANTILE_ACCURACY of the rows of each group (well inside 1%).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (4 sigma < 2%).
DISTINCT_RSD = 0.004


def approx_amount_quantiles(df: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per exact category: rows and approximate amount percentiles.

    Each returned value is one of the category's amounts, and the values
    are non-decreasing in the quantile.
    """
    q = df.filter(F.col("amt").isNotNull() & F.col("category").isNotNull())
    agg = q.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.percentile_approx("amt", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    names = ["p" + str(round(x * 100)) for x in quantiles]
    return agg.select(
        "category", "transactions", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_cards(df: DataFrame) -> DataFrame:
    """Per exact state (and NULL): rows and approximate distinct cards."""
    q = df.filter(F.col("cc_num").isNotNull())
    return q.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.approx_count_distinct("cc_num", DISTINCT_RSD).cast("double").alias("cards"),
    )
