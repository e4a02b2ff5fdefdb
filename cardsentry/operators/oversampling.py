"""SMOTE oversampling of the fraud class as Spark joins.

SMOTE (Chawla et al., JAIR 16, 2002) adds ``floor(ratio * m - k)``
synthetic minority rows (m majority, k minority rows), each
``x + u * (y - x)`` for a minority row x, one of its 5 nearest other
minority rows y (Euclidean, ties by ``txn_id``) and ``u`` in [0, 1).

Nearest neighbours come from ``operators.neighbours``, which compares a row
only with the rows around it.  The approximate variant lets it skip leaves
near the edge of the search (``APPROXIMATE_SLACK``).

Random choices come from hashes of (seed, synthetic row number), never
from ``rand()``, so the output does not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.neighbours import nearest_neighbours
from cardsentry.operators.positions import global_positions, key_buckets
from cardsentry.sources.storage import shared_dir

SAMPLING_RATIO = 0.3
NEIGHBOURS = 5
SEED = 42
APPROXIMATE_SLACK = 0.5


class NotEnoughMinorityRows(ValueError):
    """SMOTE needs more minority rows than neighbours."""


def synthetic_count(majority: int, minority: int, ratio: float = SAMPLING_RATIO) -> int:
    """floor(ratio * majority - minority) in double precision, 0 if negative."""
    return max(0, int(math.floor(float(ratio) * float(majority) - float(minority))))


def _unit_hash(seed: int, salt: int, key: Column) -> Column:
    """Uniform double in [0, 1) from a 64-bit hash of (seed, salt, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(salt)), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def smote(train: DataFrame, features: list, label: str = "is_fraud", ratio: float = SAMPLING_RATIO,
          seed: int = SEED, k: int = NEIGHBOURS, exact: bool = True) -> DataFrame:
    """Training rows plus synthetic minority rows, marked by ``is_synthetic``.

    ``train`` holds ``txn_id``, the label (0/1, no NULLs) and the feature
    columns as doubles.  Raises :class:`NotEnoughMinorityRows` when there
    are no more than ``k`` minority rows.
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    majority, minority_n = counts.get(0, 0), counts.get(1, 0)
    out_cols = ["txn_id", "is_synthetic", label, *features]
    originals = train.select("txn_id", F.lit(False).alias("is_synthetic"), F.col(label).cast("int").alias(label), *features)
    if minority_n <= k:
        raise NotEnoughMinorityRows(f"{minority_n} minority rows; SMOTE needs more than {k}")
    new = synthetic_count(majority, minority_n, ratio)
    if new == 0:
        return originals.select(*out_cols)

    # The minority rows are read several times; a checkpoint keeps them on shared
    # storage until the result is no longer used.
    shared_dir(train.sparkSession)
    minority = train.filter(F.col(label) == 1).select("txn_id", *features).checkpoint()
    neighbours = nearest_neighbours(minority, features, k, slack=0.0 if exact else APPROXIMATE_SLACK)
    indexed = global_positions(minority, key_buckets(F.col("txn_id")), [F.col("txn_id")], out="_idx")

    spark = train.sparkSession
    draws = spark.range(new).select(
        F.col("id").alias("_draw"),
        F.floor(_unit_hash(seed, 1, F.col("id")) * minority_n).cast("bigint").alias("_idx"),
        (F.floor(_unit_hash(seed, 2, F.col("id")) * k) + 1).cast("int").alias("nn_rank"),
        _unit_hash(seed, 3, F.col("id")).alias("_u"),
    )
    # A pair of neighbours is drawn many times: its features are put together once, and the draws stay narrow.
    side = lambda rows, s: rows.select(F.col("txn_id").alias(f"{s}_txn_id"), *[F.col(f).alias(f"{s}_{f}") for f in features])
    pairs = (
        neighbours.select("x_txn_id", "nn_rank", "y_txn_id").join(side(minority, "y"), "y_txn_id").join(side(minority, "x"), "x_txn_id")
        .join(indexed.select(F.col("txn_id").alias("x_txn_id"), "_idx"), "x_txn_id")
    )
    full = draws.join(pairs, ["_idx", "nn_rank"])
    synthetic = full.select(
        F.lit(None).cast("bigint").alias("txn_id"),
        F.lit(True).alias("is_synthetic"),
        F.lit(1).cast("int").alias(label),
        *[(F.col(f"x_{f}") + F.col("_u") * (F.col(f"y_{f}") - F.col(f"x_{f}"))).alias(f) for f in features],
    )
    return originals.unionByName(synthetic).select(*out_cols)


def class_balance(train: DataFrame, label: str = "is_fraud", ratio: float = SAMPLING_RATIO) -> DataFrame:
    """Fraud share before and after oversampling and the rows it adds."""
    row = train.filter(F.col(label).isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(label) == 1, 1)).alias("frauds")
    ).first()
    rows, frauds = int(row["rows"]), int(row["frauds"])
    new = synthetic_count(rows - frauds, frauds, ratio)
    after = rows + new
    return train.sparkSession.createDataFrame(
        [(rows, frauds, frauds / rows if rows else None, new, after, (frauds + new) / after if after else None)],
        "rows_before bigint, frauds_before bigint, share_before double, synthetic_rows bigint, "
        "rows_after bigint, share_after double",
    )
