"""Shards that each hold the corpus mixture: proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source.  The
row ranked ``r`` of ``n`` stands at the fraction ``(r - 1/2) / n`` of its
source; sorting all rows by that fraction interleaves the sources in
proportion, so any contiguous cut has the mixture of the whole table.

No source is ever sorted by one task.  A rank is the number of rows in
earlier hash slices of the source plus the row's place in its own slice,
and the global position of a fraction slice follows from the source totals
alone, by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.tables import table, whole_text

SHARDS = 8
SEED = 17
#: Rows that one window group may hold on average.
ROWS_PER_SLICE = 500


def _slice_bits(rows: int) -> int:
    return max(4, min(24, (rows // ROWS_PER_SLICE).bit_length()))


def interleaved_shards(rows: DataFrame, shards: int = SHARDS, key: str = "doc_id",
                       stratum: str = "source", seed: int = SEED) -> DataFrame:
    """Every row of ``rows`` with its ``shard`` (from 0) and gapless ``slot`` in it.

    Row counts of shards differ by at most one, and each shard holds every
    stratum in its share of the whole.  All columns are kept; input columns
    called ``shard`` or ``slot`` are replaced.  Null strata form one stratum,
    null keys are ranked like any other, repeated rows are placed one by one,
    and an empty table gives an empty result.  Only the row's own columns
    travel, so pass a narrow frame when the texts are not needed.
    """
    total = rows.count()
    bits = _slice_bits(total)
    slices = 1 << bits
    keep = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    shuffled = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.when(F.col(stratum).isNull(), "").otherwise(F.concat(F.lit("="), F.col(stratum).cast("string"))).alias("st"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1).alias("draw"),
    ).withColumn("cell", F.shiftright("draw", 63 - bits))

    cells = shuffled.groupBy("st", "cell").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("st").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        "st", "cell",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("st")).alias("size"),
    )
    in_cell = Window.partitionBy("st", "cell").orderBy("draw", F.xxhash64("row"))
    ranked = (
        shuffled.join(starts, ["st", "cell"])
        .withColumn("odd", 2 * (F.col("before") + F.row_number().over(in_cell)) - 1)
        # floor of the fraction odd / (2 size), in slices
        .withColumn("band", F.expr(f"(odd * {slices}) div (2 * size)"))
    )
    # Each stratum's rows per band, from its size: one row in each of size bands, or the
    # difference between the rows before the next band and before this one.
    before = lambda band: f"((2 * size * ({band}) + {slices - 1}) div {slices}) div 2"
    bands = (
        cells.groupBy("st").agg(F.sum("n").alias("size"))
        .select("size", F.explode(F.expr(f"sequence(0L, least(size, {slices}L) - 1)")).alias("i"))
        .select(
            F.expr(f"if(size <= {slices}, ((2 * i + 1) * {slices}) div (2 * size), i)").alias("band"),
            F.expr(f"if(size <= {slices}, 1, {before('i + 1')} - {before('i')})").alias("n"))
        .groupBy("band").agg(F.sum("n").alias("n"))
        .select("band", F.coalesce(F.sum("n").over(Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    )
    in_band = Window.partitionBy("band").orderBy(F.col("odd") / F.col("size"), "draw", "st", "odd")
    placed = ranked.join(bands, "band").withColumn(
        "position", F.col("first") + F.row_number().over(in_band) - 1)
    return (
        placed.withColumn("shard", F.expr(f"cast((position * {shards}) div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}"))
        .select("row.*", "shard", "slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into eight shards of equal row counts and equal source mixture.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its
    checksum; a null text counts as no bytes.
    """
    text = whole_text()
    narrow = table(spark, data_dir, "documents").select(
        "doc_id", "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleaved_shards(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
