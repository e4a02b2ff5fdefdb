"""Benchmark passages in training documents: window hashes looked up while scanning.

Both sides are lower-cased (A-Z) and split into words.  Every run of
``WINDOW`` words of a benchmark item goes into a hash set, and an item of
fewer words is one shorter window.  The documents are scanned once: each
position's window is hashed and looked up in the broadcast set, and a hit is
verified by comparing the words themselves.

Everything is a DataFrame expression.  Positions are exploded and hashed
inside the scan's generated code and only hits leave it, so the shuffle
carries one row per document plus the hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.tables import checked_broadcast, saved, table, whole_text

WINDOW = 10
#: Benchmark windows broadcast at once (about 100 bytes each); more take further scans, one per block.
BLOCK = 500_000
#: Characters between words, after lower-casing: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Lower-cased words; only A-Z change case, other letters keep theirs."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    lowered = F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows: ``size`` in words, ``hash``, the ``phrase`` and the ``items`` that hold it."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), words_of(whole_text(text)).alias("words"))
    return (
        words.filter(F.size("words") > 0)
        .withColumn("size", F.least(F.size("words"), F.lit(window)))
        .withColumn("at", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
        .withColumn("run", F.slice("words", F.col("at"), F.col("size")))
        .groupBy("size", F.xxhash64("run").alias("hash"), F.concat_ws(" ", "run").alias("phrase"))
        .agg(F.collect_set("item").alias("items"))
    )


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """What each document shares with the benchmark.

    Columns: the key, ``digest`` of the text, ``n_words``, ``n_hit`` words
    inside benchmark windows, the sorted ``items`` found, and ``spans``, the
    merged word ranges (``first``, ``last``, from 0) that were hit.

    One row comes out per input row; repeated rows each get the same result.
    A null or empty text has no words, null keys are kept, null item ids
    count as hits but are not listed, and an empty benchmark hits nothing.
    Only the key and the text are read, so other columns cannot clash.
    """
    known = saved(benchmark_windows(benchmark, window))
    windows = known.count()
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect()) or [window]
    blocks = max(1, -(-windows // BLOCK))

    # Step -1 stands for the document itself; step s >= 0 is the window of size sizes[s % k] at word s div k + 1.
    k = len(sizes)
    size_of = F.element_at(F.array(*map(F.lit, sizes)), F.expr(f"pmod(step, {k}) + 1").cast("int"))
    steps = (
        documents.select(
            F.col(key).alias("key"), F.xxhash64(text).alias("digest"), words_of(whole_text(text)).alias("words"))
        .withColumn("n_words", F.size("words"))
        .withColumn("step", F.explode(F.expr(f"sequence(-1, greatest(n_words - {sizes[0]} + 1, 0) * {k} - 1)")))
        .withColumn("size", F.lit(sizes[0]) if k == 1 else size_of)
        .withColumn("at", F.expr(f"greatest(step div {k}, 0) + 1").cast("int"))
    )
    run = F.slice("words", F.col("at"), F.col("size"))
    fits = (F.col("step") >= 0) & (F.col("at") + F.col("size") <= F.col("n_words") + 1)
    steps = steps.withColumn("hash", F.when(fits, F.xxhash64(run)))
    found = []
    for block in range(blocks):
        part = known.filter(F.expr(f"pmod(hash, {blocks}) = {block}")).select("hash", "phrase", "items")
        hit = steps.join(F.broadcast(part), "hash", "left")
        same = F.col("phrase") == F.concat_ws(" ", run)
        itself = (F.col("step") == -1) if block == 0 else F.lit(False)
        found.append(hit.filter(itself | same).select(
            "key", "digest", "n_words", "items",
            F.when(F.col("step") == -1, 1).alias("row"),
            F.when(same, F.struct((F.col("at") - 1).alias("first"), (F.col("at") + F.col("size") - 2).alias("last"))).alias("span"),
        ))
    # Hit words in order; a span starts at each whose predecessor is not hit and ends at each whose successor is not.
    hit_words = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))))
    starts = F.array_except("hit", F.transform("hit", lambda at: at + 1))
    ends = F.array_except("hit", F.transform("hit", lambda at: at - 1))
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("key", "digest")
        .agg(F.max("n_words").cast("long").alias("n_words"), F.sum("row").cast("int").alias("rows"),
             F.collect_set("span").alias("spans"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .withColumn("hit", hit_words)
        .withColumn("spans", F.arrays_zip(starts.alias("first"), ends.alias("last")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .select(F.col("key").alias(key), "digest", "n_words",
                F.size("hit").cast("long").alias("n_hit"), "items", "spans")
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         window: int = WINDOW) -> DataFrame:
    """The documents that share no window with the benchmark, all columns kept."""
    hits = benchmark_hits(documents, benchmark, key, text, window).filter("n_hit > 0")
    bad = checked_broadcast(hits.select(F.struct(F.col(key).alias("key"), "digest").alias("_id")).distinct())
    rows = documents.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("digest")).alias("_id"), F.struct("*").alias("row"))
    return rows.join(bad, "_id", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words found in every document, with a digest of the items they come from."""
    hits = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "items", "spans",
    )
