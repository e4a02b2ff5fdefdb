"""Token counts of documents without encoding the documents.

Every distinct pre-token of the corpus is encoded once, to count its pieces.
A document's count is then the sum over its pre-tokens of frequency times
pieces.  The most frequent pre-tokens make up nearly all text; a bounded
table of them is broadcast and summed during the scan.  Only the rare ones
travel, as (document, pre-token, frequency), to be joined by shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.pretokens import pre_tokenizer, tokenizer_json
from cardsentry.llm.tables import keyed, table, whole_text, written
from cardsentry.sources.storage import ship_package

TOKEN_LIMIT = 512
#: Frequent pre-tokens that are broadcast; those longer than ``NAMED_CHARS`` by their digest, which is longer than that.
FREQUENT = 500_000
NAMED_CHARS = 32


def piece_counts(documents: DataFrame, source: str, text: str = "text") -> DataFrame:
    """Distinct pre-tokens of all texts: ``piece``, its ``total`` occurrences and its number of ``ids``."""
    coder = documents.sparkSession.sparkContext.broadcast(source)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = pre_tokenizer(coder.value).split
        for batch in batches:
            counts: Counter = Counter()
            for value in batch.column(0):
                counts.update(split(value.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["piece", "n"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = pre_tokenizer(coder.value).lengths
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths(batch.column(0).to_pylist()), pa.int64())], ["piece", "total", "ids"])

    distinct = (
        documents.select(whole_text(text)).mapInArrow(seen, "piece string, n long")
        .groupBy("piece").agg(F.sum("n").alias("total"))
    )
    return distinct.mapInArrow(encoded, "piece string, total long, ids long")


def _frequency_step() -> Column:
    """Totals in steps of a quarter of a power of two."""
    return F.floor(4 * F.log2("total")).cast("int")


def _frequent_from(pieces: DataFrame) -> int:
    """The lowest frequency step with at most ``FREQUENT`` pieces in it and above."""
    left, lowest = FREQUENT, None
    for row in pieces.groupBy(_frequency_step().alias("step")).count().orderBy(F.desc("step")).collect():  # at most 256 steps
        left -= row["count"]
        if left < 0:
            break
        lowest = row["step"]
    return 1 << 30 if lowest is None else lowest


def token_counts(documents: DataFrame, source: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key, ``n_bytes`` of UTF-8 and ``n_tokens`` of the whole text.

    ``source`` is the content of a byte-level tokenizer file.  No begin or end
    token is counted; strings of added tokens inside a text count as those
    tokens, which is the library's default.  Null texts count as empty, null
    keys are kept, repeated rows get one result each, and an empty table
    gives an empty result.  Other columns are not read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    pieces = written(piece_counts(documents, source, text))
    often = _frequency_step() >= _frequent_from(pieces)
    name = F.when(F.length("piece") <= NAMED_CHARS, F.col("piece")).otherwise(F.sha1(F.col("piece").cast("binary")))
    frequent = pieces.filter(often).select(name.alias("piece"), "ids").toArrow()
    head = spark.sparkContext.broadcast(dict(zip(frequent["piece"].to_pylist(), frequent["ids"].to_pylist())))
    coder = spark.sparkContext.broadcast(source)
    columns = ["key", "digest", "n_bytes", "piece", "n"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with what its frequent pre-tokens add up to, and one for each rare pre-token in it."""
        split, known = pre_tokenizer(coder.value).split, head.value.get
        for batch in batches:
            rows, rare, times, sums = [], [], [], []
            for i, value in enumerate(batch.column(3)):
                total = 0
                for piece, n in Counter(split(value.as_py())).items():
                    ids = known(piece if len(piece) <= NAMED_CHARS else sha1(piece.encode("utf-8", "surrogatepass")).hexdigest())
                    if ids is None:
                        rows.append(i)
                        rare.append(piece)
                        times.append(n)
                    else:
                        total += n * ids
                sums.append(total)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.nulls(len(sums), pa.string()), pa.array(sums, pa.int64())], columns)
            some = batch.select([0, 1]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*some.columns, pa.nulls(len(rows), pa.int64()), pa.array(rare, pa.string()), pa.array(times, pa.int64())], columns)

    whole = whole_text(text)
    narrow = documents.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.octet_length(whole).cast("long").alias("n_bytes"), whole)
    parts = narrow.mapInArrow(summed, keyed(narrow, "digest long, n_bytes long, piece string, n long"))
    # Rows without a rare pre-token meet no piece; a hash of key and text spreads them over the join's tasks.
    rest = pieces.filter(~often).select(F.col("piece").alias("_at"), "ids")
    joined = parts.withColumn("_at", F.coalesce("piece", F.xxhash64("key", "digest").cast("string"))).join(rest, "_at", "left")
    return (
        joined.groupBy("key", "digest")
        .agg(F.max("n_bytes").alias("n_bytes"), F.count("n_bytes").alias("copies"),
             F.sum(F.when(F.col("piece").isNull(), F.col("n")).otherwise(F.col("n") * F.col("ids"))).alias("ids"))
        .withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
        .select(F.col("key").alias(key), "n_bytes", F.expr("ids div copies").alias("n_tokens"))
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, marking those over the context limit."""
    counts = token_counts(table(spark, data_dir, "documents"), tokenizer_json())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
