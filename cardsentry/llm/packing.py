"""Packing documents into training sequences by reciprocal-capacity classes.

A piece of class ``k`` fits ``k`` times into a sequence, so a class's
sequences are filled by count alone: ``k`` pieces each.  Documents are cut so
that every piece nearly fills its share of the capacity, which keeps padding
below ``SLACK``.  A piece's place in its class is its place in a hash cell
plus the number of pieces in earlier cells, so cells are filled independently
on any number of workers.  What is left at the end of the classes, fewer than
``k`` pieces each, is packed first-fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.pretokens import pre_tokenizer, tokenizer_json
from cardsentry.llm.tables import keyed, table, whole_text, written
from cardsentry.sources.storage import ship_package

CAPACITY = 2048
END_ID = 1
#: Share of its slot that a piece may leave empty; a document is cut again where more would be.
SLACK = 1 / 64
CELLS = 1024


def cut(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces a document of ``tokens`` ids is cut into, longest first."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        slots = capacity // rest
        room = capacity // slots
        piece = rest if rest >= room * (1 - SLACK) else capacity // (slots + 1)
        lengths.append(piece)
        rest -= piece
    return lengths


def token_pieces(documents: DataFrame, source: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The documents' ids, ended by ``END_ID`` and cut for packing: one row per piece.

    Columns ``key, start, length, ids_crc32, doc_tokens`` and, if asked for,
    ``ids`` as little-endian unsigned 32-bit integers.
    """
    spark = documents.sparkSession
    ship_package(spark)
    coder = spark.sparkContext.broadcast(source)
    names = ["key", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = pre_tokenizer(coder.value).ids
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows, found = [], []
            for i, value in enumerate(batch.column(1)):
                ids = encode(value.as_py()) + end
                start = 0
                for length in cut(len(ids) // 4, capacity):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append(i)
                    found.append((start, length, zlib.crc32(part), len(ids) // 4) + ((part,) if with_ids else ()))
                    start += length
            columns = list(zip(*found)) or [()] * (len(names) - 1)
            kinds = [pa.int64()] * 4 + [pa.binary()] * with_ids
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], names)

    narrow = documents.select(F.col(key).alias("key"), whole_text(text))
    return narrow.mapInArrow(pieces, keyed(
        narrow, "start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids))


def _first_fit(capacity: int):
    def pack(rest: pd.DataFrame) -> pd.DataFrame:
        rest = rest.sort_values(["length", "number"], ascending=[False, True], kind="stable")
        room: list[int] = []
        chosen = []
        for length in rest["length"]:
            at = next((i for i, free in enumerate(room) if free >= length), len(room))
            if at == len(room):
                room.append(capacity)
            room[at] -= length
            chosen.append(at)
        return pd.DataFrame({"slots": rest["slots"], "number": rest["number"], "extra": chosen})

    return pack


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (rows with a ``length`` of 1 to ``capacity``) with their ``sequence_id`` and ``offset`` in it.

    Sequence ids run from 0 without gaps, as do the offsets in a sequence.
    The pieces are read several times, so pass a written table.
    """
    names = pieces.columns
    row = F.struct(*names)
    placed = pieces.select(
        row.alias("row"), F.col("length"), F.expr(f"{capacity} div length").alias("slots"),
        F.xxhash64(row).alias("draw"),
    ).withColumn("cell", F.pmod("draw", F.lit(CELLS)))
    cells = placed.groupBy("slots", "cell").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("slots").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    # At most 2 * sqrt(capacity) classes exist: the distinct quotients of the capacity.
    classes = cells.groupBy("slots").agg(F.sum("n").alias("n")).withColumn("full", F.expr("n div slots"))
    smaller = Window.orderBy("slots").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.withColumn("first", F.coalesce(F.sum("full").over(smaller), F.lit(0)))
    filled = classes.agg(F.coalesce(F.sum("full"), F.lit(0))).first()[0]

    in_cell = Window.partitionBy("slots", "cell").orderBy("draw")
    numbered = (
        placed.join(starts, ["slots", "cell"])
        .withColumn("number", F.col("before") + F.row_number().over(in_cell) - 1)
        .join(F.broadcast(classes), "slots")
        .withColumn("left", F.col("number") >= F.col("full") * F.col("slots"))
    )
    # Fewer pieces than slots are left in each class, whatever the size of the corpus.
    extra = (
        numbered.filter("left").select("slots", "number", "length").groupBy()
        .applyInPandas(_first_fit(capacity), "slots long, number long, extra long")
    )
    sequence = F.when(F.col("left"), F.lit(filled) + F.col("extra")).otherwise(
        F.col("first") + F.expr("number div slots"))
    in_sequence = Window.partitionBy("sequence_id").orderBy("slots", "number").rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.join(F.broadcast(extra), ["slots", "number"], "left")
        .withColumn("sequence_id", sequence)
        .withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0)))
        .select("row.*", "sequence_id", "offset")
    )


def pack_documents(documents: DataFrame, source: str, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every document's ids placed into sequences of at most ``capacity``: one row per piece.

    Null and empty texts hold only the end id; null keys and repeated rows are
    packed like any other, and an empty table gives an empty result.  Only the
    key and the text are read.  With ``with_ids`` each row carries its ids, so
    a sequence is its rows' ids joined in order of ``offset``.
    """
    pieces = written(token_pieces(documents, source, key, text, capacity, with_ids))
    return packed(pieces, capacity).withColumnRenamed("key", key)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_json())
