"""Near-duplicates by SimHash: a byte-position index with count filtering.

Each text becomes a 64-bit fingerprint of its word shingles.  Two
fingerprints that differ in at most four bits differ in at most four of
their eight bytes, so they share at least four bytes in place.  The index
lists fingerprints under combinations of positional bytes, chosen so that
any four positions contain one of them; a pair that meets there is kept if
its tally of shared bytes reaches the guaranteed minimum, and is then
verified bit by bit.

Copies collapse into one fingerprint before the search.  A list that grows
long, because very many near-copies agree in its bytes, is not paired up:
its fingerprints are linked through the bit patterns half-way between them,
which finds the same groups with work in proportion to the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.tables import keyed, saved, table, whole_text, written
from cardsentry.operators.components import smallest_reachable
from cardsentry.operators.lookup import join_totals
from cardsentry.sources.storage import ship_package

SHINGLE = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints in one index list beyond which they are linked half-way instead of in pairs.
LONG_LIST = 2_000
#: Distinct fingerprints up to which three bytes make a selective index key; more take four.
THREE_BYTES = 1 << 26
#: Rows of a fingerprint, an index list or a group that one task may hold; at scale, this part of all.
CROWD, MOST_CROWDS = 1_000, 100_000
#: Shingles hashed at a time.
CHUNK = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash; a bit is set if it is set in more than half of the shingles' hashes."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle, 0) + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, last, CHUNK):
        part = words[start:start + CHUNK + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), HASH_SEED) for r in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``key``, ``digest`` of the text and ``fp`` of every row; null and wordless texts have fingerprint zero."""
    ship_package(documents.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(value.as_py(), shingle) for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.int64())], ["key", "digest", "fp"])

    narrow = documents.select(whole_text(text), F.col(key).alias("key"), F.xxhash64(text).alias("digest"))
    return narrow.mapInArrow(hashed, keyed(narrow, "digest long, fp long"))


def index_positions(size: int) -> list[tuple[int, ...]]:
    """Combinations of ``size`` (3 or 4) byte positions such that any four positions contain one."""
    if size == 4:
        return list(combinations(range(8), 4))
    # Turan's system: with the positions in three circular groups, triples inside one group
    # or with two positions in a group and one in the next.
    group = [0, 0, 0, 1, 1, 1, 2, 2]

    def listed(triple):
        counts = [sum(group[p] == g for p in triple) for g in range(3)]
        return 3 in counts or any(counts[g] == 2 and counts[(g + 1) % 3] == 1 for g in range(3))

    return [t for t in combinations(range(8), 3) if listed(t)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _shared_bytes(difference: Column) -> Column:
    """How many of the eight bytes of a bitwise difference are zero."""
    return sum((difference.bitwiseAND(F.lit(_signed(255 << 8 * i))) == 0).cast("int") for i in range(8))


def _flips(bits: int) -> list[int]:
    """All 64-bit masks with up to ``bits`` bits set."""
    return [_signed(sum(1 << b for b in some)) for n in range(bits + 1) for some in combinations(range(64), n)]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``) at up to ``max_bits`` (0 to 4) bits.

    Every such pair is in the result or connected by it.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("fingerprints further apart than four bits may share too few bytes for this index")
    count = prints.count()
    size = 3 if count <= THREE_BYTES else 4
    masks = [_signed(sum(255 << 8 * p for p in some)) for some in index_positions(size)]
    listed = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("at", "bytes"))
    listed = listed.select("fp", F.struct("at", "bytes").alias("list"))
    lengths = saved(listed.groupBy("list").agg(F.count("*").alias("n")).filter("n > 1"))
    entries = saved(join_totals(listed, lengths, "list", _crowd(count * len(masks))))

    short = entries.filter(F.col("n") <= LONG_LIST)
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (
        short.select("list", F.col("fp").alias("a"))
        .join(short.select("list", F.col("fp").alias("b")), "list")
        .filter(F.col("a") < F.col("b"))
        .filter(_shared_bytes(difference) >= 8 - max_bits)
        .filter(F.bit_count(difference) <= max_bits)
        .select("a", "b").distinct()
    )
    crowded = entries.filter(F.col("n") > LONG_LIST).select("fp").distinct()
    if crowded.isEmpty():
        return pairs
    # Two fingerprints d bits apart have a pattern within d // 2 bits of one and the rest of the other.
    near = lambda bits: crowded.select("fp", F.explode(F.array(*map(F.lit, _flips(bits)))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("pattern"))
    centres = near(max_bits // 2).groupBy("pattern").agg(F.min("fp").alias("b"))
    through = near(max_bits - max_bits // 2).join(centres, "pattern").filter("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.unionByName(through.distinct())


def _crowd(rows: int) -> int:
    return max(CROWD, rows // MOST_CROWDS)


def _grouped(hashed: DataFrame, max_bits: int) -> DataFrame:
    """For each fingerprint its ``copies`` and the ``first`` row of its group: smallest key, nulls last, then smallest digest."""
    first = F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest")
    prints = saved(hashed.groupBy("fp").agg(F.min(first).alias("first"), F.count("*").alias("copies")))
    roots = smallest_reachable(near_links(prints.select("fp"), max_bits))
    rooted = saved(prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp")))
    groups = saved(rooted.groupBy("root").agg(F.min("first").alias("first"), F.count("*").alias("n")))
    return join_totals(rooted.select("fp", "root", "copies"), groups, "root", _crowd(rooted.count()))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: key, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key reachable over links, the row's own
    included.  Texts without words share the fingerprint zero and are linked
    like any other; null keys are kept but never name a component unless no
    other key is in it; repeated rows each get a row; an empty table gives an
    empty result.  Only the key and the text are read.
    """
    hashed = written(fingerprints(documents, key, text, shingle))
    groups = saved(_grouped(hashed, max_bits))
    return join_totals(hashed, groups.select("fp", "first", "copies"), "fp", _crowd(hashed.count()), "copies").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.key").alias("component_id"))


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every near-duplicate group, that with the smallest key, with all its columns."""
    hashed = written(fingerprints(documents, key, text, shingle))
    chosen = _grouped(hashed, max_bits).select(F.struct("first.key", "first.digest").alias("_id")).distinct()
    rows = documents.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("digest")).alias("_id"), F.struct("*").alias("row"))
    # Rows repeated in full share an id, of which one stays.
    one = Window.partitionBy("_id").orderBy("_id")
    return rows.join(chosen, "_id").withColumn("_n", F.row_number().over(one)).filter("_n = 1").select("row.*")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
