"""The prefix trie of conversations: what they share from their first turn on.

Each distinct beginning of a conversation is a node; its parent is one turn
shorter.  Totals over a node's subtree tell how much text a cache of shared
beginnings would save, and where conversations part.

A beginning is identified by 128 bits that join the hashes of its turns with
their places, so turns never have to be compared one conversation at a time,
and texts are not shuffled.

The totals come from time-forward processing.  Nodes are sorted in reverse
level order, deepest first, and each passes its totals to its parent through a
priority queue that spills to disk.  The few nodes with very many conversations
form the top of the trie.  What hangs below them is dealt out in
shards that are worked through at the same time; then the roots of the shards
pass their totals on to the top.  Nodes of a single conversation need no queue.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.tables import checked_broadcast, saved, whole_text, written
from cardsentry.sources.storage import ship_package

#: Nodes with more conversations than this belong to the top of the trie, and with more than this part of all:
#: each level of the top then has at most ``LEVEL_NODES`` nodes, however many conversations there are.
CROWD, LEVEL_NODES = 1_000, 20_000
#: Messages that a queue holds in memory, and those it reads back at a time.
QUEUED, READ_BACK = 1 << 18, 1 << 12
#: Conversation ids hashed together: those that agree in all but this many low bits.
ID_BITS = 16

NODE, PARENT = ["depth", "a", "b"], ["up", "pa", "pb"]


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``most`` of them in memory.

    The rest lie sorted in temporary files that only this task reads.
    """

    def __init__(self, most: int = QUEUED):
        self.most, self.held, self.spilled = most, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.held, item)
        if len(self.held) > self.most:
            file = tempfile.TemporaryFile()
            self.held.sort()
            for start in range(0, len(self.held), READ_BACK):
                pickle.dump(self.held[start:start + READ_BACK], file)
            file.seek(0)
            self.held = []
            self._next(self._read(file))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _next(self, items: Iterator[tuple]) -> None:
        first = next(items, None)
        if first is not None:
            # The number keeps equal items from comparing their files.
            heapq.heappush(self.spilled, (first, id(items), items))

    def smallest(self) -> tuple | None:
        return min((q[0] for q in (self.held, [s[0] for s in self.spilled[:1]]) if q), default=None)

    def pop(self) -> tuple:
        if self.spilled and (not self.held or self.spilled[0][0] < self.held[0]):
            item, _, items = heapq.heappop(self.spilled)
            self._next(items)
            return item
        return heapq.heappop(self.held)


def _passed_up(nodes: DataFrame, most: int = QUEUED) -> DataFrame:
    """``nodes`` with ``leaves`` and ``shared`` summed over their subtrees.

    The rows of a partition come in reverse level order.  A node marked
    ``last`` passes nothing on.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(most)
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in (*NODE, "pa", "pb", "leaves", "shared", "last")}
            leaves, shared = columns["leaves"], columns["shared"]
            for i, (depth, a, b, up_a, up_b, last) in enumerate(zip(*(columns[n] for n in (*NODE, "pa", "pb", "last")))):
                place = (-depth, a, b)
                while (message := queue.smallest()) and message[:3] == place:
                    queue.pop()
                    leaves[i] += message[3]
                    shared[i] += message[4]
                if not last:
                    queue.push((1 - depth, up_a, up_b, leaves[i], shared[i]))
            for name in ("leaves", "shared"):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(columns[name], pa.int64()))
            yield batch

    return nodes.sortWithinPartitions(F.desc("depth"), "a", "b").mapInArrow(summed, nodes.schema)


def _with_earlier(rows: DataFrame, total: Column, merge, name: str) -> DataFrame:
    """Add ``name``: ``total`` merged over the earlier parts of a row's conversation; null in its first part.

    Each part goes on with at most one conversation, so there are no more
    such totals than parts.
    """
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv", "part").agg(total.alias("_total"))
    earlier = totals.select("conv", "part", merge("_total").over(before).alias(name)).filter(F.col(name).isNotNull())
    return rows.join(F.broadcast(earlier), ["conv", "part"], "left")


def beginnings(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """For every turn the beginning that it ends (``depth``, ``a``, ``b``) and the one before it (``pa``, ``pb``).

    Turns are range-partitioned by conversation and place, and what a part
    needs from earlier ones is added: a very long conversation takes many tasks.
    """
    said = (whole_text(role), whole_text(text))
    narrow = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("conv"), F.col(turn).alias("turn"), F.xxhash64(*said).alias("h"), F.xxhash64(F.lit(1), *said).alias("k"),
        F.octet_length(said[1]).cast("long").alias("bytes"))
    order = [F.col("turn").asc_nulls_first(), F.col("h"), F.col("k")]
    parts = saved(narrow.repartitionByRange("conv", *order).withColumn("part", F.spark_partition_id()))
    within = Window.partitionBy("conv", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = _with_earlier(parts, F.count("*"), F.sum, "earlier").select(
        "conv", "part", "bytes", (F.coalesce("earlier", F.lit(0)) + F.row_number().over(within)).alias("depth"), "h", "k")
    hashed = saved(placed.withColumns({"h": F.xxhash64("depth", "h"), "k": F.xxhash64("depth", "k")}))
    so_far = Window.partitionBy("conv", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = hashed
    for own, earlier in (("h", "eh"), ("k", "ek")):
        joined = _with_earlier(joined, F.bit_xor(own), F.bit_xor, earlier)
    path = lambda own, earlier: F.coalesce(earlier, F.lit(0)).bitwiseXOR(F.bit_xor(own).over(so_far))
    return joined.withColumns({"a": path("h", "eh"), "b": path("k", "ek")}).select(
        "conv", *NODE, F.col("a").bitwiseXOR(F.col("h")).alias("pa"), F.col("b").bitwiseXOR(F.col("k")).alias("pb"), "bytes")


class PrefixTrie(NamedTuple):
    """``nodes`` of the trie, and ``endings``, the node at which each conversation ends.

    A node is named by ``conv``, its smallest conversation, and ``depth``,
    its number of turns.  ``parent`` is the parent's ``conv``;
    ``conversations`` start with the node, ``children`` hang below it,
    ``leaves`` end its subtree, and ``shared_bytes`` is the text that its
    subtree's turns repeat: for each node the bytes of its last turn times
    its conversations but one.  ``endings`` has ``conv``, ``node`` and ``depth``.
    """

    nodes: DataFrame
    endings: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", crowd: int = CROWD) -> PrefixTrie:
    """The trie of all conversations in ``turns`` and of those in ``conversations``, which may have no turn.

    Turns are ordered by ``turn``, nulls first, and ties by a hash of what
    is said, so repeated rows are turns of their own.  Null roles and texts
    count as empty.  Rows without a key belong to no conversation and are
    left out.  Without any conversation the trie is empty, even of its root.
    Other columns are not read.
    """
    ship_package(turns.sparkSession)
    ids = turns.select(F.col(key).alias("conv"))
    if conversations is not None:
        ids = ids.union(conversations.select(key))
    zero = lambda *names: [F.lit(0).cast("long").alias(name) for name in names]
    ids = ids.filter("conv is not null").distinct()
    roots = ids.select("conv", *zero("depth", "a", "b", "pa", "pb", "bytes"))
    steps = written(beginnings(turns, key, turn, role, text).withColumn("depth", F.col("depth").cast("long")).unionByName(roots))
    first = written(steps.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n"), F.first("pa").alias("pa"), F.first("pb").alias("pb"),
        F.max("bytes").alias("bytes")).withColumn("up", F.col("depth") - 1))
    everyone = first.filter("depth = 0").first()
    crowd = max(crowd, everyone["n"] // LEVEL_NODES if everyone else 0)
    below = first.filter("depth > 0").groupBy(F.col("up").alias("depth"), F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
        F.count("*").alias("children"), F.count_if(F.col("n") == 1).alias("single"))
    # A child with one conversation is one leaf below its parent and repeats nothing.
    nodes = written(first.join(below, NODE, "left").withColumn("children", F.coalesce("children", F.lit(0))).withColumns({
        "leaves": F.when((F.col("n") == 1) | (F.col("children") == 0), 1).otherwise(F.col("single")).cast("long"),
        "shared": (F.col("n") - 1) * F.col("bytes"),
        "in_top": (F.col("depth") == 0) | (F.col("n") > crowd)}).drop("single", "bytes"))
    single = nodes.filter("n = 1")
    top = checked_broadcast(nodes.filter("in_top and n > 1"))
    top_nodes = lambda names: top.select(*[F.col(c).alias(n) for c, n in zip(NODE, names)])

    # The first node below the top on a conversation's way is the root of its shard.
    below_top = steps.withColumn("up", F.col("depth") - 1).join(top_nodes(PARENT), PARENT, "left_semi").join(top_nodes(NODE), NODE, "left_anti")
    rest = nodes.filter("not in_top and n > 1").join(below_top.select("conv", F.col("a").alias("shard")), "conv")
    columns = [*NODE, "conv", "n", "pa", "pb", "up", "children", "leaves", "shared"]
    shards = saved(_passed_up(rest.repartition("shard").select(*columns, (F.col("a") == F.col("shard")).alias("last"))))
    arrived = shards.filter("last").groupBy(*PARENT).agg(F.sum("leaves").alias("more_leaves"), F.sum("shared").alias("more_shared"))
    crown = top.join(arrived.withColumnsRenamed(dict(zip(PARENT, NODE))), NODE, "left").withColumns({
        "leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)),
        "shared": F.col("shared") + F.coalesce("more_shared", F.lit(0)), "last": F.col("depth") == 0})
    crown = _passed_up(crown.select(*columns, "last").coalesce(1))

    whole = reduce(DataFrame.unionByName, [part.select(*columns) for part in (single, shards, crown)])
    named = lambda some, name: some.select(*[F.col(c).alias(n) for c, n in zip(NODE, PARENT)], F.col("conv").alias(name))
    # Parents with very many children are in the top; a single conversation's parent may be its own.
    whole = whole.join(named(top, "t"), PARENT, "left").join(named(shards, "s"), PARENT, "left")
    ended = steps.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("conv", "end.*")
    ended = ended.join(nodes.select(*NODE, F.col("conv").alias("node")), NODE)
    return PrefixTrie(
        whole.select("conv", "depth", F.when(F.col("depth") > 0, F.coalesce("t", "s", "conv")).alias("parent"),
                     F.col("n").alias("conversations"), "children", "leaves", F.col("shared").alias("shared_bytes")),
        ended.select("conv", "node", "depth"))


def ending_digests(endings: DataFrame) -> DataFrame:
    """For every (``node``, ``depth``) the SHA-256 of the integer ids that end there, ascending and comma-joined.

    Ids are first joined in blocks, so a node at which very many
    conversations end is a short stream of texts for the task that hashes it.
    """
    blocks = endings.groupBy("node", "depth", F.shiftright("conv", ID_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(batch.column(name).to_pylist() for name in ("node", "depth", "ids"))):
                if at == (node, depth):
                    digest.update(b",")
                else:
                    if at is not None:
                        done.append((*at, digest.hexdigest()))
                    at, digest = (node, depth), sha256()
                digest.update(ids.encode())
            yield _digest_rows(done)
        if at is not None:
            yield _digest_rows([(*at, digest.hexdigest())])

    ordered = blocks.repartition("node", "depth").sortWithinPartitions("node", "depth", "block")
    return ordered.mapInArrow(hashed, "node long, depth long, digest string")


def _digest_rows(rows: list) -> pa.RecordBatch:
    node, depth, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(node, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())], ["node", "depth", "digest"])
