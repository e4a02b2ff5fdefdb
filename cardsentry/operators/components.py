"""Connected components of a link table, in rounds of distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.lookup import join_totals
from cardsentry.sources.storage import shared_dir

#: Links of a node from which it is a hub: its minimum is broadcast, as no task should hold all its links.
HUB_LINKS = 1_000
#: Hubs are also nodes with more than this part of all links, which bounds how many there are.
MOST_HUBS = 100_000


def _kept(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.filter("u <> v").distinct()


def _with_least(edges: DataFrame, links: int) -> DataFrame:
    """Add ``m``, the smallest of each ``u`` and its neighbours ``v``."""
    least = _kept(edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count(F.lit(1)).alias("n")))
    return join_totals(edges, least, "u", max(HUB_LINKS, 2 * links // MOST_HUBS))


def _large_star(edges: DataFrame, links: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _distinct(_with_least(both, links).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame, links: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    near = _with_least(down, links)
    return _distinct(near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        near.select("u", F.col("m").alias("v"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that is not itself the smallest of its component.

    ``links`` has two columns of one ordered type; nulls are not links.
    Alternating star steps shrink every component to a star around its
    smallest node in a logarithmic number of rounds.  The links of a node are
    never gathered in one place, also not those of a hub.
    """
    first, second = links.columns
    edges = _kept(_distinct(links.select(F.col(first).alias("u"), F.col(second).alias("v")).dropna()))
    before = _state(edges)
    while before[0]:
        edges = _kept(_small_star(_kept(_large_star(edges, before[0])), before[0]))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
