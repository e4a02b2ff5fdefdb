"""Allow and block lists for web addresses, matched with a broadcast trie.

The trie goes down reversed host labels (``com``, ``example``, ``www``) and
then path segments.  One walk along an address meets every rule that fits
it, and the longest of them decides.  Rule lists too long to broadcast come as a
table, and addresses are joined with them (``judge_urls_by_table``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.tables import keyed, saved, table, written
from cardsentry.operators.lookup import join_totals
from cardsentry.sources.storage import ship_package

#: (verdict, host, path): a rule holds for the host and its subdomains, on paths that start with its path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: The trie travels to every executor; a longer list is joined as a table.
MAX_RULES = 500_000
#: Addresses at one place of the rule table that one task may hold; at scale, this part of all.
CROWD, MOST_CROWDS = 10_000, 100_000
UNLISTED = "allow"


class UrlTrie:
    """Rules by reversed host label, then by path segment."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault("hosts", {}).setdefault(label, {})
            *whole, last = path.split("/")
            for segment in whole:
                node = node.setdefault("paths", {}).setdefault(segment, {})
            # The last segment of a rule may end inside a segment of the address.
            ends = node.setdefault("ends", {})
            node.setdefault("sizes", set()).add(len(last))
            found = (len(host) + len(path), verdict == "block", host + path, verdict)
            ends[last] = max(found, ends.get(last, found))

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that fits; at equal length block wins."""
        best = None
        segments = path.split("/")
        node = self.root
        for label in reversed(host.split(".")):
            node = node.get("hosts", {}).get(label)
            if node is None:
                break
            below = node
            for segment in segments:
                for size in below.get("sizes", ()):
                    found = below["ends"].get(segment[:size])
                    if found and len(segment) >= size and (best is None or found > best):
                        best = found
                below = below.get("paths", {}).get(segment)
                if below is None:
                    break
        return best and best[2:]


_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path as written; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER), slash + path


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, key: str = "page_id",
               url: str = "url", unlisted: str = UNLISTED) -> DataFrame:
    """One row per input row: key, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rule`` is null where no rule fits, and ``unlisted`` is then the
    verdict; null or malformed addresses have an empty host and path.  Null
    keys and repeated rows are kept, an empty table gives an empty result, and
    other columns are not read, so their names cannot clash.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are too many to broadcast; pass them as a table to judge_urls_by_table")
    spark = pages.sparkSession
    ship_package(spark)
    trie = spark.sparkContext.broadcast(UrlTrie(rules))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = trie.value.longest
        for batch in batches:
            places = [host_and_path(u) for u in batch.column(1).to_pylist()]
            found = [longest(*p) or (None, unlisted) for p in places]
            columns = [[p[0] for p in places], [p[1] for p in places], [f[0] for f in found], [f[1] for f in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.string()) for c in columns]],
                ["key", "host", "path", "rule", "verdict"])

    narrow = pages.select(F.col(key).alias("key"), F.col(url).cast("string"))
    found = narrow.mapInArrow(judged, keyed(narrow, "host string, path string, rule string, verdict string"))
    return found.withColumnRenamed("key", key)


def _counted(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def judge_urls_by_table(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
                        unlisted: str = UNLISTED) -> DataFrame:
    """``judge_urls`` for any number of rules, given as a table of ``verdict``, ``host`` and ``path``.

    Every distinct address is looked up under each of its host's suffixes and,
    there, under the beginnings of its path that are as long as some rule's.
    Hosts and rules that very many addresses meet are broadcast.
    """
    places = written(judge_urls(pages, (), key, url).select(F.col(key).alias("key"), F.struct("host", "path").alias("place")))
    distinct = saved(_counted(places, "place"))
    crowd = max(CROWD, distinct.count() // MOST_CROWDS)
    rules = rules.select("verdict", "host", "path").dropna()
    labels = F.split("place.host", r"\.")
    suffixes = distinct.select("place", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("host"))
    lengths = rules.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths"))
    met = join_totals(suffixes, saved(lengths.join(_counted(suffixes, "host"), "host")), "host", crowd)
    beginnings = met.select("place", "host", F.explode("lengths").alias("length")).filter(
        F.length("place.path") >= F.col("length")).select(
        "place", F.struct("host", F.substr("place.path", F.lit(1), F.col("length")).alias("path")).alias("at"))
    order = F.struct((F.length("host") + F.length("path")).alias("length"), (F.col("verdict") == "block").alias("blocks"),
                     F.concat("host", "path").alias("rule"), "verdict")
    strongest = rules.groupBy(F.struct("host", "path").alias("at")).agg(F.max(order).alias("found"))
    fitting = join_totals(beginnings, saved(strongest.join(_counted(beginnings, "at"), "at")), "at", crowd)
    best = saved(distinct.join(fitting.groupBy("place").agg(F.max("found").alias("found")), "place", "left"))
    return join_totals(places, best, "place", max(CROWD, places.count() // MOST_CROWDS)).select(
        F.col("key").alias(key), "place.host", "place.path", "found.rule", F.coalesce("found.verdict", F.lit(unlisted)).alias("verdict"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return judge_urls(table(spark, data_dir, "pages"))
