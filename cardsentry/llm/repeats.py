"""Passages that repeat themselves: runs of words with a period.

A run is a stretch of words in which every word equals the one a period
earlier, at least twice as long as the period and ``LEAST_WORDS`` long.  Loops
of generated text, repeated list entries and stuttering pages are runs.

1. Splitting: a word in a run occurs at least twice in it, so a word that
   occurs once in a segment is in no run there and splits the segment.  In the
   shorter segments more words occur only once, and splitting goes on until
   nothing changes.  Ordinary text falls apart completely.
2. Lag scan: in a segment that survives, words are compared with those at each
   lag.  A run with a period between L and 2L is met at one of every L words,
   so only these are compared at the lags from L to 2L, and a match is
   extended both ways by comparing blocks of doubling length.

Both steps take about n log n operations for n words, also where nearly
everything repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.tables import keyed, keyed_texts, texts_of
from cardsentry.sources.storage import ship_package

LEAST_WORDS = 12
#: Rows given back together, so that a batch's texts are not all held twice.
ROWS = 1_000


def _once_only(before: np.ndarray, after: np.ndarray, first: int, end: int) -> np.ndarray:
    """Some places from ``first`` until ``end`` whose word occurs once between them, empty if there are none.

    The search starts at both ends in growing steps: it costs no more than
    the shorter part that it splits off.
    """
    left, right, step = first, end, 1024
    alone = np.zeros(0, np.int64)
    while left < right and not len(alone):
        for a, b in ((left, min(left + step, right)), (max(right - step, left), right)):
            alone = np.flatnonzero((before[a:b] < first) & (after[a:b] >= end)) + a
            if len(alone):
                break
        left, right, step = left + step, right - step, 2 * step
    return alone


def surviving_segments(words: np.ndarray, least: int = LEAST_WORDS) -> Iterator[tuple[int, int]]:
    """(first, end) of the segments of at least ``least`` words in which every word occurs twice or more."""
    count = len(words)
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    before, after = np.full(count, -1), np.full(count, count)
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    open_segments = [(0, count)]
    while open_segments:
        first, end = open_segments.pop()
        if end - first < least:
            continue
        alone = _once_only(before, after, first, end)
        if len(alone):
            edges = np.concatenate([[first - 1], alone, [end]])
            wide = np.flatnonzero(np.diff(edges) > least)
            open_segments += [(int(edges[i]) + 1, int(edges[i + 1])) for i in wide]
        else:
            yield first, end


def _block_names(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two a number at every place; blocks of that many words are equal if their numbers are."""
    names, size = [words.astype(np.int64)], 1
    while 2 * size <= len(words):
        last = names[-1]
        names.append(np.unique(last[:-size] * (last.max() + 1) + last[size:], return_inverse=True)[1])
        size *= 2
    return names


def _matching(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on; not ``ahead``: how many words before them."""
    total = np.zeros(len(a), np.int64)
    for power in range(len(names) - 1, -1, -1):
        shift = total if ahead else -total - (1 << power)
        x, y = a + shift, b + shift
        inside = (x >= 0) & (y < len(names[power]))
        same = inside & (names[power][np.where(inside, x, 0)] == names[power][np.where(inside, y, 0)])
        total = total + (same.astype(np.int64) << power)
    return total


def _scan(words: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in a segment."""
    count, names, found = len(words), _block_names(words), []
    lag = 1
    while 2 * lag <= count:
        places = np.arange(0, count - lag, lag)
        there = places[:, None] + np.arange(lag, min(2 * lag, count // 2 + 1))
        place, more = np.nonzero((words[np.minimum(there, count - 1)] == words[places][:, None]) & (there < count))
        a, period = places[place], more + lag
        start = a - _matching(names, a, a + period, ahead=False)
        length = a + period + _matching(names, a, a + period, ahead=True) - start
        # Once for each run, at the first of the places in it.
        long = (length >= np.maximum(least, 2 * period)) & (a - start < lag)
        found.append(np.stack([start[long], length[long], period[long]], 1))
        lag *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A stretch also repeats at multiples of its period; the smallest is the run's.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(1)])] if len(runs) else runs


def repeated_runs(words: list, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, length, period) of every run of at least ``least`` words, by start and period."""
    numbers: dict = {}
    numbered = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    parts = [_scan(numbered[first:end], least) + [first, 0, 0] for first, end in surviving_segments(numbered, least)]
    runs = np.concatenate(parts) if parts else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """One row per input row: key, ``n_words``, ``runs`` and the ``collapsed`` text.

    Words are separated by ASCII white space.  ``runs`` holds (``start``,
    ``length``, ``period``) in words, by start and period.  In ``collapsed``
    each run is cut down to its first period, and one space separates words.
    Null and empty texts have no words or runs.  Null keys and repeated rows
    are kept, an empty table gives an empty result, and only the key and the
    text are read.
    """
    ship_package(documents.sparkSession)
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                counts, edges, parts, collapsed = [], [0], [np.zeros((0, 3), np.int64)], []
                for value in texts_of(batch, text):
                    words = value.encode("utf-8", "surrogatepass").split()
                    runs = repeated_runs(words, least)
                    counts.append(len(words))
                    edges.append(edges[-1] + len(runs))
                    parts.append(runs)
                    if len(runs):
                        steps = np.zeros(len(words) + 1, np.int64)
                        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
                        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                    collapsed.append(b" ".join(words))
                flat = np.concatenate(parts)
                runs = pa.ListArray.from_arrays(
                    pa.array(edges, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(run)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), runs, pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["key", "n_words", "runs", "collapsed"])

    narrow = keyed_texts(documents, key, text)
    types = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return narrow.mapInArrow(found, keyed(narrow, types)).withColumnRenamed("key", key)


def repeat_digests(repeats: DataFrame, key: str = "doc_id") -> DataFrame:
    """``find_repeats``' result in fixed width: the longest run and digests of all runs and of the collapsed text.

    Among runs of equal length the first one, then the one with the smallest
    period, counts as the longest; its columns are null without runs.
    """
    best = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    chosen = repeats.withColumn("_best", F.when(F.size("runs") > 0, best))
    return chosen.select(
        key, F.size("runs").cast("long").alias("n_runs"), F.col("_best.start").alias("start"),
        (-F.col("_best.shorter")).alias("length"), F.col("_best.period").alias("period"),
        F.expr("-1000 * _best.shorter div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
