"""Licence texts inside documents, found with a suffix automaton.

One generalised suffix automaton holds the words of all licence templates
and phrases.  Streaming a document through it gives its matching statistics:
after each word, the longest run of words that some template contains.  Long
runs are chained, in the order of their template and over short gaps, into
spans that cover a share of that template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.license_texts import PHRASES, TEMPLATES
from cardsentry.llm.tables import keyed, table, whole_text
from cardsentry.sources.storage import ship_package

#: Words of a run that counts as a long match.
LONG_MATCH = 5
#: Words that may stand between two chained matches, such as a holder's name.
GAP = 30
#: Share of a template that a span must cover to name its licence.
COVERED = 0.7

#: Lower case for A-Z; a space for other ASCII than digits and letters.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


class LicenseAutomaton:
    """Generalised suffix automaton over the words of templates and phrases."""

    def __init__(self, templates: Iterable[tuple[str, str]], phrases: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.templates = [(label, len(words_of(text))) for label, text in templates]
        places: list[dict[int, list[tuple[int, int]]]] = []
        texts = [words_of(text) for _, text in templates] + [words_of(p) for p in phrases]
        for number, words in enumerate(texts):
            state, ends = 0, {}
            for at, word in enumerate(words):
                state = self._extend(state, word)
                ends.setdefault(state, []).append((number, at))
            places.append(ends)
        # A run of words ends wherever the longer runs behind its suffix links end.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for ends in places:
            for state, found in ends.items():
                while state > 0:
                    self.ends[state] += [f for f in found if f[0] < len(self.templates)]
                    state = self.link[state]
        self.named: list[list[tuple[int, str]]] = [[] for _ in self.next]
        own = {}
        for phrase, label in phrases.items():
            state = 0
            for word in words_of(phrase):
                state = self.next[state][word]
            own.setdefault(state, []).append((len(words_of(phrase)), label))
        for state in range(1, len(self.next)):
            above = state
            while above > 0:
                self.named[state] += own.get(above, [])
                above = self.link[above]

    def _extend(self, last: int, word: bytes) -> int:
        """State of the template read so far plus ``word``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            exact = self.length[known] == self.length[state] + 1
            self.link[new] = known if exact else self._split(state, word, known)
        return new

    def _state(self, following: dict, length: int, link: int = 0) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, known: int) -> int:
        """Give the shorter runs of ``known`` that continue ``state`` a state of their own."""
        short = self._state(dict(self.next[known]), self.length[state] + 1, self.link[known])
        self.link[known] = short
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[int, int, int]]]:
        """Phrases as (label, first word) and long matches as (last word, words, state)."""
        following, link, lengths, named = self.next, self.link, self.length, self.named
        root = following[0]
        phrases, matches = [], []
        state = length = 0
        for at, word in enumerate(words):
            if not state:
                state = root.get(word, 0)
                length = 1 if state else 0
            else:
                reached = following[state].get(word)
                if reached is None:
                    if length >= LONG_MATCH:
                        matches.append((at - 1, length, state))
                    while reached is None and state:
                        state = link[state]
                        length = lengths[state]
                        reached = following[state].get(word)
                state = reached or 0
                length = length + 1 if state else 0
            if state and named[state]:
                phrases += [(label, at - size + 1) for size, label in named[state] if size <= length]
        if length >= LONG_MATCH:
            matches.append((len(words) - 1, length, state))
        return phrases, matches

    def spans(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of long matches: (label, first word, last word, share of the template covered)."""
        open_chains: dict[int, list[int]] = {}
        done = []

        def close(number: int) -> None:
            first, last, _, covered = open_chains.pop(number)
            label, size = self.templates[number]
            done.append((label, first, last, covered / size))

        for last, length, state in matches:
            places: dict[int, list[int]] = {}
            for number, end in self.ends[state]:
                places.setdefault(number, []).append(end)
            for number, ends in places.items():
                chain = open_chains.get(number)
                later = [e for e in ends if chain and e > chain[2]]
                if chain and (not later or last - length - chain[1] > GAP):
                    close(number)
                    chain = None
                if chain is None:
                    open_chains[number] = [last - length + 1, last, min(ends), length]
                else:
                    end = min(later)
                    chain[3] += min(length, end - chain[2], last - chain[1])
                    chain[1], chain[2] = last, end
        for number in list(open_chains):
            close(number)
        return sorted(done, key=lambda s: (s[1], s[2], s[0]))


def license_matches(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    templates: Iterable[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence wording in every document, one row per input row.

    ``phrases`` lists each place where a phrase stands (``label``, ``word``),
    ``spans`` the covered template spans (``label``, ``first``, ``last``,
    ``covered``), with words counted from 0 in ``n_words``.  Null and empty
    texts have no words and empty lists; null keys and repeated rows are
    kept.  Only the key and the text are read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    automaton = spark.sparkContext.broadcast(LicenseAutomaton(list(templates), phrases))
    place = pa.struct([("label", pa.string()), ("word", pa.int64())])
    span = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("covered", pa.float64())])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = automaton.value
        for batch in batches:
            sizes, places, spans = [], [], []
            for value in batch.column(1):
                words = words_of(value.as_py())
                found, matches = scanner.scan(words)
                sizes.append(len(words))
                places.append([{"label": label, "word": at} for label, at in found])
                spans.append([dict(zip(span.names, s)) for s in scanner.spans(matches)] if matches else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(place)), pa.array(spans, pa.list_(span))],
                ["key", "n_words", "phrases", "spans"])

    narrow = documents.select(F.col(key).alias("key"), whole_text(text))
    return narrow.mapInArrow(matched, keyed(narrow, """
        n_words long, phrases array<struct<label:string,word:long>>,
        spans array<struct<label:string,first:long,last:long,covered:double>>""")).withColumnRenamed("key", key)


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document.

    ``base_labels`` come from the phrases alone, ``labels`` also from
    templates covered to at least ``COVERED``; ``score`` is the largest share
    of a template covered, and 1 where a phrase stands.
    """
    found = license_matches(table(spark, data_dir, "documents"))
    base = F.array_distinct("phrases.label")
    quoted = F.filter("spans", lambda s: s["covered"] >= COVERED)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    covered = F.coalesce(F.array_max("spans.covered"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.array_union(base, quoted["label"])).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(covered, F.lit(1.0))).alias("score"), "spans")
