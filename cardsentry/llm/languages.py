"""Language of words and documents by a linear-chain conditional random field.

Each word's features are the word itself (a lexicon), its beginnings and
endings, and its character triples, hashed into ``BUCKETS``.  Learned
transitions between neighbouring words carry the language through words that
say little, and let it change where a text switches.  Forward-backward gives
every word its language probabilities; a document's language is the one with
most of their sum.

The model learns from the whole texts of a bounded sample of labelled documents.
They are cut into stretches and strung together into switching sequences, so
transitions are learned too.
"""

from __future__ import annotations

import re
import sys
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.pretokens import SETTLED, settled
from cardsentry.llm.tables import keyed, keyed_texts, table, texts_of, whole_text
from cardsentry.sources.storage import ship_package

UNKNOWN = "und"
BUCKETS = 1 << 15
#: Labelled documents drawn for each language.
PER_LANGUAGE = 120
#: Training sequences in a step, the words in each, and the mean words before the language may change.
SEQUENCES, SEQUENCE_WORDS, STRETCH = 2_000, 64, 16
STEPS, RATE = 80, 0.3
#: Words labelled together, and word types whose scores a Python process remembers.
BLOCK_WORDS, REMEMBERED = 250_000, 150_000


_WORD, _SETTLED_WORD = re.compile(r"[^\W\d_]+"), re.compile(f"[{settled('L')}]+")
_UNSETTLED = re.compile(f"[^\x00-{chr(SETTLED - 1)}]")


@lru_cache(maxsize=1)
def _other_numbers() -> re.Pattern:
    """Numbers that patterns count as word characters: fractions, superscripts, Roman numerals."""
    return re.compile(f"[{''.join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())}]")


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    text = text.lower()
    if _UNSETTLED.search(text):
        return _WORD.findall(_other_numbers().sub(" ", text))
    return _SETTLED_WORD.findall(text)  # the same words, found several times faster


def word_features(word: str) -> list[int]:
    """Buckets of the word, its affixes of one to three letters and its character triples."""
    edged = f"<{word}>"
    parts = [f"={word}"]
    for size in (1, 2, 3):
        parts += [f"^{word[:size]}", f"{word[-size:]}$"]
    parts += [edged[i:i + 3] for i in range(len(edged) - 2)]
    return [zlib.crc32(part.encode("utf-8", "surrogatepass")) % BUCKETS for part in parts]


class LanguageModel(NamedTuple):
    """``weights`` per feature and language, and log ``moves`` from one word's language to the next."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


class _Types(dict):
    """Numbers words in the order they are first met."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class _Features:
    """Feature buckets of many word types, end to end."""

    def __init__(self, types: Iterable[str]):
        buckets, sizes = array("H"), array("l")
        for word in types:
            found = word_features(word)
            buckets.extend(found)
            sizes.append(len(found))
        self.buckets, self.sizes = np.frombuffer(buckets, np.uint16), np.frombuffer(sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Mean feature weight per language for each word type."""
        return np.add.reduceat(weights[self.buckets], self.starts) / self.sizes[:, None].astype(weights.dtype)


def _likelihoods(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(-1, keepdims=True))


def label_words(likelihood: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Language probabilities of every word by forward-backward over many texts at once.

    ``likelihood`` has a row for each word, text after text, ``sizes`` the
    words of each text.  All texts advance by one word per step.  The words are
    laid out step by step, longer texts first, so a step is one block of rows
    and the texts still running are always its leading part.
    """
    rank = np.argsort(np.argsort(-sizes, kind="stable"), kind="stable")
    running = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    firsts = np.cumsum(running) - running
    step_of = np.arange(len(likelihood)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = firsts[step_of] + np.repeat(rank, sizes)
    seen, chance = np.empty_like(likelihood), np.empty_like(likelihood)
    seen[place] = likelihood
    step, ones = np.exp(moves).astype(likelihood.dtype), np.ones(likelihood.shape[1], likelihood.dtype)
    blocks = [slice(first, first + count) for first, count in zip(firsts.tolist(), running.tolist())]
    state = None
    for block in blocks:
        here = seen[block]
        state = here if state is None else (state[:len(here)] @ step) * here
        state = state / (state @ ones)[:, None]
        chance[block] = state
    after = np.ones((0, len(ones)), likelihood.dtype)
    for block in reversed(blocks):
        here = seen[block]
        if len(after) < len(here):
            after = np.concatenate([after, np.ones((len(here) - len(after), len(ones)), likelihood.dtype)])
        chance[block] *= after
        after = (here * after) @ step.T
        after /= (after @ ones)[:, None]
    chance = chance[place]
    return chance / (chance @ ones)[:, None]


def _switching_sequences(texts: list[list[list[str]]], random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, _Types]:
    """Sequences of all words of all texts that change language now and then, and each word's language.

    Words are given by number.  The last sequence is filled up from the start.
    """
    types, stretches = _Types(), []
    for language, of_language in enumerate(texts):
        for words in of_language:
            numbers = np.fromiter(map(types.__getitem__, words), np.int64, len(words))
            cuts = np.cumsum(random.geometric(1 / STRETCH, len(words)))
            stretches += [(part, language) for part in np.split(numbers, cuts[cuts < len(words)])]
    order = random.permutation(len(stretches))
    words = np.concatenate([stretches[i][0] for i in order])
    truth = np.concatenate([np.full(len(stretches[i][0]), stretches[i][1]) for i in order])
    size = -(-len(words) // SEQUENCE_WORDS) * SEQUENCE_WORDS
    return np.resize(words, size).reshape(-1, SEQUENCE_WORDS), np.resize(truth, size).reshape(-1, SEQUENCE_WORDS), types


def fit(languages: list[str], texts: list[list[list[str]]], seed: int = 7) -> LanguageModel:
    """Weights and transitions that make the sequences' languages likely (adaptive gradient steps).

    Each step takes the next ``SEQUENCES``; there are steps enough for all.
    """
    every_word, every_truth, types = _switching_sequences(texts, np.random.default_rng(seed))
    features = _Features(types)
    count = len(languages)
    weights, moves = np.zeros((BUCKETS, count)), np.zeros((count, count))
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    batches = np.array_split(np.arange(len(every_word)), -(-len(every_word) // SEQUENCES))
    for number in range(max(STEPS, len(batches))):
        batch = batches[number % len(batches)]
        words, right = every_word[batch], np.eye(count)[every_truth[batch]]
        right_moves = np.einsum("sti,stj->ij", right[:, :-1], right[:, 1:])
        likelihood = _likelihoods(features.scores(weights)[words])
        step = np.exp(moves)
        forward, backward = np.empty_like(likelihood), np.ones_like(likelihood)
        state = likelihood[:, 0]
        for t in range(SEQUENCE_WORDS):
            state = state if t == 0 else (state @ step) * likelihood[:, t]
            forward[:, t] = state = state / state.sum(1, keepdims=True)
        for t in range(SEQUENCE_WORDS - 2, -1, -1):
            before = (likelihood[:, t + 1] * backward[:, t + 1]) @ step.T
            backward[:, t] = before / before.sum(1, keepdims=True)
        chance = forward * backward
        chance /= chance.sum(2, keepdims=True)
        pairs = forward[:, :-1, :, None] * step * (likelihood * backward)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        per_type = np.stack([np.bincount(words.ravel(), (right - chance)[..., k].ravel(), len(types)) for k in range(count)], 1)
        per_type /= features.sizes[:, None]
        slopes = [
            np.stack([np.bincount(features.buckets, np.repeat(per_type[:, k], features.sizes), BUCKETS) for k in range(count)], 1),
            right_moves - pairs.sum((0, 1)),
        ]
        for values, slope, square in zip((weights, moves), slopes, squares):
            square += slope ** 2
            values += RATE * slope / np.sqrt(square)
    return LanguageModel(languages, weights.astype(np.float32), moves)


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel | None:
    """A model from the whole texts of about ``PER_LANGUAGE`` documents of each language; None if no text has words.

    Rows without a language are not used.  The draw is by a hash of the key.
    """
    rows = labelled.filter(F.col(language).isNotNull()).select(
        F.col(language).cast("string").alias("language"), whole_text(text).alias("text"),
        F.pmod(F.xxhash64(F.lit("languages"), key), F.lit(1 << 40)).alias("draw"))
    counts = rows.groupBy("language").agg(F.count("*").alias("n"))
    drawn = (
        rows.join(F.broadcast(counts), "language")
        .filter(F.col("draw") * F.col("n") / (1 << 40) < PER_LANGUAGE)
        .select("language", "draw", "text").orderBy("language", "draw", "text").toArrow().to_pylist()
    )
    texts: dict[str, list[list[str]]] = {}
    for row in drawn:
        words = words_of(row["text"])
        if words:
            texts.setdefault(row["language"], []).append(words)
    return fit(list(texts), list(texts.values())) if texts else None


class _Labeller:
    """Scores word types once and labels blocks of texts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.types = _Types()
        self.scores = np.zeros((0, len(self.model.languages)), np.float32)

    def label(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """(probabilities of every word, words of each text)."""
        if len(self.types) > REMEMBERED:
            self._forget()
        sizes = np.array([len(words) for words in texts])
        known = len(self.types)
        numbers = np.fromiter((n for words in texts for n in map(self.types.__getitem__, words)), np.int64, sizes.sum())
        if len(self.types) > known:
            new = _Features(islice(self.types, known, None))
            self.scores = np.concatenate([self.scores, new.scores(self.model.weights)])
        return label_words(_likelihoods(self.scores[numbers]), sizes, self.model.moves), sizes


def _runs(languages: list[str], labels: np.ndarray) -> list[dict]:
    """Stretches of words in one language."""
    edges = np.flatnonzero(np.diff(labels)) + 1
    return [{"lang": languages[labels[a]], "first": int(a), "last": int(b) - 1}
            for a, b in zip([0, *edges], [*edges, len(labels)])]


def predict_languages(documents: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text",
                      with_runs: bool = False) -> DataFrame:
    """``lang_pred`` and its ``score`` (share of the words, 0 to 1) for every row.

    Texts that are null or have no letter are ``und`` with score 0, as is
    every text without a model.  With ``with_runs`` the words' languages come
    as ``runs`` of (``lang``, ``first``, ``last``), words counted from 0.  Null
    keys and repeated rows are kept; only the key and the text are read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    learned = spark.sparkContext.broadcast(model)
    run = pa.struct([("lang", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
    names = ["key", "lang_pred", "score"] + ["runs"] * with_runs

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = learned.value and _Labeller(learned.value)
        for batch in batches:
            found = [(UNKNOWN, 0.0, [])] * batch.num_rows
            rows, texts, waiting = [], [], 0

            def finish():
                if not texts:
                    return
                languages = labeller.model.languages
                chances, sizes = labeller.label(texts)
                starts = np.cumsum(sizes) - sizes
                shares = np.add.reduceat(chances.astype(np.float64), starts) / sizes[:, None]
                labels = chances.argmax(1) if with_runs else None
                for row, share, start, size in zip(rows, shares, starts, sizes):
                    best = int(share.argmax())
                    runs = _runs(languages, labels[start:start + size]) if with_runs else []
                    found[row] = (languages[best], min(float(share[best]), 1.0), runs)

            for row, value in enumerate(texts_of(batch, text)):
                words = words_of(value) if labeller else []
                if words:
                    rows.append(row)
                    texts.append(words)
                    waiting += len(words)
                if waiting >= BLOCK_WORDS:
                    finish()
                    rows, texts, waiting = [], [], 0
            finish()
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            if with_runs:
                columns.append(pa.array([f[2] for f in found], pa.list_(run)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    narrow = keyed_texts(documents, key, text)
    runs = ", runs array<struct<lang:string,first:long,last:long>>" * with_runs
    return narrow.mapInArrow(predicted, keyed(narrow, "lang_pred string, score double" + runs)).withColumnRenamed("key", key)


def held_out(key: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of them, by the checksum of the key."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    documents = table(spark, data_dir, "documents")
    model = learn_languages(documents.filter(~held_out()))
    return predict_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
