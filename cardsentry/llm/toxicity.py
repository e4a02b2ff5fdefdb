"""Toxicity learned from confirmed toxic texts and unlabelled ones.

Labelled clean texts are rare in practice, so the classifiers learn from
positive examples and a draw of unlabelled text (non-negative
positive-unlabelled learning).  With the share ``prior`` of toxic texts
known, the risk on clean texts is the risk on unlabelled ones less ``prior``
times that on toxic ones.  An estimate below zero means overfitting, and the
step then goes the other way.

Features are the shares of character groups of four and six in a text, hashed
into ``BUCKETS``; each classifier keeps those that surely tell its examples
apart, at most ``FEATURES``.  Every classifier sees the toxic examples and its own
part of the unlabelled ones, is trained by one task, and their mean decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.tables import keyed, keyed_texts, table, texts_of, whole_text
from cardsentry.sources.storage import ship_package

BUCKETS = 1 << 18
FEATURES = 1_000
#: A feature is used if toxic texts hold it so much more or less often than others (likelihood ratio G).
SURE = 15.0
CLASSIFIERS = 3
#: Examples that each classifier learns from: toxic ones (the same for all) and unlabelled ones (its own).
TOXIC, UNLABELLED = 1_500, 3_000
STEPS, RATE, DECAY = 150, 0.05, 1e-3
#: A feature counts for at most this many deviations, so one odd share does not decide.
MOST_DEVIATIONS = 8
#: Share of toxic texts where the labels name toxic ones only.
PRIOR = 0.1
TOXIC_FROM = 0.7
#: Characters looked at together, which bounds the memory for very long texts.
CHUNK = 1 << 20

_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_SHIFT = np.uint64(64 - BUCKETS.bit_length() + 1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * _ODD[0]) ^ (right * _ODD[1])
    return (mixed ^ (mixed >> np.uint64(31))) * _ODD[2]


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all groups of four and of six characters of the lower-cased text, part by part."""
    text = text.lower()
    for start in range(0, max(len(text) - 3, 0), CHUNK):
        codes = np.frombuffer(text[start:start + CHUNK + 5].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        twos = _joined(codes[:-1], codes[1:])
        fours = _joined(twos[:-2], twos[2:])
        sixes = _joined(fours[:-2], twos[4:])
        yield (np.concatenate([fours[:CHUNK], sixes[:CHUNK]]) >> _SHIFT).astype(np.int64)


class Classifier(NamedTuple):
    """The ``buckets`` it looks at, the usual ``spread`` of their shares, ``weights`` and ``bias``."""

    buckets: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float


def _shares(texts: list[str], buckets: np.ndarray) -> np.ndarray:
    """Share of each of the ``buckets`` in every text."""
    place = np.full(BUCKETS, len(buckets))
    place[buckets] = np.arange(len(buckets))
    found = np.zeros((len(texts), len(buckets)))
    for row, text in enumerate(texts):
        total = 0
        for part in gram_buckets(text):
            found[row] += np.bincount(place[part], minlength=len(buckets) + 1)[:-1]
            total += len(part)
        found[row] /= max(total, 1)
    return found


def _seen(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every bucket the texts that it occurs in, and its mean squared share."""
    seen, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for text in texts:
        counts = sum((np.bincount(part, minlength=BUCKETS) for part in gram_buckets(text)), np.zeros(BUCKETS, np.int64))
        some = np.flatnonzero(counts)
        seen[some] += 1
        squares[some] += (counts[some] / counts.sum()) ** 2
    return seen, squares / len(texts)


def _surprise(seen: np.ndarray, count: int, rate: np.ndarray) -> np.ndarray:
    """Likelihood ratio (G) of being ``seen`` in so many of ``count`` texts where ``rate`` was to be expected."""
    share = seen / count
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(seen > 0, seen * np.log(share / rate), 0) + np.where(
            seen < count, (count - seen) * np.log((1 - share) / (1 - rate)), 0)
    return 2 * terms


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _loss(x):
    return np.logaddexp(0, x).mean()


def train(toxic: list[str], unlabelled: list[str], prior: float) -> Classifier:
    """A linear classifier that minimises the non-negative risk estimate with the logistic loss."""
    (seen_t, _), (seen_u, squares) = _seen(toxic), _seen(unlabelled)
    surprise = _surprise(seen_t, len(toxic), (seen_u + 1) / (len(unlabelled) + 2))
    best = np.argsort(-surprise, kind="stable")[:FEATURES]
    buckets = np.sort(best[surprise[best] >= SURE])
    spread = np.sqrt(squares[buckets]) + 1e-6
    t, u = (np.minimum(_shares(some, buckets) / spread, MOST_DEVIATIONS) for some in (toxic, unlabelled))
    values = np.append(np.zeros(len(buckets)), np.log(prior / (1 - prior)))  # the weights and, last, the bias
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        on_t, on_u = t @ values[:-1] + values[-1], u @ values[:-1] + values[-1]
        clean_risk = _loss(on_u) - prior * _loss(on_t)
        # Slopes of the risk on clean texts, by example.
        by_t, by_u = -prior * _sigmoid(on_t) / len(t), _sigmoid(on_u) / len(u)
        if clean_risk >= 0:
            by_t = by_t - prior * _sigmoid(-on_t) / len(t)
            slope = np.append(t.T @ by_t + u.T @ by_u + DECAY * values[:-1], by_t.sum() + by_u.sum())
        else:
            slope = -np.append(t.T @ by_t + u.T @ by_u, by_t.sum() + by_u.sum())
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope ** 2
        values = values - RATE * speed / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return Classifier(buckets, spread, values[:-1], float(values[-1]))


class ToxicityModel:
    """Several classifiers whose mean score decides."""

    def __init__(self, classifiers: list[Classifier]):
        self.classifiers = classifiers
        self.places = np.full((len(classifiers), BUCKETS), FEATURES, np.int32)
        for places, one in zip(self.places, classifiers):
            places[one.buckets] = np.arange(len(one.buckets))

    def probability(self, text: str) -> float:
        counts, total = np.zeros((len(self.places), FEATURES + 1)), 0
        for part in gram_buckets(text):
            total += len(part)
            for row, places in zip(counts, self.places):
                row += np.bincount(places[part], minlength=FEATURES + 1)
        scores = [np.minimum(row[:len(one.buckets)] / max(total, 1) / one.spread, MOST_DEVIATIONS) @ one.weights + one.bias
                  for row, one in zip(counts, self.classifiers)]
        return float(_sigmoid(np.mean(scores)))


def _drawn(rows: DataFrame, most: int, count: int, salt: str) -> DataFrame:
    """About ``most`` of ``count`` rows, by a hash of their ``key``."""
    draw = F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(1 << 40))
    return rows.filter(draw * F.lit(float(max(count, 1))) < F.lit(float(most)) * (1 << 40))


def learn_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", prior: float | None = None) -> ToxicityModel | None:
    """A model from toxic documents (``label`` 1) and unlabelled ones; None if no toxic one is given.

    About ``TOXIC`` toxic documents and ``UNLABELLED`` others for each
    classifier are drawn by a hash of their keys, with their whole texts.
    ``prior`` is the share of toxic documents; by default that among the
    labels, or ``PRIOR`` if these name toxic ones only.
    """
    spark = documents.sparkSession
    ship_package(spark)
    labelled = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(label).alias("label"))
    texts = documents.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), whole_text(text).alias("text"))
    counts = dict(labelled.groupBy("label").count().collect())
    if not counts.get(1):
        return None
    if prior is None:
        prior = counts[1] / (counts[0] + counts[1]) if counts.get(0) else PRIOR
    chosen = _drawn(labelled.filter("label = 1"), TOXIC, counts[1], "toxic").select("key")
    toxic = texts.join(F.broadcast(chosen), "key").select(
        F.explode(F.array(*map(F.lit, range(CLASSIFIERS)))).alias("classifier"), F.lit(True).alias("toxic"), "text")
    others = _drawn(texts, CLASSIFIERS * UNLABELLED, documents.count(), "unlabelled").select(
        F.pmod(F.xxhash64("key", F.lit("classifier")), F.lit(CLASSIFIERS)).cast("int").alias("classifier"),
        F.lit(False).alias("toxic"), "text")

    def fitted(examples: pd.DataFrame) -> pd.DataFrame:
        examples = examples.sort_values(["toxic", "text"])  # the same fit whatever order the rows arrive in
        positive = examples["toxic"].to_numpy(bool)
        toxic, unlabelled = examples["text"][positive].tolist(), examples["text"][~positive].tolist()
        if not toxic or not unlabelled:
            return pd.DataFrame({"buckets": [], "spread": [], "weights": [], "bias": []})
        one = train(toxic, unlabelled, prior)
        return pd.DataFrame({"buckets": [one.buckets], "spread": [one.spread], "weights": [one.weights], "bias": [one.bias]})

    found = toxic.unionByName(others).groupBy("classifier").applyInPandas(
        fitted, "buckets array<long>, spread array<double>, weights array<double>, bias double").collect()
    classifiers = [Classifier(*map(np.array, row[:3]), row.bias) for row in found]
    return ToxicityModel(sorted(classifiers, key=lambda one: one.bias)) if classifiers else None


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher for toxic texts) of every row's whole text.

    Null and very short texts have no features and get the score of a text
    that says nothing; without a model every score is 0.  Null keys and
    repeated rows are kept, an empty table gives an empty result, and only
    the key and the text are read, so other columns cannot clash.
    """
    spark = documents.sparkSession
    ship_package(spark)
    learned = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = learned.value
        for batch in batches:
            scores = [model.probability(value) if model else 0.0 for value in texts_of(batch, text)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["key", "score"])

    narrow = keyed_texts(documents, key, text)
    return narrow.mapInArrow(scored, keyed(narrow, "score double")).withColumnRenamed("key", key)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of them, by the checksum of the key."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the documents and labels that are not held out."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = learn_toxicity(documents.filter(~held_out()), labels.filter(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
