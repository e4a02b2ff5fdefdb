"""Quality rules: simple counts, and a classifier on hashed word and character n-grams.

The classifier is a logistic regression learned from labelled documents.
Its features are the shares of single words, word pairs and character
triples in a text, hashed into ``BUCKETS``, so a text's score is the mean
weight of its n-grams and needs no vocabulary.  A second set of labelled
documents turns scores into probabilities.  Every document is then scored in
Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.tables import keyed, keyed_texts, table, texts_of, whole_text
from cardsentry.sources.storage import ship_package

BUCKETS = 1 << 16
#: Labelled documents that the classifier learns from, a quarter of them for the probabilities.
LABELLED = 6_000
#: Tasks of the fit; every step of it gathers one gradient from each.
FIT_TASKS = 8
#: A document is rejected if it is good with less than this probability.
LEAST_PROBABILITY = 0.2
LEAST_WORDS = 20
MOST_REPEATED = 0.3
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Characters looked at together, which bounds the memory for very long texts.
CHUNK = 1 << 20

_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_SHIFT = np.uint64(64 - BUCKETS.bit_length() + 1)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for each word; words are separated by ASCII white space."""
    words = data.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_buckets(text: str, words: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the words, the word pairs and the character triples, kind by kind."""
    yield (words * _ODD[0]) >> _SHIFT
    yield ((words[:-1] * _ODD[1] ^ words[1:]) * _ODD[2]) >> _SHIFT
    parts = []
    for start in range(0, max(len(text) - 2, 0), CHUNK):
        codes = np.frombuffer(text[start:start + CHUNK + 2].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        triples = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
        parts.append(((triples * _ODD[3]) >> _SHIFT).astype(np.uint32))
    yield np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def repeated_words(words: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside runs of ``window`` words that stand at two places or more."""
    places = len(words) - window + 1
    if places < 2:
        return 0
    runs = np.zeros(places, np.uint64)
    for i in range(window):
        runs = (runs ^ words[i:i + places]) * _ODD[0]
        runs ^= runs >> np.uint64(29)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(places, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:places] += again
    edges[window:window + places] -= again
    return int((np.cumsum(edges) > 0).sum())


class QualityModel(NamedTuple):
    """Weights per bucket and the line that turns a score into log-odds of good quality."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, text: str, words: np.ndarray) -> float:
        score = sum(float(self.weights[b].mean()) for b in gram_buckets(text, words) if len(b))
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -500, 500))))


def _calibrated(scores: np.ndarray, good: np.ndarray, stands_for: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through held-out scores, with smoothed targets.

    Each score counts as the ``stands_for`` labelled documents it was drawn from.
    """
    positives, negatives = stands_for[good].sum(), stands_for[~good].sum()
    target = np.where(good, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    spread = scores.std() or 1.0
    x = np.stack([(scores - scores.mean()) / spread, np.ones(len(scores))], 1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (stands_for * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        line += np.clip(np.linalg.solve(hessian, x.T @ (stands_for * (target - p))), -5, 5)
    return line[0] / spread, line[1] - line[0] * scores.mean() / spread


def learn_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", most: int = LABELLED) -> QualityModel | None:
    """A model from up to ``most`` labelled documents (1 good, 0 bad), drawn by a hash of their keys.

    Half of them are of each class, or all that a rare class has; the
    probabilities follow the shares of the classes among all labels.
    None if the labelled documents are all of one class: then nothing can be told apart.
    """
    ship_package(documents.sparkSession)
    labelled = (
        labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
        .agg(F.max(label).cast("double").alias("label")).withColumn("draw", F.xxhash64("key", F.lit("quality")))
    )
    counts = dict(labelled.groupBy("label").count().collect())
    if len(counts) < 2:
        return None
    bad, good = counts[0], counts[1]
    taken = {0: min(bad, max(most // 2, most - good)), 1: min(good, max(most - most // 2, most - bad))}
    few_bad, few_good = (labelled.filter(F.col("label") == c).orderBy("draw", "key").limit(n) for c, n in taken.items())
    drawn = few_bad.union(few_good)

    @F.udf(VectorUDT())
    def shares(value):
        words = word_hashes(value.encode("utf-8", "surrogatepass"))
        total = np.zeros(BUCKETS)
        for buckets in gram_buckets(value, words):
            if len(buckets):
                total += np.bincount(buckets.astype(np.int64), minlength=BUCKETS) / len(buckets)
        some = np.nonzero(total)[0]
        return SparseVector(BUCKETS, some, total[some])

    examples = (
        documents.select(F.col(key).alias("key"), whole_text(text).alias("text")).join(F.broadcast(drawn), "key")
        .repartition(FIT_TASKS)  # the examples are few, whatever the number of input partitions
        .select("label", shares("text").alias("features"), (F.pmod("draw", F.lit(4)) == 0).alias("held")).cache()
    )
    learning = examples.filter("not held")
    if learning.select("label").distinct().count() < 2:
        examples.unpersist()
        return None
    fitted = LogisticRegression(maxIter=40, regParam=1e-3, labelCol="label").fit(learning)
    weights = fitted.coefficients.toArray()
    margin = vector_to_array("rawPrediction")[1] - fitted.intercept
    held = fitted.transform(examples.filter("held")).select("label", margin.alias("score")).toPandas()
    examples.unpersist()
    scores, is_good = held["score"].to_numpy(), held["label"].to_numpy() == 1
    each_bad, each_good = bad / taken[0], good / taken[1]
    if is_good.all() or not is_good.any():
        slope, offset = 1.0, fitted.intercept + np.log(each_good / each_bad)
    else:
        slope, offset = _calibrated(scores, is_good, np.where(is_good, each_good, each_bad))
    return QualityModel(weights.astype(np.float32), slope, offset)


def judge_quality(documents: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, probability of good quality and verdict for every row.

    ``base_failed`` marks texts under ``LEAST_WORDS`` words or with more than
    ``MOST_REPEATED`` of their words in repeated passages; ``kept`` also needs
    ``LEAST_PROBABILITY``.  Null texts have no words and fail.  Without a
    model the probability is null and the counts decide.  Null keys and
    repeated rows are kept; only the key and the text are read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    learned = spark.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = learned.value
        for batch in batches:
            rows, chances = [], []
            for value in texts_of(batch, text):
                data = value.encode("utf-8", "surrogatepass")
                words = word_hashes(data)
                lines = [line for line in data.split(b"\n") if line and not line.isspace()]
                spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
                rows.append((
                    len(words), len(value) - spaces, len(data) - len(data.translate(None, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated_words(words)))
                chances.append(model and model.probability(value, words))
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns), pa.array(chances, pa.float64())],
                ["key", *names, "probability"])

    narrow = keyed_texts(documents, key, text)
    counts = narrow.mapInArrow(judged, keyed(narrow, ", ".join(f"{n} long" for n in names) + ", probability double"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words"))
    likely = F.coalesce(F.col("probability") >= LEAST_PROBABILITY, F.lit(True))
    return counts.withColumnRenamed("key", key).withColumn("base_failed", failed).withColumn("kept", ~failed & likely)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document, with a model learned from the labelled ones."""
    documents = table(spark, data_dir, "documents")
    return judge_quality(documents, learn_quality(documents, table(spark, data_dir, "labels")))
