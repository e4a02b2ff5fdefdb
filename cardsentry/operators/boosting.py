"""Boosted trees from rows held as bin numbers.

``fit_boosted_trees`` builds the trees of Spark ML's ``GBTClassifier``: the same
loss, splits by the fall in variance, and at most 32 bins a feature.  It returns
Spark's own model, which scores, saves and reloads as usual.

Every level of every tree passes over all rows.  So the rows are put into bins
once and stay in memory as small matrices, and a pass adds up whole matrices.
The bins of two or more features form one code, and rows are counted by code:
the counts of each feature follow from those, with fewer passes over the rows.
Only the sums of each node, feature and bin reach the driver, which picks the splits.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources.storage import new_output, ship_package

BINS = 32
#: Largest error, as a share of the rows, of where the bins of a feature with more values end.
QUANTILE_ERROR = 0.001
#: A node that is not split sends all rows to its left child.
ALL_LEFT = 255
#: A gain below this share of a node's squares is rounding.
LEAST_GAIN = 1e-12
#: After so many trees the scores are added up anew from the binned rows, so that lost ones are never far to compute.
FRESH_SCORES = 50
#: A task for fewer rows than this costs more than it saves.
PART_ROWS = 10_000
#: Bits of a code; with more, the sums of a level no longer fit a core's cache.
CODE_BITS = 10
#: Rows of a block, so many that adding up the sums of all codes costs little beside them.
BLOCK_ROWS = 50_000


class Field(NamedTuple):
    """Where a feature's bin number lies: which code, from which bit on, and how many bits."""

    code: int
    shift: int
    bits: int


class Block(NamedTuple):
    """Some rows: codes (code x row), label as 1 or -1, and the boosted sum so far."""

    codes: np.ndarray
    signs: np.ndarray
    scores: np.ndarray


class Tree(NamedTuple):
    """A full binary tree: per level the feature and last left bin of each node, and the value of each leaf."""

    features: list
    cuts: list
    values: np.ndarray


def thresholds(rows: DataFrame, features: list) -> list:
    """Per feature, where its bins end: between all its values if they are few, else at even shares of the rows."""
    counts = rows.agg(*[F.approx_count_distinct(f).alias(f) for f in features]).first()
    few = [f for f in features if counts[f] <= 2 * BINS]
    values = rows.agg(*[F.sort_array(F.collect_set(f)).alias(f) for f in few]).first().asDict() if few else {}
    many = [f for f in features if len(values.get(f, range(BINS + 1))) > BINS]
    quantiles = dict(zip(many, rows.approxQuantile(many, [i / BINS for i in range(1, BINS)], QUANTILE_ERROR))) if many else {}

    def ends(feature: str) -> np.ndarray:
        if feature in quantiles:
            return np.unique(quantiles[feature])
        known = np.array(values[feature], float)
        known = known[~np.isnan(known)]
        return (known[:-1] + known[1:]) / 2

    return [ends(f) for f in features]


def evenly_spread(rows: DataFrame) -> DataFrame:
    """``rows`` in equal partitions that fill the cluster's cores a whole number of times.

    Every level of every tree passes over all rows, and a pass lasts as long as
    its fullest core: one partition more than there are cores doubles it.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * max(1, rows.rdd.getNumPartitions() // cores))


def fields_of(ends: list) -> list:
    """A place in the codes for the bins of every feature, the widest first."""
    widths, used, fields = [len(e).bit_length() for e in ends], [], {}
    for feature in sorted(range(len(ends)), key=lambda f: -widths[f]):
        code = next((c for c, bits in enumerate(used) if bits + widths[feature] <= CODE_BITS), len(used))
        if code == len(used):
            used.append(0)
        fields[feature] = Field(code, used[code], widths[feature])
        used[code] += widths[feature]
    return [fields[f] for f in range(len(ends))]


def _coded(ends: list, fields: list, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of label and features as one row of two matrices."""
    for batch in batches:
        label, *columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        codes = np.zeros((1 + max(f.code for f in fields), batch.num_rows), np.uint16)
        for field, end, column in zip(fields, ends, columns):
            codes[field.code] |= np.searchsorted(end, column).astype(np.uint16) << field.shift
        signs = np.where(label == 1, 1, -1).astype(np.int8)
        yield pa.RecordBatch.from_arrays([pa.array([codes.tobytes()]), pa.array([signs.tobytes()])], ["codes", "signs"])


def _blocks(rows: Iterator) -> Iterator[Block]:
    """The matrices of a partition, put together until they have ``BLOCK_ROWS`` rows."""
    codes, signs = [], []

    def block() -> Block:
        label = np.concatenate(signs)
        return Block(np.concatenate(codes, axis=1), label, np.zeros(label.size))

    for row in rows:
        signs.append(np.frombuffer(row.signs, np.int8))
        codes.append(np.frombuffer(row.codes, np.uint16).reshape(-1, signs[-1].size))
        if sum(map(len, signs)) >= BLOCK_ROWS:
            yield block()
            codes, signs = [], []
    if signs:
        yield block()


def _nodes(codes: np.ndarray, fields: list, features: list, cuts: list) -> np.ndarray:
    """The node that each row reaches below the given levels."""
    node = np.zeros(codes.shape[1], np.uint16)
    for level in zip(features, cuts):
        right = np.zeros(node.size, bool)
        for number, (feature, cut) in enumerate(zip(*map(np.ndarray.tolist, level))):
            if cut != ALL_LEFT:
                code, shift, bits = fields[feature]
                right |= (node == number) & (codes[code] & ((1 << bits) - 1 << shift) > (cut << shift))
        node = 2 * node + right
    return node


def _boosted(fields: list, trees: list, block: Block) -> Block:
    """The block with the trees, a list of (weight, tree), added to its scores."""
    scores = block.scores
    for weight, tree in trees:
        scores = scores + (weight * tree.values)[_nodes(block.codes, fields, tree.features, tree.cuts)]
    return block._replace(scores=scores)


def _sums(fields: list, first: bool, last: bool, features: list, cuts: list, blocks: Iterator[Block]) -> Iterator[np.ndarray]:
    """Rows, residuals and squared residuals per feature, node and bin.

    Squares by bin serve the leaves only: before the ``last`` level, all those of a node are in its first bin.
    """
    nodes, total, squared = 1 << len(cuts), None, 0.0
    for codes, signs, scores in blocks:
        # The first tree learns the labels, all others the slope of the loss.
        residual = signs.astype(float) if first else 4.0 * signs / (1.0 + np.exp(2.0 * signs * scores))
        node, squares = _nodes(codes, fields, features, cuts).astype(np.int64), residual * residual
        if total is None:
            total = np.zeros((len(codes), 3, nodes << CODE_BITS))
        if not last:
            squared = squared + np.bincount(node, squares, nodes)
        start = node << CODE_BITS
        for sums, code in zip(total, codes):
            place = start + code
            for added, weights in zip(sums, (None, residual, squares) if last else (None, residual)):
                added += np.bincount(place, weights, nodes << CODE_BITS)
    if total is None:
        return
    found = np.zeros((3, len(fields), nodes, BINS))
    for feature, (code, shift, bits) in enumerate(fields):
        found[:, feature, :, :1 << bits] = total[code].reshape(3, nodes, -1, 1 << bits, 1 << shift).sum(axis=(2, 4))
    if not last:
        found[2, :, :, 0] = squared
    yield found.reshape(3, len(fields), -1)


class Level(NamedTuple):
    """The splits of a level's nodes; ``whole`` and ``left`` hold rows, residuals and squares of each node and its left child."""

    features: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    whole: np.ndarray
    left: np.ndarray


def best_splits(sums: np.ndarray) -> Level:
    """For every node the split that lowers the variance most, the first of equals."""
    width = sums.shape[1]
    # What lies in each bin or before it: sum x node x feature x bin.
    before = sums.reshape(3, width, -1, BINS).transpose(0, 2, 1, 3).cumsum(axis=3)
    whole, nodes = before[:, :, 0, -1], np.arange(before.shape[1])
    n, total, squares = whole
    after = whole[:, :, None, None] - before
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = before[1] ** 2 / before[0] + after[1] ** 2 / after[0] - (total**2 / n)[:, None, None]
    gains = np.where((before[0] > 0) & (after[0] > 0), gains, 0.0).reshape(nodes.size, -1)
    best = gains.argmax(axis=1)
    gains = gains[nodes, best]
    split = gains > LEAST_GAIN * squares
    return Level(
        np.where(split, best // BINS, 0), np.where(split, best % BINS, ALL_LEFT), gains / np.maximum(n, 1), whole,
        np.where(split, before.reshape(3, nodes.size, -1)[:, nodes, best], whole))


def _leaves(levels: list) -> np.ndarray:
    """Rows, residuals and squares of each node below the last level."""
    left, whole = levels[-1].left, levels[-1].whole
    return np.stack([left, whole - left], axis=2).reshape(3, -1)


def grow_tree(blocks, fields: list, first: bool, depth: int) -> list:
    """The levels of a tree fitted to what the scores still miss."""
    levels: list = []
    for level in range(depth):
        passed = partial(_sums, fields, first, level == depth - 1, [x.features for x in levels], [x.cuts for x in levels])
        levels.append(best_splits(blocks.mapPartitions(passed).reduce(np.add)))
    return levels


def as_tree(levels: list) -> Tree:
    n, total, _ = _leaves(levels)
    return Tree([x.features for x in levels], [x.cuts for x in levels], total / np.maximum(n, 1))


def saved_nodes(levels: list, ends: list) -> list:
    """A tree's nodes as Spark saves them, each before those below it."""
    leaves, found = _leaves(levels), []

    def add(depth: int, node: int) -> int:
        place = len(found)
        found.append(None)
        while depth < len(levels) and levels[depth].cuts[node] == ALL_LEFT:
            depth, node = depth + 1, 2 * node
        n, total, squares = map(float, (levels[depth].whole if depth < len(levels) else leaves)[:, node])
        split = (-1.0, -1, -1, (-1, [], -1))
        if depth < len(levels):
            feature = int(levels[depth].features[node])
            split = (float(levels[depth].gains[node]), add(depth + 1, 2 * node), add(depth + 1, 2 * node + 1),
                     (feature, [float(ends[feature][levels[depth].cuts[node]])], -1))
        found[place] = (place, total / n, max(0.0, squares / n - (total / n) ** 2), [n, total, squares], int(n), *split)
        return place

    add(0, 0)
    return found


_SAVED_NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
    "gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


def spark_model(spark: SparkSession, trees: list, weights: list, width: int, settings: dict) -> GBTClassificationModel:
    """Spark's model of ``trees``, lists of saved nodes, read from its saved form."""
    path = new_output(spark, "boosted_trees")
    run = path.rpartition("-")[2]

    def about(kind: str, uid: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": int(1000 * time.time()), "sparkVersion": spark.version,
                           "uid": uid, "paramMap": params, "defaultParamMap": {}, **more})

    model = about("classification.GBTClassificationModel", f"GBTClassifier_{run}", settings, numFeatures=width, numTrees=len(trees))
    spark.createDataFrame([(model,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    depth = {name: settings[name] for name in ("maxDepth", "impurity")}
    listed = [(i, about("regression.DecisionTreeRegressionModel", f"dtr_{run}_{i}", depth), w) for i, w in enumerate(weights)]
    spark.createDataFrame(listed, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = [(i, node) for i, tree in enumerate(trees) for node in tree]
    spark.createDataFrame(nodes, _SAVED_NODES).coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)


def fit_boosted_trees(rows: DataFrame, features: list, label: str, trees: int, max_depth: int, learning_rate: float,
                      seed: int) -> GBTClassificationModel:
    """Boosted trees that tell label 1 from 0 by the ``features`` columns; all rows count in every tree.

    The model reads a vector column ``features`` in that order.  Nothing is drawn
    at random: ``seed`` is only noted in the model.
    """
    spark = rows.sparkSession
    ship_package(spark)
    ends = thresholds(rows, features)
    fields = fields_of(ends)
    binned = rows.select(label, *[F.col(f).cast("double") for f in features]).mapInArrow(
        partial(_coded, ends, fields), "codes binary, signs binary")
    cores, needed = spark.sparkContext.defaultParallelism, math.ceil(rows.count() / PART_ROWS)
    parts = binned.coalesce(max(1, needed)) if needed < cores else evenly_spread(binned.coalesce(cores))
    binned = parts.rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    scored, older, boosted, nodes = binned, binned, [], []
    try:
        for _ in range(trees):
            levels = grow_tree(scored, fields, not boosted, max_depth)
            if older is not binned:
                older.unpersist()
            boosted.append((learning_rate if boosted else 1.0, as_tree(levels)))
            nodes.append(saved_nodes(levels, ends))
            start, added = (scored, boosted[-1:]) if len(boosted) % FRESH_SCORES else (binned, list(boosted))
            older, scored = scored, start.map(partial(_boosted, fields, added)).persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        for kept in (binned, older, scored):
            kept.unpersist()
    settings = {"featuresCol": "features", "labelCol": label, "maxIter": trees, "maxDepth": max_depth, "stepSize": learning_rate,
                "seed": seed, "lossType": "logistic", "impurity": "variance"}
    return spark_model(spark, nodes, [weight for weight, _ in boosted], len(features), settings)
