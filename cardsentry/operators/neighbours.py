"""Nearest neighbours among many rows, through the leaves of a split tree.

A tree of median splits, built from a small sample, cuts feature space into
leaves of about ``LEAF_ROWS`` rows.

1. Inside its leaf each row finds its k nearest, which bounds how far its
   true neighbours can be.
2. The row then visits the leaves that this distance reaches, and the best
   k over all visits are its neighbours.

A row is compared with the rows of the leaves around it only, so the work per
row hardly grows with the table.  The tree is broadcast and therefore bounded;
in very large tables its leaves are crowded, and the task that compares a leaf's
rows then splits it by a second tree and searches that in the same two steps.  With ``slack`` above 0, leaves beyond
``distance / (1 + slack)`` are skipped: far fewer visits, and a neighbour that
is missed is replaced by one at most that much farther.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.sources.storage import ship_package

LEAF_ROWS = 64
SAMPLED_PER_LEAF = 8
#: The tree is broadcast; with more rows than this times ``LEAF_ROWS``, leaves are crowded.
MAX_LEAVES = 1 << 16
#: Rows from which a leaf is split by a tree of its own.
CROWDED = 4 * LEAF_ROWS
#: Distances computed at a time.
BLOCK = 1 << 21


class SplitTree:
    """A complete binary tree of (axis, value) splits; values up to the split go left."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros((1 << depth) - 1, np.int64)
        self.value = np.zeros((1 << depth) - 1)
        parts = {0: sample}
        for node in range(len(self.axis)):
            part = parts.pop(node)
            if len(part) > 1:
                low, high = np.quantile(part, [0.1, 0.9], axis=0)
                axis = int(np.argmax(high - low)) if (high > low).any() else int(np.argmax(np.ptp(part, axis=0)))
                self.axis[node], self.value[node] = axis, np.median(part[:, axis])
            right = part[:, self.axis[node]] > self.value[node] if len(part) else np.zeros(0, bool)
            parts[2 * node + 1], parts[2 * node + 2] = part[~right], part[right]

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.value[node])
        return node - len(self.axis)

    def reached(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that lies within a row's radius."""
        rows, leaves = [], []
        limit = radius ** 2
        # For each open node: the rows that reach it and their distance to it along every axis.
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, some, away = stack.pop()
            if not len(some):
                continue
            if node >= len(self.axis):
                rows.append(some)
                leaves.append(np.full(len(some), node - len(self.axis)))
                continue
            axis = self.axis[node]
            beyond = points[some, axis] - self.value[node]
            for child, outside in ((2 * node + 1, beyond > 0), (2 * node + 2, beyond <= 0)):
                farther = away.copy()
                farther[outside, axis] = np.maximum(farther[outside, axis], np.abs(beyond[outside]))
                near = (farther ** 2).sum(1) <= limit[some]
                stack.append((child, some[near], farther[near]))
        return np.concatenate(rows), np.concatenate(leaves)


def split_tree(points: DataFrame, features: list, count: int) -> SplitTree:
    """A tree for ``count`` rows from a hashed sample of them."""
    leaves = min(max(count // LEAF_ROWS, 1), MAX_LEAVES)
    depth = leaves.bit_length() - 1
    share = min(1.0, SAMPLED_PER_LEAF * (1 << depth) / count)
    drawn = points.filter(F.pmod(F.xxhash64("txn_id", F.lit("tree")), F.lit(1 << 30)) < share * (1 << 30))
    return SplitTree(drawn.orderBy("txn_id").select(*features).toPandas().to_numpy(float), depth)


def _best(x: np.ndarray, x_ids: np.ndarray, y: np.ndarray, y_ids: np.ndarray, k: int):
    """For each x the ids and distances of its k nearest y (ties by id), itself left out; padded with -1 and inf."""
    order = np.argsort(y_ids, kind="stable")
    y, y_ids = y[order], y_ids[order]
    step = max(1, BLOCK // max(len(y), 1))
    ids, far = np.full((len(x), k), -1, np.int64), np.full((len(x), k), np.inf)
    for start in range(0, len(x), step):
        part = slice(start, start + step)
        square = np.zeros((len(x[part]), len(y)))
        for a, b in zip(x[part].T, y.T):
            square += (a[:, None] - b) ** 2
        square[x_ids[part, None] == y_ids] = np.inf
        nearest = np.argsort(square, axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(square, nearest, 1)
        width = nearest.shape[1]
        ids[part, :width] = np.where(np.isfinite(found), y_ids[nearest], -1)
        far[part, :width] = np.sqrt(found)
    return ids, far


def _nearest(x: np.ndarray, x_ids: np.ndarray, y: np.ndarray, y_ids: np.ndarray, k: int, slack: float = 0.0):
    """As ``_best``; a crowded ``y`` is split by a tree, and each x compared with the leaves around it."""
    if len(y) <= CROWDED or not len(x):
        return _best(x, x_ids, y, y_ids, k)
    depth = (len(y) // LEAF_ROWS).bit_length() - 1
    tree = SplitTree(y[np.argsort(y_ids, kind="stable")][::max(1, LEAF_ROWS // SAMPLED_PER_LEAF)], depth)
    home = tree.leaf(y)
    order = np.argsort(home, kind="stable")
    edges = np.searchsorted(home[order], np.arange((1 << depth) + 1))
    ids, far = np.full((len(x), k), -1, np.int64), np.full((len(x), k), np.inf)

    def visit(rows: np.ndarray, leaves: np.ndarray) -> None:
        by_leaf = np.argsort(leaves, kind="stable")
        rows, leaves = rows[by_leaf], leaves[by_leaf]
        starts = np.flatnonzero(np.diff(leaves, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            some, living = rows[start:end], order[edges[leaves[start]]:edges[leaves[start] + 1]]
            found = _best(x[some], x_ids[some], y[living], y_ids[living], k)
            both = [np.concatenate([old[some], new], 1) for old, new in zip((ids, far), found)]
            best = np.lexsort((both[0], both[1]))[:, :k]
            ids[some], far[some] = (np.take_along_axis(values, best, 1) for values in both)

    own = tree.leaf(x)
    visit(np.arange(len(x)), own)
    rows, leaves = tree.reached(x, _reach(far[:, -1], slack))
    visit(rows[leaves != own[rows]], leaves[leaves != own[rows]])
    return ids, far


def _reach(radius: np.ndarray, slack: float) -> np.ndarray:
    """How far to look, with a margin for rounding that keeps a neighbour at exactly the bound."""
    return radius / (1 + slack) * (1 + 1e-9) + 1e-9


def nearest_neighbours(points: DataFrame, features: list, k: int = 5, slack: float = 0.0) -> DataFrame:
    """``(x_txn_id, nn_rank 1..k, y_txn_id, dist)`` for every row of ``points``.

    ``points`` holds distinct ``txn_id`` and the features as doubles without
    nulls, and is read several times.  Equal distances rank by ``txn_id``.
    """
    spark = points.sparkSession
    ship_package(spark)
    tree = spark.sparkContext.broadcast(split_tree(points, features, max(points.count(), 1)))
    numbers = ", ".join(f"f{i} double" for i in range(len(features)))
    columns = [f"f{i}" for i in range(len(features))]
    narrow = points.select("txn_id", *[F.col(f).cast("double").alias(c) for f, c in zip(features, columns)])

    def placed(frames):
        for frame in frames:
            yield frame.assign(leaf=tree.value.leaf(frame[columns].to_numpy(float)))

    members = narrow.mapInPandas(placed, f"txn_id long, {numbers}, leaf long")

    def bounded(frame: pd.DataFrame) -> pd.DataFrame:
        x, ids = frame[columns].to_numpy(float), frame["txn_id"].to_numpy()
        return frame.drop(columns="leaf").assign(radius=_nearest(x, ids, x, ids, k, slack)[1][:, -1])

    def visits(frames):
        for frame in frames:
            x = frame[columns].to_numpy(float)
            rows, leaves = tree.value.reached(x, _reach(frame["radius"].to_numpy(), slack))
            yield frame.drop(columns="radius").iloc[rows].assign(leaf=leaves)

    visitors = members.groupBy("leaf").applyInPandas(bounded, f"txn_id long, {numbers}, radius double").mapInPandas(
        visits, f"txn_id long, {numbers}, leaf long")

    def compared(visiting: pd.DataFrame, living: pd.DataFrame) -> pd.DataFrame:
        x_ids = visiting["txn_id"].to_numpy()
        ids, far = _nearest(
            visiting[columns].to_numpy(float), x_ids, living[columns].to_numpy(float), living["txn_id"].to_numpy(), k, slack)
        found = pd.DataFrame({"x_txn_id": np.repeat(x_ids, k), "y_txn_id": ids.ravel(), "dist": far.ravel()})
        return found[found["y_txn_id"] >= 0] if len(found) else found

    pairs = visitors.groupBy("leaf").cogroup(members.groupBy("leaf")).applyInPandas(
        compared, "x_txn_id long, y_txn_id long, dist double")
    best = Window.partitionBy("x_txn_id").orderBy("dist", "y_txn_id")
    return pairs.withColumn("nn_rank", F.row_number().over(best)).filter(F.col("nn_rank") <= k).select(
        "x_txn_id", "nn_rank", "y_txn_id", "dist")
