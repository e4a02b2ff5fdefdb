"""Boosted trees against Spark ML's own fit."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from cardsentry.operators.boosting import CODE_BITS, fields_of, fit_boosted_trees

FEATURES = ["a", "b", "c", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    data = []
    for _ in range(3000):
        a, b, c = rng.randrange(30), rng.randrange(12) / 7, float(rng.random() < 0.02)
        data.append((int(rng.random() < (0.9 if a > 20 and b < 1 or c else 0.1)), float(a), b, c, 1.0))
    return spark.createDataFrame(data, "y int, a double, b double, c double, constant double").repartition(5).cache()


def test_same_model_as_spark_ml(spark, rows):
    """With few values a feature, both use the same splits, so every score and every tree's loss agree."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    theirs = GBTClassifier(labelCol="y", maxIter=12, maxDepth=5, stepSize=0.1, seed=42).fit(vectors)
    ours = fit_boosted_trees(rows, FEATURES, "y", trees=12, max_depth=5, learning_rate=0.1, seed=42)
    assert (ours.getNumTrees, ours.numFeatures, ours.treeWeights) == (12, 4, theirs.treeWeights)
    score = lambda model: [r[0] for r in model.transform(vectors).select(vector_to_array("probability")[1]).collect()]
    assert score(ours) == pytest.approx(score(theirs), abs=1e-9)
    labelled = vectors.withColumn("y", vectors.y.cast("double"))
    assert ours.evaluateEachIteration(labelled) == pytest.approx(theirs.evaluateEachIteration(labelled), abs=1e-9)
    assert ours.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray(), abs=1e-9)


def test_features_are_counted_together():
    """Features share codes without touching each other's bits, so a level needs fewer passes than there are features."""
    ends = [np.arange(n - 1) for n in (32, 24, 7, 2, 2, 2, 32, 32, 1)]
    fields = fields_of(ends)
    taken = [(f.code, bit) for f in fields for bit in range(f.shift, f.shift + f.bits)]
    assert len(taken) == len(set(taken)) and max(bit for _, bit in taken) < CODE_BITS
    assert all(1 << f.bits > len(e) for f, e in zip(fields, ends))
    assert len({f.code for f in fields}) == 3
