"""Standardisation and the boosted-tree classifier (Spark ML).

* ``scaler_statistics``: mean and population deviation of each feature
  (1.0 where the deviation is 0, so constant features scale to 0), from
  one aggregate.
* ``scaling_stage``: a ``SQLTransformer`` that applies those statistics;
  as a pipeline stage it is saved and reloaded with the model.  Literals
  are written with full precision, so a reloaded stage scales identically.
* ``fit_classifier``: boosted trees as of Spark ML's ``GBTClassifier`` (see
  ``boosting``), 300 of depth 5 with learning rate 0.1 by default, wrapped with
  the scaler and the vector assembler into one ``PipelineModel``.

Spark's gradient boosting uses log loss ``2 log(1 + exp(-2 y F))`` and a
probability of ``sigmoid(2F)``; ``logloss_per_round`` halves Spark's
per-iteration loss, which gives the usual binary cross-entropy.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.boosting import evenly_spread, fit_boosted_trees
from cardsentry.operators.reports import with_verdict_columns

TREES = 300
MAX_DEPTH = 5
LEARNING_RATE = 0.1
SEED = 42
SCALED_SUFFIX = "__z"


def scaler_statistics(rows: DataFrame, features: list) -> list:
    """[(feature, mean, scale)] over ``rows``; scale is the population deviation or 1.0."""
    agg = rows.agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s_{i}") for i, f in enumerate(features)],
    ).first()
    out = []
    for i, f in enumerate(features):
        mean = float(agg[f"m_{i}"] or 0.0)
        dev = float(agg[f"s_{i}"] or 0.0)
        out.append((f, mean, dev if dev != 0.0 else 1.0))
    return out


def scaling_stage(stats: list) -> SQLTransformer:
    exprs = ", ".join(
        f"(`{f}` - CAST({mean!r} AS DOUBLE)) / CAST({scale!r} AS DOUBLE) AS `{f}{SCALED_SUFFIX}`"
        for f, mean, scale in stats
    )
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def scale_rows(rows: DataFrame, stats: list) -> DataFrame:
    """Replace each feature by its standardised value."""
    return rows.withColumns(
        {f: (F.col(f) - F.lit(mean)) / F.lit(scale) for f, mean, scale in stats}
    )


def fit_classifier(train: DataFrame, features: list, stats: list, label: str = "is_fraud",
                   trees: int = TREES, max_depth: int = MAX_DEPTH,
                   learning_rate: float = LEARNING_RATE, seed: int = SEED) -> PipelineModel:
    """Scaler + assembler + fitted boosted trees, as one pipeline model."""
    scaler = scaling_stage(stats)
    assembler = VectorAssembler(
        inputCols=[f + SCALED_SUFFIX for f in features], outputCol="features", handleInvalid="keep"
    )
    scaled = [F.col(f + SCALED_SUFFIX).alias(f) for f in features]
    model = fit_boosted_trees(scaler.transform(train).select(label, *scaled), features, label, trees, max_depth, learning_rate, seed)
    return PipelineModel(stages=[scaler, assembler, model])


def tree_model(pipeline: PipelineModel):
    return pipeline.stages[-1]


def score(pipeline: PipelineModel, rows: DataFrame, keep: list) -> DataFrame:
    """``keep`` columns plus ``ml_probability``, ``ml_prediction``, ``ml_risk_level``."""
    scored = pipeline.transform(rows)
    out = scored.select(*keep, vector_to_array("probability")[1].alias("ml_probability"))
    return with_verdict_columns(out)


def logloss_per_round(pipeline: PipelineModel, rows: DataFrame, label: str = "is_fraud") -> list:
    """Mean binary cross-entropy on ``rows`` after each boosting round."""
    assembled = pipeline.stages[1].transform(pipeline.stages[0].transform(rows)).select(
        F.col(label).cast("double").alias(label), "features"
    )
    return [loss / 2.0 for loss in tree_model(pipeline).evaluateEachIteration(assembled)]


def feature_importances(pipeline: PipelineModel, features: list) -> list:
    """[(feature, share of split gain)] summing to 1."""
    vec = tree_model(pipeline).featureImportances.toArray()
    return [(f, float(vec[i])) for i, f in enumerate(features)]
