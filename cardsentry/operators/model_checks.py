"""Questions to ask of a fitted model: what sets its errors apart, how it ranks, whether its inputs moved."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.positions import running_sums
from cardsentry.operators.reports import APPROACHES

OUTCOMES = ("tp", "fp", "fn", "tn")


def outcome_profile(pred: DataFrame, measures: list) -> DataFrame:
    """Mean of every measure over the rows with each outcome of each approach.

    ``pred`` holds both verdicts, the label and the measures, missing values
    already filled.  All outcomes are listed, also those without a row.
    """
    fraud = F.col("is_fraud") == 1
    cases = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("approach"),
            F.when(fraud & (F.col(c) == 1), "tp").when(F.col(c) == 1, "fp").when(fraud, "fn").otherwise("tn").alias("outcome"))
        for name, c in APPROACHES
    ])).alias("case")
    means = (
        pred.filter(F.col("is_fraud").isNotNull()).select(cases, *measures).groupBy("case.approach", "case.outcome")
        .agg(F.count(F.lit(1)).alias("transactions"), *[F.avg(m).alias(m) for m in measures])
    )
    listed = pred.sparkSession.createDataFrame(
        [(name, outcome) for name, _ in APPROACHES for outcome in OUTCOMES], "approach string, outcome string")
    whole = listed.join(means, ["approach", "outcome"], "left").withColumn("transactions", F.coalesce("transactions", F.lit(0)))
    return whole.unpivot(["approach", "outcome", "transactions"], measures, "measure", "mean").select(
        "approach", "outcome", "measure", "transactions", "mean")


def ranking_quality(pred: DataFrame) -> DataFrame:
    """AUC and average precision of the rule count and of the model's probability.

    Rows with equal scores are counted together, never ordered.
    """
    scores = F.explode(F.array(
        F.struct(F.lit("rules").alias("approach"), F.col("rules_triggered").cast("double").alias("score")),
        F.struct(F.lit("ml").alias("approach"), F.coalesce("ml_probability", F.lit(0.0)).alias("score")),
    )).alias("s")
    counts = (
        pred.filter(F.col("is_fraud").isNotNull()).select(scores, "is_fraud")
        .groupBy("s.approach", (-F.col("s.score")).alias("below"))
        .agg(F.count(F.when(F.col("is_fraud") == 1, 1)).alias("frauds"), F.count(F.lit(1)).alias("rows"))
    )
    along = running_sums(counts, "approach", "below", ["frauds", "rows"])
    honest = F.col("rows") - F.col("frauds")
    # A legitimate row is beaten by the frauds above it, and ties with those at its score.
    beaten = honest * (F.col("frauds_so_far") - F.col("frauds") / 2)
    precision = F.col("frauds") * F.col("frauds_so_far") / F.col("rows_so_far")
    sums = along.groupBy("approach").agg(
        F.sum("frauds").alias("f"), F.sum(honest).alias("h"), F.sum(beaten).alias("b"), F.sum(precision).alias("p"))
    listed = pred.sparkSession.createDataFrame([(name,) for name, _ in APPROACHES], "approach string")
    return listed.join(sums, "approach", "left").select(
        "approach", F.try_divide("b", F.col("f") * F.col("h").cast("double")).alias("auc"),
        F.try_divide("p", "f").alias("average_precision"))


#: Pieces that the values of a feature are cut into before single values are compared.
PIECES = 1_000


def feature_drift(rows: DataFrame, features: list) -> DataFrame:
    """Mean of each feature in both splits, and the largest gap between their distributions.

    ``rows`` holds ``split`` and the features, missing values already filled.
    Rows are first counted per piece of each feature's range.  That gives the gap
    at the end of every piece and a bound for the gaps inside it, so only the
    values of pieces that can hold the largest gap are compared one by one.
    """
    train, test = F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test")
    names = range(len(features))
    # Zero and minus zero are one value.
    values = rows.select("split", *[(F.col(f).cast("double") + 0.0).alias(f"v{i}") for i, f in enumerate(features)])
    mean = lambda split, i: F.avg(F.when(F.col("split") == split, F.col(f"v{i}")))
    cuts = [n / PIECES for n in range(1, PIECES)]
    whole = values.agg(
        train.alias("train"), test.alias("test"),
        *[x for i in names for x in (
            mean("train", i).alias(f"train{i}"), mean("test", i).alias(f"test{i}"),
            F.percentile_approx(f"v{i}", cuts, 10 * PIECES).alias(f"cuts{i}"))]
    ).first()
    gaps = _largest_gaps(values, [whole[f"cuts{i}"] for i in names], whole["train"], whole["test"]) if (
        whole["train"] and whole["test"]) else {}
    return rows.sparkSession.createDataFrame(
        [(f, whole[f"train{i}"], whole[f"test{i}"], gaps.get(i)) for i, f in enumerate(features)],
        "feature string, train_mean double, test_mean double, drift double")


def _largest_gaps(values: DataFrame, cuts: list, train_rows: int, test_rows: int) -> dict:
    """For each column ``v0``, ``v1``, ... the largest gap between the shares of both splits up to a value."""
    names = range(len(cuts))
    edges = [[-math.inf, *(sorted({c + 0.0 for c in found if math.isfinite(c)}) or [0.0]), math.inf] for found in cuts]
    pieces = Bucketizer(
        splitsArray=edges, inputCols=[f"v{i}" for i in names], outputCols=[f"p{i}" for i in names], handleInvalid="keep")
    long = pieces.transform(values).select("split", F.inline(F.array(*[
        F.struct(F.lit(i).alias("feature"), F.col(f"p{i}").cast("int").alias("piece"), F.col(f"v{i}").alias("value"))
        for i in names])))
    counted = [F.count_if(F.col("split") == split).alias(split) for split in ("train", "test")]
    found = long.groupBy("feature", "piece").agg(*counted, (F.min("value") < F.max("value")).alias("several")).collect()

    gaps, inside = dict.fromkeys(names, 0.0), []
    for i in names:
        before, bounds = (0, 0), []
        for r in sorted((r for r in found if r["feature"] == i), key=lambda r: r["piece"]):
            after = before[0] + r["train"], before[1] + r["test"]
            gaps[i] = max(gaps[i], abs(after[0] / train_rows - after[1] / test_rows))
            # The gap is widest if all rows of one split come before those of the other.
            bound = max(after[0] / train_rows - before[1] / test_rows, after[1] / test_rows - before[0] / train_rows)
            if r["several"]:
                bounds.append((bound, (i, r["piece"], *before)))
            before = after
        inside += [piece for bound, piece in bounds if bound > gaps[i]]
    if not inside:
        return gaps

    left = values.sparkSession.createDataFrame(inside, "feature int, piece int, train_before bigint, test_before bigint")
    keys = ["feature", "piece"]
    single = long.join(F.broadcast(left.select(*keys)), keys).groupBy(*keys, "value").agg(*counted)
    along = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = single.select(*keys, F.sum("train").over(along).alias("train"), F.sum("test").over(along).alias("test"))
    gap = F.abs((F.col("train_before") + F.col("train")) / train_rows - (F.col("test_before") + F.col("test")) / test_rows)
    for r in running.join(F.broadcast(left), keys).groupBy("feature").agg(F.max(gap).alias("gap")).collect():
        gaps[r["feature"]] = max(gaps[r["feature"]], r["gap"])
    return gaps


#: Redraws behind an F1 margin, and the seed that makes it repeatable.
REDRAWS, REDRAW_SEED = 20_000, 42


def f1_margins(pred: DataFrame) -> DataFrame:
    """F1 of rules and model and the model's gain in percent, each with the range of 95% of all redraws.

    A redraw takes as many labelled rows with replacement.  The metrics depend
    only on how many rows have each combination of label and verdicts, and
    these eight counts of a redraw follow a multinomial distribution: one
    aggregate over the table is all the redraws need.
    """
    fraud, verdicts = F.col("is_fraud") == 1, [F.col(c) == 1 for _, c in APPROACHES]
    cell = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate([fraud, *verdicts])), F.lit(0))
    found = dict(pred.filter(F.col("is_fraud").isNotNull()).groupBy(cell).count().collect())
    counts = np.array([found.get(i, 0) for i in range(8)])

    def metrics(cells: np.ndarray) -> np.ndarray:
        has = lambda *bits: cells[..., [i for i in range(8) if all(i >> b & 1 for b in bits)]].sum(-1).astype(float)
        rules, ml = (2 * has(0, b) / np.maximum(has(0) + has(b), 1) for b in (1, 2))
        return np.stack([rules, ml, np.where(rules == 0, 0, (ml - rules) / np.where(rules == 0, 1, rules) * 100)])

    values = metrics(counts)
    redraws = metrics(np.random.default_rng(REDRAW_SEED).multinomial(counts.sum(), counts / max(counts.sum(), 1), REDRAWS)
                      if counts.sum() else counts[None])
    lower, upper = np.quantile(redraws, [0.025, 0.975], axis=1)
    rows = [(name, *map(float, row)) for name, *row in zip(("rules_f1", "ml_f1", "gain_pct"), values, lower, upper)]
    return pred.sparkSession.createDataFrame(rows, "metric string, value double, lower double, upper double")
