"""Properties of the fitted model job, sketch accuracy and typed lookups."""

import math
import os

import duckdb
import pytest

from cardsentry.operators import rules
from cardsentry.plans import model_job as mj
from cardsentry.plans import queries as q


@pytest.fixture(scope="module")
def run(spark, sf001):
    return mj.fit_batch(spark, sf001)


def test_batch_predictions_cover_the_test_split(spark, sf001, run):
    out = mj.fraud_detection_batch(spark, sf001).collect()
    split = q.temporal_split_query(spark, sf001).filter("split = 'test'").collect()
    assert sorted(r["txn_id"] for r in out) == sorted(r["txn_id"] for r in split)
    assert all(0.0 <= r["ml_probability"] <= 1.0 for r in out)
    assert all(r["ml_prediction"] == int(r["ml_probability"] > 0.5) for r in out)
    levels = {r["ml_risk_level"] for r in out}
    assert levels <= {"High", "Medium", "Low"}


def test_training_description_and_balance(spark, sf001, run):
    fit = mj.train_classifier(spark, sf001).first()
    bal = mj.class_balance_query(spark, sf001).first()
    assert (fit["trees"], fit["max_depth"], fit["learning_rate"], fit["features"]) == (300, 5, 0.1, 15)
    assert fit["train_rows"] == bal["rows_after"]
    assert fit["fraud_rows"] == bal["frauds_before"] + bal["synthetic_rows"]


def test_scaled_training_rows_have_zero_mean_unit_deviation(spark, sf001, run):
    from pyspark.sql import functions as F

    from cardsentry.operators.classifier import scale_rows

    balanced = mj.balanced_rows(spark, sf001)
    scaled = scale_rows(balanced, run.stats)
    agg = scaled.agg(*[F.avg(f).alias(f"m_{f}") for f in run.features],
                     *[F.stddev_pop(f).alias(f"s_{f}") for f in run.features]).first()
    for f in run.features:
        assert abs(agg[f"m_{f}"]) < 1e-9
        assert agg[f"s_{f}"] == pytest.approx(1.0, abs=1e-9) or agg[f"s_{f}"] < 1e-12


def test_logloss_importance_and_roundtrip(spark, sf001, run):
    curve = mj.logloss_curve(spark, sf001).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, 301))
    assert all(math.isfinite(r["test_logloss"]) and r["test_logloss"] > 0 for r in curve)
    imp = mj.feature_importance(spark, sf001).collect()
    assert len(imp) == 15 and sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in imp)
    same = mj.model_roundtrip(spark, sf001).collect()
    assert same and all(r["same_as_fitted"] for r in same)


def test_model_reports(spark, sf001, run):
    pred = mj.batch_predictions(spark, sf001).toPandas()
    assert {*rules.RULE_NAMES, *run.features} <= set(pred.columns)
    labelled = pred.dropna(subset=["is_fraud"])
    sweep = {r["threshold"]: r for r in mj.model_threshold_sweep(spark, sf001).collect()}
    assert sorted(sweep) == [round(0.1 * k, 1) for k in range(1, 10)]
    for cut, row in sweep.items():
        hit, fraud = labelled["ml_probability"] > cut, labelled["is_fraud"] == 1
        tp = (hit & fraud).sum()
        assert (row["flagged"], row["tp"], row["fn"]) == (hit.sum(), tp, (fraud & ~hit).sum())
        assert row["precision"] == pytest.approx(tp / hit.sum() if hit.sum() else 0.0)
        assert row["recall"] == pytest.approx(tp / fraud.sum())
    disagree = {r["txn_id"]: r["flagged_by"] for r in mj.rule_model_disagreement(spark, sf001).collect()}
    differ = pred[pred["rule_based_prediction"] != pred["ml_prediction"]]
    assert disagree == {r.txn_id: "model_only" if r.ml_prediction else "rules_only" for r in differ.itertuples()}
    scores = {r["txn_id"]: r["ml_probability"] for r in mj.score_transactions(spark, sf001).collect()}
    assert scores == dict(zip(pred["txn_id"], pred["ml_probability"]))


def test_profile_and_scaling_match_pandas(spark, sf001):
    from cardsentry.operators import features as feat

    rows = mj.split_rows(spark, sf001)
    features = feat.select_features(rows.columns)
    raw = rows.filter("split = 'train'").select(*features).toPandas().astype(float)
    filled = raw.fillna(0.0)
    for r in mj.feature_profile(spark, sf001).collect():
        f = r["feature"]
        assert r["filled"] == raw[f].isna().sum()
        assert [r["mean"], r["std"], r["min"], r["max"]] == pytest.approx(
            [filled[f].mean(), filled[f].std(ddof=0), filled[f].min(), filled[f].max()])
    balanced = mj.smote_oversample(spark, sf001).toPandas()
    counts = mj.class_balance_query(spark, sf001).first()
    assert balanced["is_synthetic"].sum() == counts["synthetic_rows"] > 0 and len(balanced) == counts["rows_after"]
    for r in mj.standard_scale(spark, sf001).collect():
        assert [r["mean"], r["scale"]] == pytest.approx(
            [balanced[r["feature"]].mean(), balanced[r["feature"]].std(ddof=0) or 1.0])
    approx = mj.smote_oversample_approx(spark, sf001).filter("is_synthetic").count()
    assert approx == counts["synthetic_rows"]


def _exact(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT DISTINCT ON (txn_id) * FROM read_parquet('{os.path.join(data_dir, 'card_txns.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_amount_quantiles_are_within_one_percent_of_rank(spark, which, request):
    data_dir = request.getfixturevalue(which)
    amounts = {}
    for cat, amt in _exact(data_dir, "SELECT category, amt FROM t WHERE amt IS NOT NULL AND category IS NOT NULL"):
        amounts.setdefault(cat, []).append(amt)
    for r in q.approx_amount_quantiles(spark, data_dir).collect():
        vals = sorted(amounts[r["category"]])
        n = len(vals)
        assert r["transactions"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert r[col] in vals
            lo = vals.index(r[col]) + 1
            hi = n - vals[::-1].index(r[col])
            target = qv * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_cards_within_two_percent(spark, sf001):
    exact = {s: (n, c) for s, n, c in _exact(
        sf001, "SELECT state, count(*), count(DISTINCT cc_num) FROM t WHERE cc_num IS NOT NULL GROUP BY state")}
    for r in q.approx_distinct_cards(spark, sf001).collect():
        n, c = exact[r["state"]]
        assert r["transactions"] == n
        assert abs(r["cards"] - c) <= 0.02 * c


def _python_status(raw, n):
    if raw is None or raw == "":
        return "empty", None
    try:
        i = int(raw)
    except ValueError:
        return "invalid", None
    return ("ok", i) if 0 <= i < n else ("out_of_range", None)


def test_training_rows_fill_the_cores_evenly(spark):
    from cardsentry.operators.classifier import evenly_spread

    cores = spark.sparkContext.defaultParallelism
    uneven = spark.range(0, 9000, 1, cores + 1).filter("id < 500 or id > 4000")
    sizes = evenly_spread(uneven).rdd.glom().map(len).collect()
    assert len(sizes) == cores and sum(sizes) == uneven.count()
    assert max(sizes) < 1.1 * min(sizes)
