"""Queries that review the verdicts, and scoring of uploads file by file."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from rows import frame, txn

from cardsentry.operators import investigations, model_checks, rules
from cardsentry.plans import queries, reviews
from cardsentry.plans.model_job import split_rows


def test_ranking_and_drift_examples(spark):
    pred = spark.createDataFrame([(0.9, 1, 1), (0.8, 0, 1), (0.4, 1, 1), (0.1, 0, 1), (0.5, None, 2)],
                                 "ml_probability double, is_fraud int, rules_triggered int")
    found = {r["approach"]: r for r in model_checks.ranking_quality(pred).collect()}
    assert found["ml"]["auc"] == 0.75 and found["ml"]["average_precision"] == pytest.approx(5 / 6)
    assert found["rules"]["auc"] == 0.5 and found["rules"]["average_precision"] == 0.5
    none = {r["approach"]: (r["auc"], r["average_precision"]) for r in model_checks.ranking_quality(pred.filter("is_fraud = 0")).collect()}
    assert none == {"rules": (None, None), "ml": (None, None)}
    rows = [("train", v, 0.0) for v in (1.0, 2.0, 3.0, 4.0)] + [("test", v, -0.0) for v in (3.0, 4.0, 5.0, 6.0)]
    rows = spark.createDataFrame(rows, "split string, a double, b double")
    assert {r["feature"]: r["drift"] for r in model_checks.feature_drift(rows, ["a", "b"]).collect()} == {"a": 0.5, "b": 0.0}
    assert {r["drift"] for r in model_checks.feature_drift(rows.filter("split = 'train'"), ["a", "b"]).collect()} == {None}


def test_drift_is_exact_without_keeping_every_value(spark):
    import numpy as np

    random = np.random.default_rng(7)
    rows = [(("train", "test")[i % 3 == 0], float(v), float(n)) for i, (v, n) in enumerate(
        zip(random.normal(size=6000), random.integers(-3, 3, 6000)))]
    rows += [("test", 0.25, 1.0)] * 40
    kept = lambda: {os.path.join(d, f) for d, _, files in os.walk(checkpoints) for f in files}
    checkpoints = spark.conf.get("spark.checkpoint.dir")
    before = kept()
    found = model_checks.feature_drift(spark.createDataFrame(rows, "split string, a double, b double"), ["a", "b"]).collect()
    assert not kept() - before
    for place, row in enumerate(found, 1):
        train, test = (np.sort([r[place] for r in rows if r[0] == split]) for split in ("train", "test"))
        values = np.unique([r[place] for r in rows])
        shares = [np.searchsorted(side, values, "right") / len(side) for side in (train, test)]
        assert row["drift"] == np.abs(shares[0] - shares[1]).max()


def test_drift_and_outcomes_match_pandas(spark, sf001):
    import numpy as np

    pdf = split_rows(spark, sf001).select("split", F.coalesce("amt", F.lit(0.0)).alias("amt")).toPandas()
    train, test = (np.sort(pdf.loc[pdf["split"] == s, "amt"]) for s in ("train", "test"))
    values = np.unique(pdf["amt"])
    gap = np.abs(np.searchsorted(train, values, "right") / len(train) - np.searchsorted(test, values, "right") / len(test)).max()
    row = reviews.feature_drift(spark, sf001).filter("feature = 'amt'").first()
    assert row["drift"] == pytest.approx(gap) and row["train_mean"] == pytest.approx(train.mean())

    profile = reviews.outcome_profile(spark, sf001).toPandas().set_index(["approach", "outcome", "measure"])
    assert len(profile) == 160
    pred = queries.stand_in_predictions(spark, sf001).toPandas().dropna(subset=["is_fraud"])
    missed = pred[(pred["is_fraud"] == 1) & (pred["rule_based_prediction"] == 0)]
    found = profile.loc[("rules", "fn", "amt")]
    assert found["transactions"] == len(missed) and found["mean"] == pytest.approx(missed["amt"].fillna(0).mean())


def test_case_file_holds_the_day_before(spark):
    times = {1: "2025-01-06 10:00:00", 2: "2025-01-05 10:00:00", 3: "2025-01-05 10:00:01", 4: "2025-01-06 10:00:00", 5: "2025-01-06 10:00:01"}
    rows = frame(spark, [txn(t, txn_id=i) for i, t in times.items()] + [txn(times[3], txn_id=6, card=2), txn("bad", txn_id=7)])
    scored = rules.apply_rules(rows).withColumns({"ml_probability": F.lit(0.9), "ml_prediction": F.lit(1)})
    subjects = spark.createDataFrame([(10, 1), (11, 7), (12, 1)], "request_id long, txn_id long")
    found = {(r["request_id"], r["txn_id"], r["is_subject"]) for r in investigations.case_files(subjects, scored).collect()}
    assert found == {(r, i, i == 1) for r in (10, 12) for i in (1, 3, 4)} | {(11, 7, True)}


def test_features_are_kept_without_the_other_delivered_columns(spark, tmp_path):
    from cardsentry.plans import model_job

    sent = [txn(f"2025-01-{1 + i:02d} 10:00:00", txn_id=i, merchant=f"Shop {i}") for i in range(10)]
    frame(spark, sent + sent[:3]).write.parquet(f"{tmp_path}/card_txns.parquet")
    rows = model_job.split_rows(spark, str(tmp_path))
    assert {(r["txn_id"], r["merchant"], r["split"]) for r in rows.collect()} == {
        (i, f"Shop {i}", "train" if i < 7 else "test") for i in range(10)}
    assert rows.count() == 10
    # Only queries that use the other columns read the transactions again.
    again = lambda df: any("card_txns" in name for name in df.inputFiles())
    assert again(rows.select("merchant")) and not again(rows.select("txn_id", "split", "age", *rules.RULE_NAMES))


def test_backtest_folds_grow(spark, sf001):
    folds = reviews.walk_forward_backtest(spark, sf001, trees=1).orderBy("fold").toPandas()
    blocks = [folds["train_rows"][0], *folds["test_rows"]]
    assert folds["train_rows"].tolist() == [sum(blocks[:i]) for i in range(1, 5)]
    labelled = queries.transactions(spark, sf001).filter("is_fraud is not null").count()
    assert sum(blocks) == labelled and folds["ml_f1"].notna().all()
    assert folds.filter(regex="_(precision|recall|f1)$").stack().between(0, 1).all()
