"""Reports, lookups, CSV uploads, predictions storage, ingest and SMOTE."""

import csv
import datetime
import io
import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.functions.columns import risk_level
from cardsentry.operators import classifier as clf
from cardsentry.operators import reports
from cardsentry.operators.oversampling import NotEnoughMinorityRows, class_balance, smote
from cardsentry.sources import ingest
from rows import frame, txn


def _pred(spark, labels, rule_preds, ml_preds):
    data = [(i, i, y, r, m) for i, (y, r, m) in enumerate(zip(labels, rule_preds, ml_preds))]
    return spark.createDataFrame(data, "txn_id bigint, row_idx bigint, is_fraud int, rule_based_prediction int, ml_prediction int")


def test_metrics_example(spark):
    pred = _pred(spark, [1, 1, 0, 0, 1], [1, 0, 1, 0, 1], [1, 0, 1, 0, 1])
    cm = {r["approach"]: r for r in reports.confusion_matrix(pred).collect()}
    assert (cm["rules"]["tp"], cm["rules"]["fp"], cm["rules"]["fn"], cm["rules"]["tn"]) == (2, 1, 1, 1)
    m = {r["approach"]: r for r in reports.classification_metrics(reports.confusion_matrix(pred)).collect()}
    assert m["rules"]["precision"] == pytest.approx(2 / 3)
    assert m["rules"]["recall"] == pytest.approx(2 / 3)
    assert m["rules"]["f1"] == pytest.approx(2 / 3)


def test_nothing_flagged_gives_zero_scores_and_gain(spark):
    pred = _pred(spark, [1, 0, 0, None], [0, 0, 0, 0], [1, 0, 0, 1])
    metrics = reports.classification_metrics(reports.confusion_matrix(pred))
    rules_row = [r for r in metrics.collect() if r["approach"] == "rules"][0]
    assert (rules_row["precision"], rules_row["recall"], rules_row["f1"]) == (0.0, 0.0, 0.0)
    cmp = {r["metric"]: r for r in reports.approach_comparison(metrics).collect()}
    assert cmp["f1"]["gain_pct"] == 0.0 and cmp["precision"]["gain_pct"] is None
    cells = reports.confusion_matrix(pred).collect()
    assert all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == 3 for r in cells)


def test_risk_level_boundaries(spark):
    df = spark.createDataFrame([(0.2999,), (0.3,), (0.6999,), (0.7,), (float("nan"),), (None,)], "p double")
    assert [r[0] for r in df.select(risk_level("p")).collect()] == ["Low", "Medium", "Medium", "High", "Low", "Low"]


def test_sample_positions_are_distinct_and_seeded(spark):
    pred = spark.range(100).select(F.col("id").alias("row_idx"))
    a = [r[0] for r in reports.sample_positions(pred, 5, seed=7).collect()]
    b = [r[0] for r in reports.sample_positions(pred.repartition(7), 5, seed=7).collect()]
    assert len(set(a)) == 5 and sorted(a) == sorted(b)
    few = spark.range(3).select(F.col("id").alias("row_idx"))
    assert sorted(r[0] for r in reports.sample_positions(few, 5, seed=1).collect()) == [0, 1, 2]


def test_typed_lookup_positions(spark):
    pred = spark.createDataFrame(
        [(i, 1000 + i, 0, 1.0, "travel", "A", "B", "C", "CA") for i in range(10)],
        "row_idx bigint, txn_id bigint, is_fraud int, amt double, category string, first string, last string, "
        "city string, state string",
    )
    typed = ["-1", "0", "9", "10", "abc", None, "", "   ", " 7\t", "+3", "0003", "3.0", "1e3", "0x1f",
             "7,000", "٣", "５", "1_0", "1__0", "-0", "12345678901234567890"]
    req = spark.createDataFrame([(i, t) for i, t in enumerate(typed)], "request_id bigint, raw_index string")
    out = {r["request_id"]: (r["status"], r["row_idx"]) for r in reports.transaction_lookup(req, pred).collect()}
    expected = ["out_of_range", "ok", "ok", "out_of_range", "invalid", "empty", "empty", "invalid", "ok", "ok",
                "ok", "invalid", "invalid", "invalid", "invalid", "ok", "ok", "out_of_range", "invalid", "ok",
                "out_of_range"]
    assert [out[i][0] for i in range(len(typed))] == expected
    assert out[8][1] == 7 and out[15][1] == 3 and out[16][1] == 5 and out[19][1] == 0


# ------------------------------------------------------------ CSV uploads

def _lines(spark, files):
    rows = []
    for name, text_lines in files.items():
        for i, line in enumerate(text_lines, start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")
# Made-up upload lines for the test.
GOOD = '2025-01-02 10:00:00,4100000000000001,"Shop, ""Best""",misc_net,12.50,Ann,Lee,F,Town,CA,1200,1990-05-01,abc,0'


# ------------------------------------------------------------------ ingest

def test_ingest_splits_clean_and_quarantine(spark, tmp_path):
    rows = [txn("2025-01-06 10:00:00", txn_id=1), txn("2025-01-06 10:00:00", txn_id=1),
            txn("2025-02-30 10:00:00", txn_id=2), txn(card=None, txn_id=3), txn(amt=None, txn_id=4),
            txn(" 2025-01-06 10:00:00", card=None, txn_id=5), txn(dob="1990-13-01", txn_id=6)]
    clean, bad = ingest.ingest(frame(spark, rows))
    assert sorted(r["txn_id"] for r in clean.collect()) == [1, 6]
    assert {r["txn_id"]: r["reason"] for r in bad.collect()} == {2: "bad_time", 3: "no_card", 4: "no_amount", 5: "bad_time"}
    assert [r["dob"] for r in clean.filter("txn_id = 6").collect()] == [None]


def test_incremental_ingest_survives_a_stop(spark, tmp_path):
    import datetime

    rows = []
    for f in range(6):
        for k in range(5):
            i = f * 10 + k
            rows.append(txn(f"2025-01-0{1 + f % 5} 1{k}:00:00", txn_id=i, export_file=f"f{f}.csv",
                            ingested_at=datetime.datetime(2025, 1, 1 + f, 12)))
    rows.append(dict(rows[0], export_file="f5.csv", ingested_at=datetime.datetime(2025, 1, 6, 12)))
    rows.append(txn("bad", txn_id=99, export_file="f3.csv", ingested_at=datetime.datetime(2025, 1, 4, 12)))
    deliveries = frame(spark, rows)
    state = str(tmp_path / "state")
    assert ingest.ingest_increment(spark, deliveries, state, max_files=2) == 2
    # A run that stops after appending but before committing ...
    assert ingest.ingest_increment(spark, deliveries, state, max_files=2, commit=False) == 2
    # ... is repeated by the next run, which must not double anything.
    ingest.ingest_all(spark, deliveries, state, max_files=2)
    got = sorted(r["txn_id"] for r in spark.read.parquet(f"{state}/clean").collect())
    clean, bad = ingest.ingest(deliveries)
    assert got == sorted(r["txn_id"] for r in clean.collect())
    assert sorted(r["txn_id"] for r in spark.read.parquet(f"{state}/quarantine").collect()) == [99]


def test_incremental_ingest_may_begin_with_a_file_of_rejects(spark, tmp_path, capsys):
    rows = [txn("bad", txn_id=1, export_file="a.csv", ingested_at=datetime.datetime(2025, 1, 1))]
    rows += [txn(f"2025-01-0{i} 10:00:00", txn_id=i, export_file=f"f{i}.csv", ingested_at=datetime.datetime(2025, 1, i)) for i in (2, 3, 4)]
    rows += [dict(rows[1], export_file="g.csv", ingested_at=datetime.datetime(2025, 1, 9))]
    deliveries, state = frame(spark, rows), str(tmp_path / "state")
    runs = 0
    while ingest.ingest_increment(spark, deliveries, state, max_files=1):
        runs += 1
    assert runs == 5
    clean = ingest.read_clean(spark, deliveries, state)
    assert sorted(r["txn_id"] for r in clean.collect()) == [2, 3, 4]
    clean.filter(F.col("event_date").isin([datetime.date(2025, 1, 2)])).explain()
    assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out


def test_incremental_ingest_finds_files_added_with_an_earlier_arrival(spark, tmp_path):
    day = lambda d: datetime.datetime(2025, 1, d)
    rows = [txn(txn_id=1, export_file="b.csv", ingested_at=day(5)), txn("bad", txn_id=2, export_file="b.csv", ingested_at=day(6))]
    late = [txn(txn_id=3, export_file="a.csv", ingested_at=day(1)), txn(txn_id=4, export_file="a.csv", ingested_at=day(7))]
    earlier = [txn(txn_id=5, export_file="c.csv", ingested_at=day(2)), dict(rows[1], export_file="c.csv", ingested_at=day(3))]
    state, arrived = str(tmp_path / "state"), []
    for more in (rows, late, earlier):
        arrived += more
        ingest.ingest_all(spark, frame(spark, arrived), state)
    ids = lambda table: sorted(r["txn_id"] for r in spark.read.parquet(f"{state}/{table}").collect())
    assert ids("clean") == [1, 3, 4, 5] and ids("quarantine") == [2]
    recent = ingest.pending_files(frame(spark, arrived), since=day(5)).collect()
    assert {r["export_file"] for r in recent} == {"a.csv", "b.csv"}


# ------------------------------------------------------- SMOTE and scaling

FEATS = ["f1", "f2", "f3"]


def _train(spark, majority, minority, seed=3):
    rng = np.random.default_rng(seed)
    data = [(i, 0, *map(float, rng.normal(0, 1, 3))) for i in range(majority)]
    data += [(majority + i, 1, *map(float, rng.normal(3, 1, 3) * [1, 10, 0.1])) for i in range(minority)]
    return spark.createDataFrame(data, "txn_id bigint, is_fraud int, f1 double, f2 double, f3 double")


def test_smote_counts_and_geometry(spark):
    train = _train(spark, 100, 10)
    out = smote(train, FEATS)
    synth = [r for r in out.collect() if r["is_synthetic"]]
    assert len(synth) == 20 and all(r["is_fraud"] == 1 and r["txn_id"] is None for r in synth)
    orig = {r["txn_id"]: r for r in out.collect() if not r["is_synthetic"]}
    assert orig == {r["txn_id"]: r for r in train.select("txn_id", F.lit(False).alias("is_synthetic"), "is_fraud", *FEATS).collect()}
    minority = np.array([[r[f] for f in FEATS] for r in train.filter("is_fraud = 1").orderBy("txn_id").collect()])
    for s in synth:
        p = np.array([s[f] for f in FEATS])
        ok = False
        for i, x in enumerate(minority):
            d = np.linalg.norm(minority - x, axis=1)
            d[i] = np.inf
            for j in np.argsort(d, kind="stable")[:5]:
                seg = minority[j] - x
                u = np.dot(p - x, seg) / np.dot(seg, seg)
                if -1e-9 <= u < 1 + 1e-9 and np.allclose(x + u * seg, p, atol=1e-9):
                    ok = True
        assert ok


def test_smote_moves_its_draws_once(spark, capsys):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        smote(_train(spark, 100, 10), FEATS).explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    steps = [(len(line) - len(line.lstrip(" :+-")), line) for line in capsys.readouterr().out.splitlines()]
    place = next(i for i, (_, line) in enumerate(steps) if "Range (" in line)
    depth, moved = steps[place][0], 0
    for indent, line in reversed(steps[:place]):
        if indent < depth:
            depth, moved = indent, moved + ("Exchange" in line)
    assert moved == 1


def test_smote_needs_six_minority_rows(spark):
    with pytest.raises(NotEnoughMinorityRows):
        smote(_train(spark, 100, 5), FEATS)


def test_class_balance_example(spark):
    row = class_balance(_train(spark, 100, 10)).first()
    assert (row["rows_before"], row["frauds_before"], row["synthetic_rows"], row["rows_after"]) == (110, 10, 20, 130)
    assert row["share_after"] == pytest.approx(0.230769, abs=1e-6)


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = clf.scaler_statistics(df, ["a", "b"])
    assert stats[1] == ("b", 5.0, 1.0)
    scaled = [r["a"] for r in clf.scale_rows(df, stats).collect()]
    assert scaled == pytest.approx([-1.2247449, 0.0, 1.2247449])
    through_stage = clf.scaling_stage(stats).transform(df).collect()
    assert [r["a__z"] for r in through_stage] == pytest.approx(scaled) and all(r["b__z"] == 0 for r in through_stage)
