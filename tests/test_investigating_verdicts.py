"""Spending shifts, incidents, reasons, corrected probabilities and margins against plain Python."""

import random
from collections import defaultdict
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cardsentry.operators import components, investigations, model_checks, spending
from cardsentry.operators.positions import running
from cardsentry.plans import queries, reviews


def known_transactions(spark, odd):
    columns = ["txn_id", "cc_num", "merchant", "amt", "is_fraud", "trans_datetime"]
    return [r.asDict() for r in queries.transactions(spark, odd).select(*columns).collect()]


@pytest.mark.parametrize("busy_rows", [40, 100_000])
def test_spending_shifts_equal_a_loop_over_each_card(spark, odd, busy_rows):
    cards, expected = defaultdict(list), {}
    for row in known_transactions(spark, odd):
        if None not in (row["cc_num"], row["amt"], row["trans_datetime"]):
            cards[row["cc_num"]].append(row)
    for card, rows in cards.items():
        rows.sort(key=lambda r: (r["trans_datetime"], r["txn_id"]))
        amounts = [r["amt"] for r in rows]
        mean, deviation = fmean(amounts), pstdev(amounts)
        if min(amounts) == max(amounts):
            continue
        s, run, alarm = 0.0, [], None
        for row in [*rows, None]:
            s = max(0.0, s + min((row["amt"] - mean) / deviation, 3) - 0.5) if row else 0.0
            if s < 1e-6:
                if alarm:
                    expected[run[0]["txn_id"]] = (
                        card, run[0]["trans_datetime"], alarm, run[-1]["trans_datetime"], len(run),
                        sum(r["is_fraud"] == 1 for r in run), pytest.approx(fmean(r["amt"] for r in run)))
                s, run, alarm = 0.0, [], None
            else:
                run.append(row)
                alarm = alarm or (row["trans_datetime"] if s > 5 else None)
    found = spending.spending_shifts(queries.transactions(spark, odd), busy_rows).collect()
    assert expected and {r["first_txn_id"]: (r["cc_num"], *tuple(r)[2:]) for r in found} == expected


def test_incidents_equal_all_links_followed(spark, odd):
    frauds = [r for r in known_transactions(spark, odd) if r["is_fraud"] == 1]
    incident = {r["txn_id"]: r["txn_id"] for r in frauds}
    linked = lambda a, b: a["trans_datetime"] and b["trans_datetime"] and abs(
        (a["trans_datetime"] - b["trans_datetime"]).total_seconds()) <= 86_400 and any(
        a[k] is not None and a[k] == b[k] for k in ("cc_num", "merchant"))
    pairs = [(a["txn_id"], b["txn_id"]) for i, a in enumerate(frauds) for b in frauds[:i] if linked(a, b)]
    changed = bool(pairs)
    while changed:
        changed = False
        for a, b in pairs:
            least = min(incident[a], incident[b])
            changed |= incident[a] != incident[b]
            incident[a] = incident[b] = least
    members = investigations.incident_members(queries.transactions(spark, odd))
    assert {r["txn_id"]: r["incident_id"] for r in members.collect()} == incident
    summary = reviews.fraud_incidents(spark, odd).collect()
    assert sum(r["frauds"] for r in summary) == len(frauds) and len(summary) == len(set(incident.values()))


def test_components_with_hubs(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB_LINKS", 5)
    draw = random.Random(4)
    links = [(0, i) for i in range(1, 60)] + [(i, i + 1) for i in range(100, 160)] + [(59, 160), (None, 3), (7, 7)]
    links += [(200 + draw.randrange(40), 200 + draw.randrange(40)) for _ in range(50)]
    root = {n: n for link in links for n in link if n is not None}
    for _ in root:
        for a, b in links:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    found = components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {n: r for n, r in root.items() if n != r}


def test_running_minimum_across_tasks(spark):
    values = np.random.default_rng(0).normal(size=500)
    table = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(values)], "g int, i int, v double")
    found = running(table, "g", "i", ["v"], F.min).orderBy("i").collect()
    assert [r["v_so_far"] for r in found] == np.minimum.accumulate(values).tolist()


def small_model(spark):
    x = np.random.default_rng(1).random((1_500, 4))
    rows = [(i, *map(float, r), float(r[0] + r[1] * r[2] > 0.8)) for i, r in enumerate(x)]
    names = ["a", "b", "c", "unused"]
    frame = spark.createDataFrame(rows, f"txn_id long, {', '.join(f'{n} double' for n in names)}, y double")
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    useful = assembler.transform(frame.withColumn("unused", F.lit(0.0)))
    return frame, names, PipelineModel([assembler, GBTClassifier(labelCol="y", maxIter=6, maxDepth=4, stepSize=0.3).fit(useful)])


def test_margins_agree_with_an_ordinary_bootstrap(spark):
    draw = np.random.default_rng(5)
    y = draw.random(3_000) < 0.1
    rules, ml = ((y & (draw.random(3_000) < hit)) | (draw.random(3_000) < 0.03) for hit in (0.4, 0.7))
    rows = [(int(a), int(b), int(c)) for a, b, c in zip(y, rules, ml)] + [(None, 1, 1)]
    pred = spark.createDataFrame(rows, "is_fraud int, rule_based_prediction int, ml_prediction int")
    found = {r["metric"]: tuple(r)[1:] for r in model_checks.f1_margins(pred).collect()}
    assert found == {r["metric"]: tuple(r)[1:] for r in model_checks.f1_margins(pred.repartition(5)).collect()}
    f1 = lambda verdict, truth: 2 * (verdict & truth).sum() / (verdict.sum() + truth.sum())
    samples = []
    for _ in range(2_000):
        some = draw.integers(0, 3_000, 3_000)
        a, b = f1(rules[some], y[some]), f1(ml[some], y[some])
        samples.append((a, b, (b - a) / a * 100))
    for i, metric in enumerate(("rules_f1", "ml_f1", "gain_pct")):
        value, lower, upper = found[metric]
        column = np.array(samples)[:, i]
        assert np.quantile(column, 0.01) < lower < np.quantile(column, 0.05) < value < np.quantile(column, 0.95) < upper < np.quantile(column, 0.99)
    assert found["ml_f1"][0] == pytest.approx(f1(ml, y))
    assert [tuple(r)[1:] for r in model_checks.f1_margins(pred.limit(0)).collect()] == [(0, 0, 0)] * 3
