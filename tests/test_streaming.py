"""Streaming jobs on small streams that stop, repeat a batch and go on."""

import datetime
import glob
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from rows import frame, txn

from cardsentry.operators import features as feat
from cardsentry.operators import profiles, rules
from cardsentry.streaming import jobs


def _arriving(count, seed=0):
    """Rows whose event times and arrivals are in different orders, on two cards and none."""
    r = random.Random(seed)
    start = datetime.datetime(2025, 1, 6)
    return [txn(
        time="bad" if r.random() < 0.1 else f"2025-01-0{r.randint(6, 7)} {r.randint(0, 5):02d}:00:0{r.randint(0, 3)}",
        card=r.choice([1, 1, 1, 2, None]), amt=r.choice([None, 10.0, 25.5, 200.0]), category=r.choice(["travel", "misc_net", None]),
        state=r.choice(["CA", "NY", None]), is_fraud=r.choice([0, 1, None]), txn_id=i,
        ingested_at=start + datetime.timedelta(minutes=r.randint(0, 30))) for i in range(count)]


def _forget_last_commit(checkpoint):
    """The state after a crash between a batch's last write and its commit."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for name in (last, f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"):
        if os.path.exists(name):
            os.remove(name)


def test_rule_scores_follow_the_stream(spark, tmp_path):
    rows = _arriving(120, seed=1)
    landing, state, checkpoint = (f"{tmp_path}/{n}" for n in ("landing", "state", "checkpoint"))
    # The last part repeats a delivery and adds one row of card 2.
    parts = [rows[:50], rows[50:], [rows[3], txn(card=2, amt=9000.0, txn_id=500)]]
    for i, part in enumerate(parts):
        frame(spark, part).coalesce(1).write.mode("append").parquet(landing)
        if i == 2:
            _forget_last_commit(checkpoint)
        stream = spark.readStream.schema(frame(spark, part).schema).parquet(landing)
        jobs.run_rule_scoring(stream, state, checkpoint).awaitTermination()
    scored = rules.apply_rules(frame(spark, [*rows, parts[2][1]]))
    current = jobs.read_scored(spark, state).select(*jobs.RULE_STREAM_COLUMNS)
    assert {tuple(r) for r in current.collect()} == {tuple(r) for r in scored.select(*jobs.RULE_STREAM_COLUMNS).collect()}
    assert current.count() == 121
    days = lambda df: {r["event_date"]: tuple(r)[1:] for r in df.select("event_date", *jobs._KPI_COLUMNS).collect() if r["event_date"]}
    assert days(jobs.read_daily_kpis(spark, state)) == days(profiles.daily_rule_kpis(scored))
    versions = spark.read.parquet(jobs.RuleStateTables(state).scored)
    last = versions.agg(F.max("batch_id")).first()[0]
    assert {r["cc_num"] for r in versions.filter(F.col("batch_id") == last).collect()} == {2}
    # A compacted table reads the same, also with versions that come after it.
    before = {tuple(r) for r in current.collect()}
    jobs.compact_scored(spark, state)
    assert {tuple(r) for r in jobs.read_scored(spark, state).select(*jobs.RULE_STREAM_COLUMNS).collect()} == before
    frame(spark, [txn(card=1, amt=0.5, txn_id=501)]).write.mode("append").parquet(landing)
    jobs.run_rule_scoring(spark.readStream.schema(stream.schema).parquet(landing), state, checkpoint).awaitTermination()
    assert jobs.read_scored(spark, state).count() == 122


def test_rule_state_has_no_more_parts_than_cores(spark, tmp_path):
    frame(spark, [txn(card=1, txn_id=1)]).write.parquet(f"{tmp_path}/landing")
    stream, before = spark.readStream.schema(frame(spark, [txn()]).schema).parquet(f"{tmp_path}/landing"), spark.conf.get(jobs.STATE_PARTS)
    spark.conf.set(jobs.STATE_PARTS, "50")
    try:
        jobs.run_rule_scoring(stream, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
        assert spark.conf.get(jobs.STATE_PARTS) == "50"
    finally:
        spark.conf.set(jobs.STATE_PARTS, before)
    parts = [p for p in os.listdir(f"{tmp_path}/checkpoint/state/0") if p.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism


def test_a_moving_mean_changes_only_amounts_between_the_limits(spark, tmp_path):
    """One card's mean falls and rises; each batch writes new versions of exactly the rows whose verdict changes."""
    r = random.Random(7)
    landing, state, checkpoint = (f"{tmp_path}/{n}" for n in ("landing", "state", "checkpoint"))
    arrived, verdicts = [], {}
    for batch in range(5):
        part = [txn(f"2025-01-{batch + 1:02d} {i % 24:02d}:{i:02d}:00", card=1, amt=round(r.lognormvariate(3 + batch % 2, 1), 2),
                    txn_id=batch * 100 + i) for i in range(40)]
        arrived += part
        frame(spark, part).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_rule_scoring(spark.readStream.schema(frame(spark, part).schema).parquet(landing), state, checkpoint).awaitTermination()
        expected = {x["txn_id"]: tuple(x) for x in rules.apply_rules(frame(spark, arrived)).select(*jobs.RULE_STREAM_COLUMNS).collect()}
        versions = spark.read.parquet(f"{jobs.RuleStateTables(state).scored}/batch_id={batch}")
        assert {x["txn_id"]: tuple(x) for x in versions.select(*jobs.RULE_STREAM_COLUMNS).collect()} == {
            i: row for i, row in expected.items() if verdicts.get(i) != row}
        verdicts = expected


class _States:
    """Stands in for Spark's states and counts the accesses."""

    def __init__(self):
        self.values, self.accesses = {}, 0

    def getMapState(self, name, *_):
        return _State(self, name)

    getValueState = getMapState


class _State:
    def __init__(self, all_states, name):
        self.all_states, self.held = all_states, all_states.values.setdefault(name, {})

    def _count(self, result):
        self.all_states.accesses += 1
        return result

    def get(self):
        return self._count(self.held.get("value"))

    def update(self, value):
        self._count(self.held.update(value=value))

    def keys(self):
        return self._count(iter(list(self.held)))

    def containsKey(self, key):
        return self._count(key in self.held)

    def getValue(self, key):
        return self._count(self.held[key])

    def updateValue(self, key, value):
        self._count(self.held.update({key: value}))


def test_each_arrival_is_scored_once(spark, tmp_path):
    from cardsentry.operators import classifier as clf

    rows = _arriving(40, seed=2)
    train = feat.prepare_for_ml(feat.engineer_features(frame(spark, rows)), feat.MODEL_FEATURES).filter("is_fraud is not null")
    features = list(feat.MODEL_FEATURES)
    model = clf.fit_classifier(train, features, clf.scaler_statistics(train, features), trees=2)
    landing, state, checkpoint = (f"{tmp_path}/{n}" for n in ("landing", "state", "checkpoint"))
    for i, part in enumerate([rows[:20], rows[20:], rows[5:9]]):
        frame(spark, part).coalesce(1).write.mode("append").parquet(landing)
        if i == 1:
            _forget_last_commit(checkpoint)
        stream = spark.readStream.schema(frame(spark, part).schema).parquet(landing)
        jobs.run_model_scoring(stream, model, features, state, checkpoint).awaitTermination()
    ids = [r["txn_id"] for r in jobs.read_model_scores(spark, state).collect()]
    assert sorted(ids) == [r["txn_id"] for r in rows if r["trans_date_trans_time"] != "bad"]


class _HeldState:
    """What Spark's group state offers, kept in memory."""

    exists = hasTimedOut = False

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, when):
        self.final = when

    def getCurrentWatermarkMs(self):
        return self.now

    def remove(self):
        self.exists = False


def test_cards_of_a_day_share_a_state_that_gives_each_hour_when_it_is_final():
    import pandas as pd

    day, state = datetime.date(2025, 1, 6), _HeldState()
    for cards in ([1] * 4 + [2] * 5, [1] * 3 + [3] * 6):
        early = pd.DataFrame({"cc_num": cards, "hour": 9, "deadline_ms": 90})
        late = pd.DataFrame({"cc_num": [2] * 3, "hour": 10, "deadline_ms": 100})
        assert not list(jobs._alert_state_fn((day, 0), [early, late], state))
    assert state.final == 90
    state.hasTimedOut = True
    given = []
    for state.now in (91, 101):
        (alerts,) = jobs._alert_state_fn((day, 0), [], state)
        given.append(sorted(alerts.itertuples(index=False, name=None)))
    nine, ten = datetime.datetime(2025, 1, 6, 9), datetime.datetime(2025, 1, 6, 10)
    assert given == [[(1, nine, 7), (3, nine, 6)], [(2, ten, 6)]]
    assert state.final == 100 and not state.exists


def test_a_row_without_a_card_moves_the_arrival_clock(spark, tmp_path):
    at = lambda day: datetime.datetime(2025, 1, day, 11)
    sent = [txn("2025-01-06 10:00:00", txn_id=i, ingested_at=at(6)) for i in range(6)]
    landing, alerts = f"{tmp_path}/landing", f"{tmp_path}/alerts"
    for part in (sent, [txn(card=None, txn_id=9, ingested_at=at(9))]):
        frame(spark, part).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(frame(spark, part).schema).parquet(landing)
        jobs.run_card_hour_alerts(stream, alerts, f"{tmp_path}/checkpoint").awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(alerts).collect()] == [(1, datetime.datetime(2025, 1, 6, 10), 6)]
