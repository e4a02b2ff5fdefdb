"""Boundary cases of the rules, features and split on hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import features as feat
from cardsentry.operators import rules
from cardsentry.operators.split import temporal_split
from cardsentry.plans import queries
from cardsentry.sources.transactions import distinct_transactions
from rows import frame, txn


def by_id(df, *cols):
    return {r["txn_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def scored(spark, rows):
    return rules.apply_rules(distinct_transactions(frame(spark, rows)))


def featured(spark, rows):
    return feat.engineer_features(distinct_transactions(frame(spark, rows)))


def test_frequency_is_a_clock_hour(spark):
    a = [txn(f"2025-01-06 10:{m:02d}:00", card=1, txn_id=100 + m) for m in range(0, 60, 10)]
    b = [txn(f"2025-01-06 10:{m:02d}:00", card=2, txn_id=200 + m) for m in range(0, 50, 10)]
    c = [txn(f"2025-01-06 10:59:5{s}", card=3, txn_id=300 + s) for s in range(3)]
    c += [txn(f"2025-01-06 11:00:0{s}", card=3, txn_id=310 + s) for s in range(3)]
    out = by_id(scored(spark, a + b + c), "txn_count_1h", "rule_high_frequency")
    assert all(out[r["txn_id"]] == (6, 1) for r in a)
    assert all(out[r["txn_id"]] == (5, 0) for r in b)
    assert all(out[r["txn_id"]] == (3, 0) for r in c)


def test_night_rule_and_night_features(spark):
    times = ["01:59:59", "02:00:00", "04:59:59", "05:00:00", "06:00:00", "12:00:00"]
    rows = [txn(f"2025-01-06 {t}", card=i, txn_id=i) for i, t in enumerate(times)]
    r = by_id(scored(spark, rows), "rule_night_transaction")
    f = by_id(featured(spark, rows), "is_night", "is_morning")
    assert [r[i][0] for i in range(6)] == [0, 1, 1, 0, 0, 0]
    assert [f[i][0] for i in range(6)] == [1, 1, 1, 1, 0, 0]
    assert [f[i][1] for i in range(6)] == [0, 0, 0, 0, 1, 0]


def test_high_amount_uses_whole_card_mean(spark):
    a = [txn(card=1, amt=x, txn_id=10 + i, time=f"2025-01-0{i + 1} 10:00:00") for i, x in enumerate([10.0, 10.0, 10.0, 90.0])]
    b = [txn(card=2, amt=x, txn_id=20 + i, time=f"2025-01-0{i + 1} 10:00:00") for i, x in enumerate([10.0, 10.0, 10.0, 91.0])]
    out = by_id(scored(spark, a + b), "rule_high_amount")
    assert [out[10 + i][0] for i in range(4)] == [0, 0, 0, 0]
    assert [out[20 + i][0] for i in range(4)] == [0, 0, 0, 1]


def test_round_amount_list_and_category_text(spark):
    amounts = [100.0, 100.01, 150.0, 300.0, 5000.0, -100.0, None]
    rows = [txn(card=i, amt=a, txn_id=i) for i, a in enumerate(amounts)]
    out = by_id(scored(spark, rows), "rule_round_amount")
    assert [out[i][0] for i in range(len(amounts))] == [1, 0, 0, 0, 1, 0, 0]
    cats = ["misc_net", "MISC_NET", "misc_net ", "gas-transport", "travel", None]
    rows = [txn(card=i, category=c, txn_id=i) for i, c in enumerate(cats)]
    out = by_id(scored(spark, rows), "rule_risky_category")
    assert [out[i][0] for i in range(len(cats))] == [1, 0, 0, 0, 0, 0]


def test_vote_counts_only_the_five_rules(spark):
    rows = [
        txn("2025-01-06 12:00:00", card=1, amt=10.0, category="travel", txn_id=1),
        txn("2025-01-06 12:00:00", card=2, amt=10.0, category="misc_net", txn_id=2),
        txn("2025-01-06 03:00:00", card=3, amt=100.0, category="misc_net", txn_id=3),
    ]
    df = frame(spark, rows).withColumn("rule_extra", F.lit(1))
    out = by_id(rules.apply_rules(distinct_transactions(df)), "rules_triggered", "rule_based_prediction")
    assert out[1] == (0, 0)
    assert out[2] == (1, 0)
    assert out[3] == (3, 1)


def test_applying_rules_twice_gives_same_values(spark):
    rows = [txn(f"2025-01-06 10:0{i}:00", card=1, amt=10.0 * (i + 1), txn_id=i) for i in range(7)]
    once = scored(spark, rows)
    twice = rules.apply_rules(once)
    cols = ["txn_count_1h", *rules.RULE_NAMES, "rules_triggered", "rule_based_prediction"]
    assert by_id(once, *cols) == by_id(twice, *cols)


def test_weekday_and_weekend(spark):
    days = ["2025-01-06", "2025-01-10", "2025-01-11", "2025-01-12"]
    rows = [txn(f"{d} 10:00:00", card=i, txn_id=i) for i, d in enumerate(days)]
    out = by_id(featured(spark, rows), "day_of_week", "is_weekend")
    assert [out[i] for i in range(4)] == [(0, 0), (4, 0), (5, 1), (6, 1)]


def test_expanding_statistics(spark):
    rows = [txn(f"2025-01-0{i + 1} 10:00:00", card=7, amt=a, txn_id=i) for i, a in enumerate([10.0, 20.0, 30.0])]
    out = by_id(featured(spark, rows), "txn_count_total", "avg_amount_expanding", "std_amount_expanding",
                "amount_vs_avg_ratio")
    assert [out[i][0] for i in range(3)] == [1, 2, 3]
    assert [out[i][1] for i in range(3)] == pytest.approx([10, 15, 20])
    assert [out[i][2] for i in range(3)] == pytest.approx([0, 7.0710678, 10])
    assert [out[i][3] for i in range(3)] == pytest.approx([0.9090909, 1.25, 1.4285714])


def test_expanding_statistics_skip_missing_amounts(spark):
    rows = [txn(f"2025-01-0{i + 1} 10:00:00", card=7, amt=a, txn_id=i) for i, a in enumerate([10.0, None, 30.0])]
    out = by_id(featured(spark, rows), "txn_count_total", "avg_amount_expanding", "std_amount_expanding",
                "amount_vs_avg_ratio")
    assert [out[i][0] for i in range(3)] == [1, 2, 3]
    assert [out[i][1] for i in range(3)] == pytest.approx([10, 10, 20])
    assert [out[i][2] for i in range(3)] == pytest.approx([0, 0, 14.1421356])
    assert out[1][3] is None


def test_equal_times_stay_separate_and_untimed_rows_come_last(spark):
    rows = [
        txn("2025-01-06 10:00:00", card=5, amt=10.0, txn_id=2),
        txn("2025-01-06 10:00:00", card=5, amt=30.0, txn_id=1),
        txn("garbage", card=5, amt=50.0, txn_id=0),
        txn("2025-01-07 10:00:00", card=5, amt=20.0, txn_id=3),
    ]
    out = by_id(featured(spark, rows), "txn_count_total", "avg_amount_expanding")
    assert out[1] == (1, 30.0)
    assert out[2] == (2, 20.0)
    assert out[3] == (3, 20.0)
    assert out[0] == (4, 27.5)


def test_missing_card(spark):
    rows = [txn(f"2025-01-06 10:0{i}:00", card=None, txn_id=i) for i in range(6)]
    s = by_id(scored(spark, rows), "txn_count_1h", "rule_high_frequency", "rule_high_amount")
    f = by_id(featured(spark, rows), "txn_count_total", "avg_amount_expanding", "std_amount_expanding")
    assert all(v == (None, 0, 0) for v in s.values())
    assert all(v == (None, None, 0.0) for v in f.values())


def test_frequency_encoding(spark):
    rows = [txn(state=s, card=i, txn_id=i) for i, s in enumerate(["CA", "CA", "NY", None])]
    out = by_id(featured(spark, rows), "state_frequency")
    assert [out[i][0] for i in range(4)] == [0.5, 0.5, 0.25, None]


def test_age_and_city_population(spark):
    rows = [
        txn("2019-12-31 23:59:59", dob="2000-01-01", city_pop=0, card=1, txn_id=1),
        txn("2020-01-01 23:59:59", dob="2000-01-01", city_pop=-3, card=2, txn_id=2),
        txn("2020-01-01 23:59:59", dob="2000-02-30", city_pop=None, card=3, txn_id=3),
    ]
    out = by_id(featured(spark, rows), "age", "city_pop_log")
    assert out[1][0] == pytest.approx(19.9972621)
    assert out[2][0] == pytest.approx(20.0)
    assert out[3][0] is None
    assert out[1][1] == 0.0 and out[2][1] is None and out[3][1] is None


def test_time_text_is_strict(spark):
    texts = ["2025-02-30 10:00:00", " 2025-01-01 10:00:00", "2025-01-01T10:00:00", "01-02-2025 10:00:00",
             "2025-01-01 10:00", "2025-01-01 24:00:00", "", None, "2025-03-09 02:30:00"]
    rows = [txn(t, card=i, txn_id=i) for i, t in enumerate(texts)]
    out = by_id(scored(spark, rows), "trans_datetime", "hour")
    assert all(out[i] == (None, None) for i in range(8))
    assert out[8][1] == 2


def test_session_time_zone_does_not_move_hours(spark):
    rows = [txn("2025-03-09 02:30:00", card=1, txn_id=1), txn("2025-03-09 03:30:00", card=1, txn_id=2)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        out = by_id(scored(spark, rows), "hour", "txn_count_1h")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out[1] == (2, 1) and out[2] == (3, 1)


@pytest.mark.parametrize("n,train", [(1, 0), (10, 7), (90, 62)])
def test_split_cut_in_double_precision(spark, n, train):
    rows = [txn(f"2025-01-01 00:{i // 60:02d}:{i % 60:02d}", card=i, txn_id=i) for i in range(n)]
    out = temporal_split(frame(spark, rows)).collect()
    trains = [r for r in out if r["split"] == "train"]
    tests = sorted(r["row_idx"] for r in out if r["split"] == "test")
    assert len(trains) == train
    assert tests == list(range(n - train))


def test_split_orders_untimed_last_and_ties_by_id(spark):
    rows = [txn("bad", card=1, txn_id=1), txn("2025-01-01 00:00:00", card=1, txn_id=3),
            txn("2025-01-01 00:00:00", card=1, txn_id=2)] + [
        txn(f"2025-01-02 00:00:0{i}", card=1, txn_id=10 + i) for i in range(7)]
    out = {r["txn_id"]: (r["split"], r["row_idx"]) for r in temporal_split(frame(spark, rows)).collect()}
    assert out[2] == ("train", None) and out[3] == ("train", None)
    assert out[1] == ("test", 2)


def test_redeliveries_count_once(spark):
    rows = [txn(f"2025-01-06 10:0{i}:00", card=1, txn_id=i) for i in range(5)]
    rows += [dict(rows[0]), dict(rows[1])]
    out = scored(spark, rows).collect()
    assert len(out) == 5
    assert all(r["txn_count_1h"] == 5 for r in out)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from cardsentry.sources.transactions import read_table

    raw = read_table(spark, sf0001, "card_txns")
    cols = ["txn_count_1h", *rules.RULE_NAMES, "rules_triggered"]
    a = by_id(rules.apply_rules(distinct_transactions(raw)), *cols)
    b = by_id(rules.apply_rules(distinct_transactions(raw.repartition(13).sortWithinPartitions("amt"))), *cols)
    assert a == b


def test_running_stats_match_brute_force_on_odd_rows(spark, odd):
    """The two-level prefix equals a plain per-card running computation."""
    import pandas as pd

    from cardsentry.sources.transactions import read_table

    raw = read_table(spark, odd, "card_txns")
    got = by_id(feat.engineer_features(distinct_transactions(raw)),
                "txn_count_total", "avg_amount_expanding", "std_amount_expanding")
    pdf = distinct_transactions(raw).select("txn_id", "cc_num", "trans_datetime", "amt").toPandas()
    pdf = pdf[pdf["cc_num"].notna()]
    pdf["_t"] = pdf["trans_datetime"].isna()
    pdf = pdf.sort_values(["cc_num", "_t", "trans_datetime", "txn_id"])
    g = pdf.groupby("cc_num")["amt"]
    pdf["n"] = pdf.groupby("cc_num").cumcount() + 1
    pdf["avg"] = g.transform(lambda s: s.expanding(min_periods=1).mean())
    pdf["std"] = g.transform(lambda s: s.expanding(min_periods=1).std()).fillna(0.0)
    bad = 0
    for r in pdf.itertuples():
        n, avg, std = got[r.txn_id]
        ok = n == r.n and (avg is None and pd.isna(r.avg) or (avg is not None and math.isclose(avg, r.avg, rel_tol=1e-9, abs_tol=1e-9)))
        ok = ok and math.isclose(std, r.std, rel_tol=1e-7, abs_tol=1e-6)
        bad += not ok
    assert bad == 0


def test_frequencies_can_be_fitted_on_another_frame(spark):
    train_rows = [txn(state=s, card=i, txn_id=i) for i, s in enumerate(["CA", "CA", "NY", "TX"])]
    test_rows = [txn(state=s, card=10 + i, txn_id=10 + i) for i, s in enumerate(["CA", "WA", None])]
    fit_on = distinct_transactions(frame(spark, train_rows))
    out = by_id(feat.engineer_features(distinct_transactions(frame(spark, test_rows)), fit_on=fit_on),
                "state_frequency")
    assert out == {10: (0.5,), 11: (None,), 12: (None,)}


def test_time_features_ignore_the_session_time_zone(spark):
    rows = [txn("2025-03-09 02:30:00", dob="2000-03-09", card=1, txn_id=1),
            txn("2025-11-02 01:30:00", dob="2000-11-02", card=2, txn_id=2)]
    cols = ("hour", "day_of_week", "is_night", "age", "txn_count_total")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = by_id(featured(spark, rows), *cols)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = by_id(featured(spark, rows), *cols)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == ny
    assert utc[1][0] == 2 and utc[2][0] == 1
