"""The rule search against every rule tried one by one."""

import random
from itertools import combinations, product

import pytest

from cardsentry.operators import rule_search
from cardsentry.plans import reviews
from cardsentry.sources.storage import newest_output

SCHEMA = "category string, amt double, amount_vs_avg_ratio double, txn_count_1h long, hour int, is_fraud int"


def made_up_rows(seed, size=70):
    """Rows drawn at random for the test, with gaps and ties."""
    draw = random.Random(seed)
    pick = lambda values: None if draw.random() < 0.1 else draw.choice(values)
    rows = []
    for _ in range(size):
        row = (pick(["a", "b", "B "]), pick([1.0, 2.0, 5.0, 9.0]), pick([0.5, 1.5, 2.5]), pick([1, 2, 4, 9]), pick([0, 3, 4, 22, 23]))
        risk = 0.1 + 0.4 * (row[0] == "b") + 0.4 * ((row[4] or 9) in (23, 3))
        rows.append((*row, int(draw.random() < risk)))
    return rows


def percentiles(values):
    known = sorted(v for v in values if v is not None)
    return sorted({next(v for v in known if 100 * sum(x <= v for x in known) >= p * len(known)) for p in range(1, 100)})


def rules_one_by_one(rows, most):
    """(category, min_amt, min_ratio, min_count, from_hour, to_hour) of the best rules, by trying all."""
    met = lambda test: sum(1 << i for i, r in enumerate(rows) if test(r))
    least = lambda place, values: {(v,): met(lambda r: r[place] is not None and r[place] >= v) for v in values}
    within = lambda h, a, b: h is not None and (a <= h <= b if a <= b else h >= a or h <= b)
    options = [
        {(c,): met(lambda r: r[0] == c) for c in {r[0] for r in rows} - {None}},
        least(1, percentiles(r[1] for r in rows)), least(2, percentiles(r[2] for r in rows)), least(3, range(1, 11)),
        {(a, b): met(lambda r: within(r[4], a, b)) for a in range(24) for b in range(24)}]
    frauds, left, found = met(lambda r: r[5] == 1), (1 << len(rows)) - 1, []
    empty = [(None,)] * 4 + [(None, None)]
    while len(found) < most:
        best = None
        for size in (1, 2, 3):
            for places in combinations(range(5), size):
                for chosen in product(*[options[p].items() for p in places]):
                    mask, values = left, list(empty)
                    for place, (value, rows_met) in zip(places, chosen):
                        mask &= rows_met
                        values[place] = value
                    hits = (mask & frauds).bit_count()
                    if hits:
                        f1 = 2 * hits / (mask.bit_count() + (left & frauds).bit_count())
                        if best is None or f1 >= best[0]:
                            flat = sum(values, ())
                            key = (-f1, [(v is not None, v or 0) if not isinstance(v, str) else (True, v) for v in flat])
                            if best is None or key < best[1]:
                                best = (f1, key, flat, mask)
        if best is None:
            break
        found.append(best[2])
        left &= ~best[3]
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_learned_rules_are_the_best_of_all(spark, seed):
    rows = made_up_rows(seed)
    frame = spark.createDataFrame(rows, SCHEMA)
    steps = rule_search.percentile_steps(frame)
    assert steps == {"amt": percentiles(r[1] for r in rows), "amount_vs_avg_ratio": percentiles(r[2] for r in rows)}
    learned = rule_search.learn_rules(rule_search.cells(frame, steps), steps, most=3)
    assert [tuple(r.values()) for r in learned] == rules_one_by_one(rows, most=3)


def test_rules_stop_without_frauds(spark):
    rows = [("a", 1.0, 1.0, 1, 5, 0), (None, None, None, None, None, 1)]
    for some in (rows, rows[:1], []):
        frame = spark.createDataFrame(some, SCHEMA)
        steps = rule_search.percentile_steps(frame)
        assert rule_search.learn_rules(rule_search.cells(frame, steps), steps) == []


def test_learned_rules_count_what_they_catch_first(spark, odd):
    found = [r.asDict() for r in reviews.learned_rules(spark, odd).orderBy("rule").collect()]
    rows = reviews.split_rows(spark, odd).filter("is_fraud is not null").collect()
    for row in rows:
        for rule in found:
            least = (("amt", "min_amt"), ("amount_vs_avg_ratio", "min_ratio"), ("txn_count_1h", "min_count"))
            start, end, hour = rule["from_hour"], rule["to_hour"], row["hour"]
            spanned = start is None or hour is not None and (hour - start) % 24 <= (end - start) % 24
            if spanned and rule["category"] in (None, row["category"]) and all(
                    rule[m] is None or row[c] is not None and row[c] >= rule[m] for c, m in least):
                flagged, frauds = ("flagged", "frauds") if row["split"] == "train" else ("test_flagged", "test_frauds")
                rule[flagged] -= 1
                rule[frauds] -= row["is_fraud"]
                break
    assert found and all(r[c] == 0 for r in found for c in ("flagged", "frauds", "test_flagged", "test_frauds"))
    metrics = spark.read.parquet(newest_output(spark, "learned_rules", odd, "test_metrics")).collect()
    assert {r["approach"] for r in metrics} == {"learned_rules", "rules"}
