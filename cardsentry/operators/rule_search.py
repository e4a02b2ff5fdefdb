"""Finding the rules that catch most fraud at the least cost in false alarms.

A rule joins one to three conditions: a merchant category, a least amount, a
least ratio to the card's running mean, a least number of transactions in the
clock hour, and a span of hours.  The search is exact: it weighs every such rule.

Least amounts and ratios are percentiles, so the rows shrink to cells of equal
category, percentile steps, hourly count and hour.  For each set of conditions
the cells are summed over all other columns; running totals over the steps then
give what every rule of that set catches.  A task holds one set of conditions,
for one category where the set has one.  Its table grows with the number of
different hourly counts, not with the rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import flag
from cardsentry.operators.positions import running
from cardsentry.sources.storage import ship_package

STEPPED = ("amt", "amount_vs_avg_ratio")
CONDITIONED = ("category", *STEPPED, "txn_count_1h", "hour")
MOST_CONDITIONS = 3
HOURS = 24
#: Conditions in the order in which ties are settled: the lowest value wins, none being lowest of all.
RULE_FIELDS = ("category", "min_amt", "min_ratio", "min_count", "from_hour", "to_hour")
_RULE_SCHEMA = ("category string, min_amt double, min_ratio double, min_count bigint, from_hour int, to_hour int, "
                "f1 double")


def percentile_steps(rows: DataFrame, columns=STEPPED) -> dict:
    """Percentiles 1 to 99 of each column, each value once, in rising order.

    A percentile is the smallest value with at least that share of the known
    values at or below it.  Equal values are counted first, and the running
    count is spread over tasks.
    """
    values = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("v")).select("v.*")
    counts = values.filter("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running(counts, "column", "value", ["n"])
    totals = F.broadcast(counts.groupBy("column").agg(F.sum("n").alias("total")))
    passed = lambda count: F.expr(f"(100 * ({count})) div total")
    steps = ranked.join(totals, "column").filter(
        (passed("n_so_far") > passed("n_so_far - n")) & (passed("n_so_far - n") < 99)).select("column", "value").collect()
    return {c: sorted(r["value"] for r in steps if r["column"] == c) for c in columns}


def _step_reached(value: Column, steps: list, reached: float | None = None) -> Column:
    """The highest of ``steps`` that ``value`` reaches, by halving; NULL if none."""
    if not steps:
        return F.lit(reached).cast("double")
    middle = len(steps) // 2
    return F.when(value >= steps[middle], _step_reached(value, steps[middle + 1:], steps[middle])).otherwise(
        _step_reached(value, steps[:middle], reached))


def cells(rows: DataFrame, steps: dict, keys=()) -> DataFrame:
    """Rows and frauds of every combination of ``keys`` and conditioned values, amounts and ratios lowered to their step."""
    stepped = rows.withColumns({c: _step_reached(F.col(c), steps[c]) for c in STEPPED})
    return stepped.groupBy(*keys, *CONDITIONED).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))


def meets(rule: dict) -> Column:
    """Whether a row, or a cell, meets all conditions of ``rule``; unknown values meet none."""
    checks = [F.col(column) >= rule[least] for column, least in zip(
        (*STEPPED, "txn_count_1h"), ("min_amt", "min_ratio", "min_count")) if rule[least] is not None]
    if rule["category"] is not None:
        checks.append(F.col("category") == F.lit(rule["category"]))
    if rule["from_hour"] is not None:
        after, before = F.col("hour") >= rule["from_hour"], F.col("hour") <= rule["to_hour"]
        checks.append(after & before if rule["from_hour"] <= rule["to_hour"] else after | before)
    met = F.lit(True)
    for check in checks:
        met = met & check
    return F.coalesce(met, F.lit(False))


def _caught(grid: np.ndarray, with_hours: bool) -> np.ndarray:
    """Sums of ``grid`` (amount step, ratio step, hour) from each step upwards, for all hours and for each span."""
    for axis in (0, 1):
        grid = np.flip(np.cumsum(np.flip(grid, axis), axis), axis)
    everything = grid.sum(axis=2, keepdims=True)
    if not with_hours:
        return everything
    day = grid[:, :, :HOURS]
    until = np.concatenate([np.zeros_like(everything), np.cumsum(np.concatenate([day, day], axis=2), axis=2)], axis=2)
    start, end = np.divmod(np.arange(HOURS * HOURS), HOURS)
    return np.concatenate([everything, until[:, :, start + (end - start) % HOURS + 1] - until[:, :, start]], axis=2)


def best_of_set(table: pd.DataFrame, steps: dict, all_frauds: int, to_beat: float = 0.0) -> tuple | None:
    """The rule with the highest F1 among those on the columns that ``table`` knows, as ``RULE_FIELDS`` and F1.

    ``table`` has one category or none.  Hourly counts are tried upwards, each
    time without the cells that no longer meet the condition, until even a
    rule without false alarms would fall short of ``to_beat`` or the best so far.
    """
    short = lambda left: not left or 2 * left / (left + all_frauds) < to_beat
    if short(int(table["frauds"].sum())):
        return None
    category = table["category"].iloc[0]
    category = None if pd.isna(category) else category
    known = [steps[c] if table[c].notna().any() else [] for c in STEPPED]
    places = [np.searchsorted(s, table[c].fillna(-np.inf).to_numpy(float), side="right") if s else np.zeros(len(table), int)
              for s, c in zip(known, STEPPED)]
    with_hours = table["hour"].notna().any()
    shape = (len(known[0]) + 1, len(known[1]) + 1, HOURS + 1)
    place = np.ravel_multi_index((*places, table["hour"].fillna(HOURS).to_numpy(int)), shape)
    counts = table["txn_count_1h"].fillna(0).to_numpy(np.int64)
    weights = [table[c].to_numpy(float) for c in ("rows", "frauds")]
    grids = lambda some: [np.bincount(place[some], w[some], np.prod(shape)).reshape(shape) for w in weights]

    rows, frauds = grids(slice(None))
    best = None
    levels = [(None, None)]
    if table["txn_count_1h"].notna().any():
        present = np.unique(np.append(counts, 0)).tolist()
        levels += [(level + 1, level) for level in present[:-1]]
    for least, gone in levels:
        if gone is not None:
            fewer = grids(counts == gone)
            rows, frauds = rows - fewer[0], frauds - fewer[1]
        if short(frauds.sum()):
            break
        f1 = 2 * _caught(frauds, with_hours) / (_caught(rows, with_hours) + all_frauds)
        if category is None and least is None:
            f1[0, 0, 0] = 0
        amount, ratio, span = map(int, np.unravel_index(np.argmax(f1), f1.shape))
        found = (-float(f1[amount, ratio, span]), amount, ratio, least or 0, span)
        best = min(best, found) if best else found
        to_beat = max(to_beat, -best[0])
    score, amount, ratio, least, span = best
    if score == 0:
        return None
    start, end = divmod(span - 1, HOURS) if span else (None, None)
    value = lambda s, i: s[i - 1] if i else None
    return category, value(known[0], amount), value(known[1], ratio), least or None, start, end, -score


def best_rule(table: DataFrame, steps: dict) -> dict | None:
    """The rule with the highest F1 on the rows behind ``table`` (``cells``), None if no rule catches a fraud."""
    all_frauds = table.agg(F.sum("frauds")).first()[0]
    if not all_frauds:
        return None
    ship_package(table.sparkSession)

    def top_rule(fixed: list, to_beat: float):
        # Rules with fewer conditions belong to these sets too, with a condition left out.
        sets = [[*fixed, *some] for some in combinations(CONDITIONED[1:], MOST_CONDITIONS - len(fixed))]
        summed = table.groupingSets(sets, *CONDITIONED).agg(
            F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds"), F.grouping_id().alias("conditions"))
        for column in fixed:
            summed = summed.filter(F.col(column).isNotNull())

        def search(part: pd.DataFrame) -> pd.DataFrame:
            found = best_of_set(part, steps, all_frauds, to_beat)
            frame = pd.DataFrame([found] if found else [], columns=[*RULE_FIELDS, "f1"])
            return frame.astype({c: "Int64" for c in RULE_FIELDS[3:]})

        found = summed.groupBy("conditions", "category").applyInPandas(search, _RULE_SCHEMA)
        return found.orderBy(F.desc("f1"), *[F.asc_nulls_first(c) for c in RULE_FIELDS]).first()

    # What rules for any category reach rules out most single categories at once.
    general = top_rule([], 0.0)
    special = top_rule(["category"], general["f1"] if general else 0.0)
    if special and (not general or special["f1"] > general["f1"]):
        general = special
    return {c: general[c] for c in RULE_FIELDS} if general else None


def learn_rules(table: DataFrame, steps: dict, most: int = 5) -> list:
    """Up to ``most`` rules, each the best on the rows that no earlier one flags."""
    learned = []
    while len(learned) < most and (rule := best_rule(table, steps)):
        learned.append(rule)
        table = table.filter(~meets(rule))
    return learned


def first_rule(learned: list) -> Column:
    """Number of the first rule that flags the row, from 1; NULL if none does."""
    return F.coalesce(F.lit(None).cast("int"), *[F.when(meets(rule), number) for number, rule in enumerate(learned, 1)])


def flagged_by_any(learned: list) -> Column:
    """1 if any of the rules flags the row, else 0."""
    return flag(first_rule(learned).isNotNull())
