"""The five business rules and their vote.

``apply_rules`` adds, in this order: ``trans_datetime``, ``hour``,
``txn_count_1h``, the five ``rule_*`` flags, ``rules_triggered`` and
``rule_based_prediction``.  Every row is kept.  Flags are 0/1 integers and
a missing input gives 0.  Only the five named flags are summed, so other
input columns that start with ``rule_`` never join the vote, and applying
the stage to its own output recomputes the same values.

The per-card work (hourly counts and whole-card means) comes from
``operators.card_activity``, which divides busy cards so that none piles up in
one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import flag
from cardsentry.operators.card_activity import ACTIVITY_COLUMNS, with_card_activity
from cardsentry.operators.events import PART_COLUMNS, with_event_time

# Merchant categories with historically high fraud rates (exact text).
RISKY_CATEGORIES = ("shopping_net", "misc_net", "grocery_pos", "shopping_pos", "gas_transport")

# Suspiciously round amounts in dollars (a list, not a divisibility test).
SUSPICIOUS_AMOUNTS = (50, 100, 200, 250, 500, 750, 1000, 1500, 2000, 2500, 5000)

RULE_NAMES = (
    "rule_high_frequency",
    "rule_night_transaction",
    "rule_high_amount",
    "rule_round_amount",
    "rule_risky_category",
)

RULE_OUTPUT_COLUMNS = (
    "trans_datetime",
    "hour",
    "txn_count_1h",
    *RULE_NAMES,
    "rules_triggered",
    "rule_based_prediction",
)


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds of the rule engine; defaults are the production values."""

    max_per_hour: int = 5
    night_from_hour: int = 2
    night_to_hour: int = 5
    amount_over_card_mean: float = 3.0
    round_amounts: tuple = SUSPICIOUS_AMOUNTS
    risky_categories: tuple = RISKY_CATEGORIES
    min_rules_for_fraud: int = 2

    def descriptions(self) -> dict:
        """What each rule means, for reason rows and alert queues, with these thresholds."""
        listed = lambda values: ", ".join(map(str, values))
        return {
            "rule_high_frequency": f"The card was used over {self.max_per_hour} times in this clock hour",
            "rule_night_transaction": f"Made at night, from {self.night_from_hour}:00 until before {self.night_to_hour}:00",
            "rule_high_amount": f"The amount is over {self.amount_over_card_mean:g} times what the card spends on average",
            "rule_round_amount": f"The amount is exactly one of {listed(self.round_amounts)} dollars",
            "rule_risky_category": f"The merchant belongs to a category with much fraud: {listed(self.risky_categories)}",
        }


DEFAULT_RULES = RuleConfig()


def rule_flags(cfg: RuleConfig = DEFAULT_RULES) -> dict:
    """Column expressions of the five flags over the enriched rows."""
    hour = F.col("hour")
    amt = F.col("amt")
    return {
        "rule_high_frequency": flag(F.col("txn_count_1h") > cfg.max_per_hour),
        "rule_night_transaction": flag((hour >= cfg.night_from_hour) & (hour < cfg.night_to_hour)),
        "rule_high_amount": flag(amt > F.lit(cfg.amount_over_card_mean) * F.col("card_mean_amt")),
        "rule_round_amount": flag(amt.isin([float(a) for a in cfg.round_amounts])),
        "rule_risky_category": flag(F.col("category").isin(list(cfg.risky_categories))),
    }


def apply_rules(df: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Score every transaction with the rule engine (see module doc)."""
    had = set(df.columns)
    df = with_event_time(df)
    if not {"txn_count_1h", "card_mean_amt"} <= had:
        df = with_card_activity(df)
    flags = rule_flags(cfg)
    df = df.withColumns(flags)
    triggered = sum((F.col(name) for name in RULE_NAMES), F.lit(0))
    df = df.withColumn("rules_triggered", triggered.cast("int"))
    df = df.withColumn(
        "rule_based_prediction", flag(F.col("rules_triggered") >= cfg.min_rules_for_fraud)
    )
    added_helpers = [c for c in (*ACTIVITY_COLUMNS, *PART_COLUMNS) if c not in had and c != "txn_count_1h"]
    return df.drop(*added_helpers)


def rule_hit_summary(scored: DataFrame) -> DataFrame:
    """Rows each rule fired on and rows the vote flagged: (rule, hits)."""
    names = [*RULE_NAMES, "rule_based_prediction"]
    totals = scored.agg(*[F.sum(F.col(n).cast("bigint")).alias(n) for n in names])
    return totals.unpivot([], names, "rule", "hits").select(
        "rule", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits")
    )


def rule_explanations(scored: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One reason row per transaction and fired rule, with its description.

    The description table has five rows, so it is a literal map lookup
    rather than a join.
    """
    described = cfg.descriptions()
    desc = F.create_map(*[x for name in RULE_NAMES for x in (F.lit(name), F.lit(described[name]))])
    reasons = scored.select(
        "txn_id",
        F.explode(
            F.array(*[F.when(F.col(n) == 1, F.lit(n)) for n in RULE_NAMES])
        ).alias("rule"),
    ).filter(F.col("rule").isNotNull())
    return reasons.select("txn_id", "rule", F.element_at(desc, F.col("rule")).alias("description"))


def fired_rule_names(cfg: RuleConfig = DEFAULT_RULES):
    """Array column of the names of fired flags, in rule order."""
    return F.filter(
        F.array(*[F.when(F.col(n) == 1, F.lit(n)) for n in RULE_NAMES]),
        lambda x: x.isNotNull(),
    )
