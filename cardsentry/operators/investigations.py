"""Following a fraud up: where card data may have leaked, and what a card did before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.components import smallest_reachable


def compromised_merchants(txns: DataFrame) -> DataFrame:
    """Per merchant: its customers' cards, and how many of them saw fraud later.

    A card counts once per merchant, from its first legitimate purchase there;
    it is hit if any fraud on it, at any merchant, comes strictly later.
    """
    known = txns.filter(F.col("cc_num").isNotNull() & F.col("merchant").isNotNull() & F.col("trans_datetime").isNotNull())
    first = known.filter("is_fraud = 0").groupBy("merchant", "cc_num").agg(F.min("trans_datetime").alias("first"))
    last_fraud = known.filter("is_fraud = 1").groupBy("cc_num").agg(F.max("trans_datetime").alias("last_fraud"))
    hit = F.count(F.when(F.col("last_fraud") > F.col("first"), 1))
    return first.join(last_fraud, "cc_num", "left").groupBy("merchant").agg(
        F.count(F.lit(1)).alias("customers"), hit.alias("hit_later"), (hit / F.count(F.lit(1))).alias("hit_share"))


def case_files(subjects: DataFrame, rows: DataFrame, hours: int = 24) -> DataFrame:
    """Each subject with the other transactions of its card in the ``hours`` before it.

    ``subjects`` holds ``request_id`` and the looked-up ``txn_id``; ``rows`` all
    transactions with rule verdicts and, where scored, the model's.  The rows
    are reached by (card, day), so a busy card's other days are not read into
    the join.  A subject without card or time stands alone.
    """
    def verdict(column):
        return F.when(F.col(column) == 1, "FRAUD").when(F.col(column).isNotNull(), "LEGITIMATE")

    def correct(column):
        return F.when(F.col(column).isNotNull(), F.coalesce(F.col(column) == F.col("is_fraud"), F.lit(False)))

    files = rows.select(
        "txn_id", "cc_num", "trans_datetime", "merchant", "category", "amt", "is_fraud", "rules_triggered",
        verdict("rule_based_prediction").alias("rule_verdict"), correct("rule_based_prediction").alias("rule_correct"),
        "ml_probability", verdict("ml_prediction").alias("ml_verdict"), correct("ml_prediction").alias("ml_correct"))
    asked = subjects.join(files, "txn_id")
    shown = [c for c in files.columns if c != "cc_num"]
    itself = asked.select("request_id", F.lit(True).alias("is_subject"), *shown)
    start = F.col("trans_datetime") - F.expr(f"INTERVAL {hours} HOURS")
    windows = asked.filter(F.col("cc_num").isNotNull() & F.col("trans_datetime").isNotNull()).select(
        "request_id", F.col("txn_id").alias("_subject"), "cc_num", start.alias("_after"), F.col("trans_datetime").alias("_until"),
        F.explode(F.sequence(F.to_date(start), F.to_date("trans_datetime"))).alias("_day"))
    others = files.withColumn("_day", F.to_date("trans_datetime")).join(windows, ["cc_num", "_day"]).filter(
        (F.col("txn_id") != F.col("_subject")) & (F.col("trans_datetime") > F.col("_after"))
        & (F.col("trans_datetime") <= F.col("_until")))
    both = itself.unionByName(others.select("request_id", F.lit(False).alias("is_subject"), *shown))
    return both.select("request_id", "txn_id", "is_subject", *[c for c in shown if c != "txn_id"])


def incident_members(txns: DataFrame, hours: int = 24) -> DataFrame:
    """Every fraud with ``incident_id``, the smallest ``txn_id`` among the frauds that hang together with it.

    Two frauds are linked if they share the card or the merchant and lie at
    most ``hours`` (24 or less) apart.  Frauds of a card within that time of
    the next one hang together anyway, so links between neighbours in time are
    enough: within each day, and from a day's last fraud to the next day's first.
    """
    frauds = txns.filter("is_fraud = 1").select("txn_id", "cc_num", "merchant", "amt", "trans_datetime")
    moment = F.struct("trans_datetime", "txn_id").alias("moment")
    timed = frauds.filter("trans_datetime is not null").withColumn("day", F.to_date("trans_datetime"))

    def neighbours(key: str) -> DataFrame:
        rows = timed.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), "day", moment)
        within = rows.select("moment", F.lag("moment").over(Window.partitionBy("key", "day").orderBy("moment")).alias("before"))
        ends = rows.groupBy("key", "day").agg(F.min("moment").alias("first"), F.max("moment").alias("last"))
        next_day = ends.select("key", F.date_add("day", 1).alias("day"), F.col("last").alias("before"))
        pairs = within.unionByName(ends.join(next_day, ["key", "day"]).select(F.col("first").alias("moment"), "before"))
        near = F.col("before.trans_datetime") + F.expr(f"INTERVAL {hours} HOURS") >= F.col("moment.trans_datetime")
        return pairs.filter(near).select("moment.txn_id", F.col("before.txn_id").alias("linked"))

    roots = smallest_reachable(neighbours("cc_num").union(neighbours("merchant")))
    return frauds.join(roots.withColumnRenamed("node", "txn_id"), "txn_id", "left").select(
        F.coalesce("root", "txn_id").alias("incident_id"), *frauds.columns)


def incident_summary(members: DataFrame) -> DataFrame:
    """One row per incident: how many frauds, cards and merchants, the amount, and when it began and ended."""
    return members.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("frauds"), F.count_distinct("cc_num").alias("cards"),
        F.count_distinct("merchant").alias("merchants"), F.coalesce(F.sum("amt"), F.lit(0.0)).alias("amount"),
        F.min("trans_datetime").alias("first_at"), F.max("trans_datetime").alias("last_at"))
