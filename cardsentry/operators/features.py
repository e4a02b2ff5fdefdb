"""Model features: time, per-card running and categorical.

``engineer_features`` adds, in this order: ``day_of_week``, ``is_weekend``,
``is_night``, ``is_morning``, ``txn_count_total``,
``avg_amount_expanding``, ``std_amount_expanding``, ``amount_vs_avg_ratio``,
``gender_M``, ``state_frequency``, ``category_frequency``,
``city_pop_log`` and ``age`` (the last only when ``dob`` exists), after
``trans_datetime`` and ``hour`` when those are missing.  Every row is kept.

Frequencies are shares of all rows of the frame they are fitted on (by
default the frame itself).  The per-category and per-state counts are one
grouping-sets aggregate; the result is joined back by broadcast only after
its row count has been checked, otherwise by a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import flag, strict_date
from cardsentry.operators.card_activity import with_card_activity
from cardsentry.operators.events import PART_COLUMNS, with_event_time
from cardsentry.operators.lookup import bounded_rows

# Model inputs in model order; rule flags are never features.
BASE_FEATURES = ("amt", "hour", "day_of_week", "is_weekend", "is_night", "is_morning")
CARD_FEATURES = ("txn_count_total", "avg_amount_expanding", "std_amount_expanding", "amount_vs_avg_ratio")
CATEGORICAL_FEATURES = ("gender_M", "state_frequency", "category_frequency", "city_pop_log", "age")
MODEL_FEATURES = BASE_FEATURES + CARD_FEATURES + CATEGORICAL_FEATURES

FREQUENCY_ENCODED = ("state", "category")
TOTAL_MARK = "__total__"


def with_time_features(df: DataFrame) -> DataFrame:
    df = with_event_time(df)
    hour = F.col("hour")
    return df.withColumns(
        {
            # weekday(): Monday = 0 .. Sunday = 6
            "day_of_week": F.weekday("trans_datetime").cast("int"),
        }
    ).withColumns(
        {
            "is_weekend": flag(F.col("day_of_week") >= 5),
            "is_night": flag((hour >= 0) & (hour < 6)),
            "is_morning": flag((hour >= 6) & (hour < 12)),
        }
    )


def with_card_features(df: DataFrame) -> DataFrame:
    had = set(df.columns)
    if not {"txn_count_total", "avg_amount_expanding", "std_amount_expanding"} <= had:
        df = with_card_activity(df)
        df = df.drop(*[c for c in ("txn_count_1h", "card_mean_amt") if c not in had])
    return df.withColumn(
        "amount_vs_avg_ratio",
        F.try_divide(F.col("amt"), F.col("avg_amount_expanding") + F.lit(1.0)),
    )


def frequency_counts(fit_on: DataFrame, columns=FREQUENCY_ENCODED) -> DataFrame:
    """(column, value, n) for every non-NULL value, plus one ``__total__`` row.

    One scan with grouping sets; the empty set gives the row total, which
    counts rows whose value is NULL.
    """
    cols = list(columns)
    sets = [[c] for c in cols] + [[]]
    counts = fit_on.groupingSets(sets, *cols).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    everything = (1 << len(cols)) - 1
    which = F.lit(TOTAL_MARK)
    value = F.lit(None).cast("string")
    for i, c in enumerate(cols):
        gid = everything ^ (1 << (len(cols) - 1 - i))
        which = F.when(F.col("gid") == gid, F.lit(c)).otherwise(which)
        value = F.when(F.col("gid") == gid, F.col(c).cast("string")).otherwise(value)
    return counts.select(which.alias("column"), value.alias("value"), "n").filter(
        (F.col("column") == TOTAL_MARK) | F.col("value").isNotNull()
    )


def with_frequency_features(df: DataFrame, fit_on: DataFrame | None = None, columns=FREQUENCY_ENCODED) -> DataFrame:
    """Add ``state_frequency`` and ``category_frequency`` (or those of ``columns``).

    ``fit_on`` defaults to ``df``; passing the training split keeps test
    rows out of the encoding.  The count table has one row per distinct
    state and category; when it is provably small it is fetched once and
    broadcast, otherwise it is joined by shuffle.
    """
    counts = frequency_counts(fit_on if fit_on is not None else df, columns)
    rows = bounded_rows(counts)
    if rows is not None:
        counts = df.sparkSession.createDataFrame(rows, counts.schema)
    total = next((r["n"] for r in rows or counts.filter(F.col("column") == TOTAL_MARK).collect()
                  if r["column"] == TOTAL_MARK), 0)
    for c in columns:
        lookup = counts.filter(F.col("column") == c).select(
            F.col("value").alias(f"_{c}_key"), (F.col("n") / F.lit(total)).alias(f"{c}_frequency"))
        lookup = F.broadcast(lookup) if rows is not None else lookup
        df = df.join(lookup, F.col(c).cast("string") == lookup[f"_{c}_key"], "left").drop(f"_{c}_key")
    return df


def with_frequencies_within(df: DataFrame, group: str, columns=FREQUENCY_ENCODED) -> DataFrame:
    """As ``with_frequency_features``, with the shares taken among the rows of the same ``group``."""
    totals = df.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_total"))
    for c in columns:
        shares = df.filter(F.col(c).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(c).alias("_value")).agg(
            F.count(F.lit(1)).alias("_n"))
        shares = shares.join(totals, "_group").select("_group", "_value", (F.col("_n") / F.col("_total")).alias(f"{c}_frequency"))
        same = (F.col(group) == F.col("_group")) & (F.col(c) == F.col("_value"))
        df = df.join(shares, same, "left").drop("_group", "_value")
    return df


def with_holder_features(df: DataFrame) -> DataFrame:
    """Add ``gender_M``, ``city_pop_log`` and, where ``dob`` exists, ``age``."""
    df = with_event_time(df).withColumns({
        "gender_M": flag(F.col("gender") == "M"),
        "city_pop_log": F.when(F.col("city_pop") >= 0, F.log1p(F.col("city_pop").cast("double"))),
    })
    if "dob" in df.columns:
        dob = F.col("dob")
        dob_date = dob if dict(df.dtypes)["dob"] == "date" else strict_date(dob)
        df = df.withColumn("age", F.datediff(F.to_date("trans_datetime"), dob_date) / F.lit(365.25))
    return df


def engineer_features(df: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Add all model features to every row (see module doc)."""
    had = set(df.columns)
    df = with_frequency_features(with_holder_features(with_card_features(with_time_features(df))), fit_on)
    return df.drop(*[c for c in PART_COLUMNS if c not in had])


def select_features(columns) -> list:
    """Model features present in ``columns``, in model order, each once."""
    present = set(columns)
    return [f for f in dict.fromkeys(MODEL_FEATURES) if f in present]


def engineered_features(columns) -> list:
    """Model features that ``engineer_features`` gives for a table with ``columns``."""
    return [f for f in MODEL_FEATURES if f != "age" or "dob" in columns]


def prepare_for_ml(df: DataFrame, features=None, label: str = "is_fraud", keys=("txn_id",)) -> DataFrame:
    """Keys, the unfilled label and the features as doubles with NULL -> 0.0."""
    features = list(features) if features is not None else select_features(df.columns)
    available = [f for f in features if f in df.columns]
    cols = [F.col(k) for k in keys if k in df.columns]
    cols.append(F.col(label))
    cols += [
        F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")), F.lit(0.0)).alias(f)
        for f in available
    ]
    return df.select(*cols)
