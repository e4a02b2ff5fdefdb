"""Evaluation and dashboard reports over scored or predicted rows.

Each report is one small aggregate DataFrame.  Metrics are fused into one
``agg`` per report so that a report is a single pass over its input.
"""

from __future__ import annotations

import random
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import flag, ratio_or_null, ratio_or_zero, risk_level
from cardsentry.operators.lookup import small_or_none

APPROACHES = (("rules", "rule_based_prediction"), ("ml", "ml_prediction"))
METRICS = ("precision", "recall", "f1")
RISK_LEVELS = ("High", "Medium", "Low")

# Amount and hour scale of the stand-in score used when no model is fitted.
STAND_IN_FULL_AMOUNT = 250.0
STAND_IN_DAY_WEIGHT = 0.4

PREDICTION_COLUMNS = (
    "txn_id", "row_idx", "trans_datetime", "cc_num", "category", "amt", "first", "last",
    "city", "state", "is_fraud", "rules_triggered", "rule_based_prediction",
    "ml_prediction", "ml_probability", "ml_risk_level",
)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def stand_in_probability(amt="amt", hour="hour"):
    """A rule-of-thumb fraud score for reports without a fitted model.

    min(max(amt, 0) / 250, 1), weighted 1.0 at night (before 06:00 or from
    22:00) and 0.4 otherwise; NULL when amount or hour is missing.
    """
    a, h = F.col(amt), F.col(hour)
    night = (h < 6) | (h >= 22)
    scale = F.least(F.greatest(a, F.lit(0.0)) / F.lit(STAND_IN_FULL_AMOUNT), F.lit(1.0))
    return F.when(a.isNotNull() & h.isNotNull(), scale * F.when(night, 1.0).otherwise(STAND_IN_DAY_WEIGHT))


def with_verdict_columns(df: DataFrame, probability: str = "ml_probability") -> DataFrame:
    """Add ``ml_prediction`` (probability > 0.5) and ``ml_risk_level``."""
    p = F.col(probability)
    return df.withColumns(
        {"ml_prediction": flag(p > 0.5), "ml_risk_level": risk_level(p)}
    )


def fraud_stats(df: DataFrame) -> DataFrame:
    """Total, fraud count, fraud rate over all rows and legitimate count."""
    agg = df.agg(F.count(F.lit(1)).alias("total"), _count_if(F.col("is_fraud") == 1).alias("fraud_count"))
    return agg.select(
        F.col("total").cast("bigint"),
        "fraud_count",
        ratio_or_null(F.col("fraud_count"), F.col("total")).alias("fraud_rate"),
        (F.col("total") - F.col("fraud_count")).cast("bigint").alias("legit_count"),
    )


def overview_kpis(pred: DataFrame) -> DataFrame:
    """Prediction rows, frauds, fraud rate over labelled rows, model flags."""
    return pred.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        _count_if(F.col("is_fraud") == 1).alias("fraud_count"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
        _count_if(F.col("ml_prediction") == 1).alias("ml_flagged"),
    )


def label_distribution(pred: DataFrame) -> DataFrame:
    """Rows per non-NULL label, most frequent first (ties by label)."""
    return (
        pred.filter(F.col("is_fraud").isNotNull())
        .groupBy("is_fraud")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy(F.desc("count"), F.asc("is_fraud"))
    )


def rule_precision_check(scored: DataFrame) -> DataFrame:
    """Flagged rows, frauds among them and their ratio, on all rows."""
    flagged = F.col("rule_based_prediction") == 1
    agg = scored.agg(
        _count_if(flagged).alias("flagged"),
        _count_if(flagged & (F.col("is_fraud") == 1)).alias("correct"),
    )
    return agg.select("flagged", "correct", ratio_or_null(F.col("correct"), F.col("flagged")).alias("precision"))


def confusion_matrix(pred: DataFrame, approaches=APPROACHES) -> DataFrame:
    """(approach, tn, fp, fn, tp) on labelled rows; always one row each."""
    labelled = pred.filter(F.col("is_fraud").isNotNull())
    y = F.col("is_fraud") == 1
    cells = []
    for name, col in approaches:
        p = F.col(col) == 1
        cells += [
            _count_if(~y & ~p).alias(f"{name}_tn"),
            _count_if(~y & p).alias(f"{name}_fp"),
            _count_if(y & ~p).alias(f"{name}_fn"),
            _count_if(y & p).alias(f"{name}_tp"),
        ]
    wide = labelled.agg(*cells)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("approach"),
                    *[F.col(f"{name}_{c}").alias(c) for c in ("tn", "fp", "fn", "tp")],
                )
                for name, _ in approaches
            ]
        )
    )
    return wide.select(stacked)


def classification_metrics(cm: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the fraud class; 0.0 on a zero divisor."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return cm.select(
        "approach",
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def f1_gain(rule_f1, ml_f1):
    """Relative F1 gain of the model over the rules in percent; 0 if rules are 0."""
    return F.when(rule_f1 == 0, F.lit(0.0)).otherwise((ml_f1 - rule_f1) / rule_f1 * 100.0)


def approach_comparison(metrics: DataFrame) -> DataFrame:
    """Metric rows with rules and model side by side, F1 gain on the f1 row."""
    wide = metrics.agg(
        *[
            F.max(F.when(F.col("approach") == a, F.col(m))).alias(f"{a}_{m}")
            for a in ("rules", "ml")
            for m in METRICS
        ]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.col(f"rules_{m}").alias("rule_based"),
                    F.col(f"ml_{m}").alias("ml"),
                    (f1_gain(F.col("rules_f1"), F.col("ml_f1")) if m == "f1" else F.lit(None).cast("double")).alias("gain_pct"),
                )
                for m in METRICS
            ]
        )
    )
    return wide.select(rows)


def transaction_verdicts(pred: DataFrame) -> DataFrame:
    """Per prediction row: each approach's verdict and whether it is right."""
    def verdict(col):
        return F.when(F.col(col) == 1, F.lit("FRAUD")).otherwise(F.lit("LEGITIMATE"))

    def correct(col):
        return F.coalesce(F.col(col) == F.col("is_fraud"), F.lit(False))

    return pred.select(
        "txn_id", "row_idx", "is_fraud",
        verdict("rule_based_prediction").alias("rule_verdict"),
        correct("rule_based_prediction").alias("rule_correct"),
        verdict("ml_prediction").alias("ml_verdict"),
        correct("ml_prediction").alias("ml_correct"),
        "rules_triggered", "ml_probability",
    )


def risk_level_summary(pred: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate per risk level; all three levels present."""
    agg = pred.groupBy("ml_risk_level").agg(
        F.count(F.lit(1)).alias("transactions"),
        _count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.count("is_fraud").alias("labelled"),
    )
    levels = pred.sparkSession.createDataFrame([(x,) for x in RISK_LEVELS], "ml_risk_level string")
    return levels.join(F.broadcast(agg), "ml_risk_level", "left").select(
        "ml_risk_level",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("frauds", F.lit(0)).cast("bigint").alias("frauds"),
        ratio_or_null(F.col("frauds"), F.col("labelled")).alias("fraud_rate"),
    )


def sample_positions(pred: DataFrame, n: int = 5, seed: int | None = None) -> DataFrame:
    """``n`` distinct ``row_idx`` values drawn uniformly without replacement.

    Each row gets a pseudo-random key from a hash of (seed, row_idx); the
    ``n`` smallest keys are a top-k, which Spark evaluates per partition
    and merges, never sorting the table.  The same seed and data give the
    same rows whatever the partitioning; without a seed one is drawn.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 62)
    key = F.xxhash64(F.lit(int(seed)), F.col("row_idx"))
    return pred.select("row_idx").orderBy(key, "row_idx").limit(n)


# ---------------------------------------------------------------- lookups

def _unicode_digit_table():
    """Every Unicode decimal digit (category Nd) and its value, by rule."""
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digit_table()
# White space stripped around a typed index: Unicode white space plus the
# four ASCII separator controls that Python's str.strip() also removes.
_SPACE = r"[\s\x1c-\x1f]"
TYPED_INDEX_PATTERN = r"(?U)^" + _SPACE + r"*[+-]?\p{Nd}+(_\p{Nd}+)*" + _SPACE + r"*\z"


def parse_typed_index(raw):
    """Status and value of a typed 0-based position.

    Returns (status_without_range, digits, negative): status is 'empty'
    for NULL or empty text, 'invalid' unless the stripped text is an
    optional sign then decimal digits of any script with single
    underscores between digits; digits is the ASCII digit string without
    sign, underscores or leading zeros.
    """
    t = F.col(raw) if isinstance(raw, str) else raw
    valid = t.rlike(TYPED_INDEX_PATTERN)
    stripped = F.regexp_replace(t, r"(?U)^" + _SPACE + r"+|" + _SPACE + r"+\z", "")
    negative = stripped.startswith("-")
    body = F.regexp_replace(F.translate(stripped, _DIGITS_FROM, _DIGITS_TO), r"[+_-]", "")
    digits = F.regexp_replace(body, r"^0+(?=[0-9])", "")
    status = F.when(t.isNull() | (t == ""), F.lit("empty")).when(~valid, F.lit("invalid"))
    return status, digits, negative


LOOKUP_DETAIL_COLUMNS = ("txn_id", "is_fraud", "amt", "category", "first", "last", "city", "state")


def transaction_lookup(requests: DataFrame, pred: DataFrame) -> DataFrame:
    """Validate typed positions and return the matching prediction rows.

    status is 'empty', 'invalid', 'out_of_range' (below 0 or at least the
    number of prediction rows, however many digits) or 'ok'.  Only the
    requested positions are fetched from the predictions table, through a
    semi-join with the size-checked set of requested positions.
    """
    status0, digits, negative = parse_typed_index("raw_index")
    n_rows = pred.count()
    parsed = requests.select(
        "request_id",
        status0.alias("_status0"),
        digits.alias("_digits"),
        negative.alias("_negative"),
    )
    fits = (F.length("_digits") <= 18)
    value = F.when(fits, F.col("_digits").try_cast("bigint"))
    value = F.when(F.col("_negative") & (value != 0), -value).otherwise(value)
    in_range = fits & (value >= 0) & (value < F.lit(n_rows))
    parsed = parsed.select(
        "request_id",
        F.coalesce(
            F.col("_status0"), F.when(in_range, F.lit("ok")).otherwise(F.lit("out_of_range"))
        ).alias("status"),
        F.when(F.col("_status0").isNull() & in_range, value).alias("_idx"),
    )
    wanted = parsed.filter(F.col("_idx").isNotNull()).select(F.col("_idx").alias("row_idx")).distinct()
    small = small_or_none(wanted)
    wanted_side = small if small is not None else wanted
    matched = pred.join(wanted_side, "row_idx", "left_semi").select("row_idx", *LOOKUP_DETAIL_COLUMNS)
    return parsed.join(matched, parsed["_idx"] == matched["row_idx"], "left").select(
        "request_id", "status", "row_idx", *LOOKUP_DETAIL_COLUMNS
    )


# Probability cut-offs of the model-verdict sweep.
PROBABILITY_CUTS = tuple(round(0.1 * k, 1) for k in range(1, 10))


def probability_threshold_sweep(pred: DataFrame, cuts=PROBABILITY_CUTS) -> DataFrame:
    """Model-verdict quality if a transaction were flagged above each cut-off.

    Labelled rows only; one aggregate pass for all cut-offs.
    """
    labelled = pred.filter(F.col("is_fraud").isNotNull())
    y = F.col("is_fraud") == 1
    cells = []
    for i, c in enumerate(cuts):
        hit = F.col("ml_probability") > F.lit(float(c))
        missed = F.coalesce(~hit, F.lit(True)) & y
        cells += [_count_if(hit).alias(f"f{i}"), _count_if(hit & y).alias(f"t{i}"), _count_if(missed).alias(f"n{i}")]
    wide = labelled.agg(*cells)
    rows = F.inline(F.array(*[
        F.struct(F.lit(float(c)).alias("threshold"), F.col(f"f{i}").alias("flagged"),
                 F.col(f"t{i}").alias("tp"), F.col(f"n{i}").alias("fn"))
        for i, c in enumerate(cuts)
    ]))
    flagged, tp, fn = F.col("flagged"), F.col("tp"), F.col("fn")
    return wide.select(rows).select(
        "threshold", "flagged", "tp", "fn",
        ratio_or_zero(tp, flagged).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, flagged + tp + fn).alias("f1"),
    )


def verdict_disagreements(pred: DataFrame) -> DataFrame:
    """Prediction rows where the rule verdict and the model verdict differ."""
    return pred.filter(F.col("rule_based_prediction") != F.col("ml_prediction")).select(
        "txn_id", "row_idx", "is_fraud", "rules_triggered", "rule_based_prediction",
        "ml_probability", "ml_prediction",
        F.when(F.col("ml_prediction") == 1, F.lit("model_only")).otherwise(F.lit("rules_only")).alias("flagged_by"),
    )
