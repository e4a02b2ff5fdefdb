"""Reading delivered card transactions and removing redeliveries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators.events import CARD_PART, with_card_part

TRANSACTIONS_TABLE = "card_txns"
UPLOAD_LINES_TABLE = "export_lines"
LOOKUP_REQUESTS_TABLE = "lookup_requests"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_transactions(df: DataFrame) -> DataFrame:
    """One row per ``txn_id``.

    Redelivered rows are exact copies, so they share card and event time and
    therefore the part of the card (``operators.events``).  They are removed
    where the rule and feature windows need the rows, so the table is shuffled
    once.  The event-time and part columns are added on the way.
    """
    keyed = with_card_part(df)
    return keyed.repartition(*CARD_PART).dropDuplicates([*CARD_PART, "txn_id"])


def load_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``card_txns`` of ``data_dir``, each transaction once, time parsed."""
    return distinct_transactions(read_table(spark, data_dir, TRANSACTIONS_TABLE))
