"""Reading the corpus tables and cutting lineage on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsentry.sources.storage import shared_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keyed(frame: DataFrame, rest: str) -> StructType:
    """The type of ``frame``'s ``key`` column, whatever it is, followed by the columns in ``rest``."""
    return StructType([frame.schema["key"], *StructType.fromDDL(rest)])


def as_row(df: DataFrame) -> DataFrame:
    """Each whole row as ``row``: an operator with key ``row`` and text ``row.text`` carries all columns along."""
    return df.select(F.struct("*").alias("row"))


def keyed_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the text for a Python function; a text that is a field of the key is not sent twice."""
    inside = text.startswith(f"{key}.")
    return df.select(F.col(key).alias("key"), *([] if inside else [whole_text(text)]))


def texts_of(batch: pa.RecordBatch, text: str) -> Iterator[str]:
    """The texts in a batch of ``keyed_texts``, null as the empty text."""
    column = batch.column(1) if batch.num_columns > 1 else batch.column(0).field(text.rpartition(".")[2])
    return (value.as_py() or "" for value in column)


def checked_broadcast(df: DataFrame, most: int = 500_000) -> DataFrame:
    """A table of a few numbers per row, computed now and broadcast if it has at most ``most`` rows."""
    kept = saved(df)
    return F.broadcast(kept) if kept.count() <= most else kept


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later stages read the files, so a lost executor costs no recomputation,
    and Spark removes them when the result is no longer referenced (with
    ``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def whole_text(column: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Smaller than a checkpoint and readable by column.  Each call has its own
    folder, which stays until the shared folder is cleared.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/cardsentry/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
