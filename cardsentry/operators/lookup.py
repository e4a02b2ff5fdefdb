"""Joining a small key table onto the transaction rows.

A broadcast join avoids shuffling the large side, but it is only safe for
a table whose size is known.  ``join_lookup`` fetches at most
``max_rows + 1`` rows of the key table: if they prove the table small, in rows
and in characters, it is broadcast from those rows (which also cuts its lineage); otherwise the
join is left to a shuffle join, where adaptive execution can still split
skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 20_000
BROADCAST_MAX_CHARS = 16_000_000


def bounded_rows(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS):
    """Rows of ``table`` when it has at most ``max_rows`` of them and they are short, else None."""
    rows = table.limit(max_rows + 1).collect()
    small = len(rows) <= max_rows and sum(len(str(r)) for r in rows) <= BROADCAST_MAX_CHARS
    return rows if small else None


def small_or_none(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """A broadcastable local copy of ``table`` if it is provably small."""
    rows = bounded_rows(table, max_rows)
    if rows is None:
        return None
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))


def join_totals(rows: DataFrame, totals: DataFrame, key: str, crowd: int, size: str = "n") -> DataFrame:
    """Inner join of ``rows`` with their key's row in ``totals``, whose ``size`` says how many rows the key has.

    Keys with over ``crowd`` rows would each fill a task.  There are at most
    (rows / ``crowd``) of them, so theirs are broadcast and the others joined
    by shuffle.  ``totals`` is read several times.
    """
    crowded = F.broadcast(totals.filter(F.col(size) > crowd))
    others = rows.join(crowded.select(key), key, "left_anti").join(totals.filter(F.col(size) <= crowd), key)
    return others.unionByName(rows.join(crowded, key))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    left_key: Column,
    right_key: str,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``lookup`` on ``left_key == right_key``, dropping ``right_key``."""
    small = small_or_none(lookup, max_rows)
    right = small if small is not None else lookup
    return df.join(right, left_key == right[right_key], how).drop(right_key)
