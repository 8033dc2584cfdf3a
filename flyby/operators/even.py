"""Even shares of a large table for all tasks, whatever keys its rows have.

A single object can hold a tenth of all approaches.  A join that sorts both sides keeps all rows of an
object in the memory of one task, and so does any step behind it that relies on the join's order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def task_count(rows: DataFrame) -> int:
    """How many tasks give each about ``ROWS_PER_TASK`` of ``rows``, but at least one per core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)


def look_up(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``table``, in which each ``key`` stands once or a few times (``how``: inner or left).

    A task holds only its part of ``table`` in memory, and ``rows`` pass by it unsorted.
    """
    return rows.join(table.hint("shuffle_hash"), key, how)
