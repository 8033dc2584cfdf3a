"""Helpers for functions that work on Arrow record batches inside Spark tasks."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Texts handled at once inside a task: bounds its memory, whatever the batch size.
SLICE_BYTES = 8 << 20


def by_size(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``limit`` bytes, one row at least."""
    for batch in batches:
        texts = batch.column(column)
        rows = batch.num_rows
        if not rows:
            continue
        step = max(1, int(rows * limit / max(texts.nbytes, 1)))
        for start in range(0, rows, step):
            yield batch.slice(start, min(step, rows - start))
    pa.default_memory_pool().release_unused()  # the worker may wait long for its next task


@functools.lru_cache(maxsize=1)
def in_worker(make: Callable, *args: Any) -> Any:
    """``make(*args)``, kept by the Python worker for its next tasks until it needs another such thing.

    Workers outlive stages, so each step's tables would otherwise take memory beside those of the next.
    """
    return make(*args)


def with_columns(df: DataFrame, **added: T.DataType) -> T.StructType:
    """The schema of ``df`` with ``added`` columns at its end.

    Raises ``ValueError`` when ``df`` already has one of them: the caller renames it first.
    """
    taken = {c.lower() for c in df.columns} & {c.lower() for c in added}
    if taken:
        raise ValueError(f"columns already present: {sorted(taken)}")
    return T.StructType([*df.schema.fields, *(T.StructField(k, v) for k, v in added.items())])
