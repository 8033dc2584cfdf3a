"""Rows that a stream passes on once per key, remembered in keyed state.

The state of a key is a single flag, kept in RocksDB beside the stream's checkpoint.  So a batch
costs what it brings, however much was emitted before: neither the output nor older input is read
again, and a restart goes on with the state of the last finished batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB; the session's setting stays as it was.

    A stream takes over the session's settings when it starts.
    """
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(STORE, before)


class FirstOfKey(StatefulProcessor):
    """Emits a key's first row when the key comes for the first time, and nothing after that.

    Rows hold the ``columns`` to emit and behind them those that give the order.
    """

    def __init__(self, columns: list[str]) -> None:
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        if not self.seen.exists():
            self.seen.update((True,))
            yield Row(**dict(zip(self.columns, min(rows, key=lambda row: row[len(self.columns) :]))))

    def close(self) -> None:
        pass


def first_of_key(stream: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The first row of each ``key`` over the life of a stream, as ``columns``, which include the key.

    Within a batch ``order`` decides, none of whose columns may be null; rows of later batches never
    change what was emitted.  Rows with a null in ``key`` form keys of their own.  Start the stream inside
    :func:`keyed_state`, in append mode.
    """
    rows = stream.select(*columns, *(F.col(c).alias(f"order_{i}") for i, c in enumerate(order)))
    return rows.groupBy(*key).transformWithState(
        FirstOfKey(columns), stream.select(*columns).schema, outputMode="Append", timeMode="None"
    )
