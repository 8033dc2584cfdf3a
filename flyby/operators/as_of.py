"""As-of join: what was known about a key at a given time, also for keys that hold most of the rows.

Both sides are put on one timeline per key, and each asking row takes the last known row before it.
A window per key would send all rows of a frequent key to one task.  So the timelines are cut into
pieces of about equal size, wherever their times lie: rows are dealt by ranges of key and time, which
also split a single key, a window runs inside each piece, and what was last known at a piece's end is
handed on through one summary row for each key and piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flyby.session import shared_dir


def as_of_join(rows: DataFrame, known: DataFrame, key: str, time: str, order: list[str], values: list[str], out: str) -> DataFrame:
    """Add to ``rows`` the struct ``out``: ``values`` of the last row of ``known`` at or before ``time``.

    Both sides have ``key`` and ``time``; among equal times the last by ``order`` counts.  ``out`` is NULL
    where nothing was known yet, and where a row's key or time is.  Rows of ``known`` without key or time
    are never found.  Repeated ``rows`` stay.
    """
    shared_dir(rows.sparkSession)
    found = known.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.lit(False).alias("asks"),
        F.struct(*order).alias("order"), F.struct(*values).alias("known"), F.lit(None).cast(rows.schema).alias("row"),
    )
    types = found.schema
    asking = rows.select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.lit(True).alias("asks"),
        F.lit(None).cast(types["order"].dataType).alias("order"), F.lit(None).cast(types["known"].dataType).alias("known"),
        F.struct(*rows.columns).alias("row"),
    )
    line = ["time", "asks", "order"]
    # Saved, because a second sampling might cut the ranges elsewhere.
    pieces = found.unionByName(asking).repartitionByRange("key", *line).withColumn("piece", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("key", "piece").orderBy(*line)
    before = Window.partitionBy("key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    ends = pieces.where("NOT asks").groupBy("key", "piece").agg(F.max_by("known", F.struct(*line)).alias("last"))
    asked = pieces.where("asks").select("key", "piece").distinct()
    handed = asked.join(ends, ["key", "piece"], "full").select("key", "piece", F.last("last", True).over(before).alias("handed"))
    last = pieces.withColumn("known", F.last("known", True).over(inside)).where("asks")
    return last.join(handed, ["key", "piece"], "left").select("row.*", F.coalesce("known", "handed").alias(out))
