"""Neighbour lookups and numbering over long sequences without one task per key.

``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task.  The feed
has a hot object that appears in a large share of all documents, so a per-object window
would not scale.  :func:`previous_in_sequence` splits each key's sequence into buckets
(for example the UTC day of the fetch): inside a bucket a window over ``(key, bucket)``
finds the previous element; the first element of a bucket takes the last element of the
key's previous non-empty bucket, found by a window over one summary row per
``(key, bucket)``.  :func:`next_in_sequence` and :func:`number_within_key` work the same
way.  :func:`number_in_order` numbers all rows of a frame in one total order through a
range-partitioned sort, with no window over the rows at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flyby.session import shared_dir


def previous_in_sequence(
    df: DataFrame, key: str, bucket: str, order: str, values: list[str], out: str = "prev"
) -> DataFrame:
    """Add ``out``: a struct of ``values`` of the previous row of the same ``key``.

    Rows are ordered by ``bucket`` then by the sortable column ``order`` (unique within a
    key).  ``out`` is NULL for the first row of each key.
    """
    return _neighbour(df, key, bucket, order, values, out, following=False)


def next_in_sequence(
    df: DataFrame, key: str, bucket: str, order: str, values: list[str], out: str = "next"
) -> DataFrame:
    """Add ``out``: a struct of ``values`` of the next row of the same ``key``.

    The mirror of :func:`previous_in_sequence`; ``out`` is NULL for the last row of each key.
    """
    return _neighbour(df, key, bucket, order, values, out, following=True)


def _neighbour(
    df: DataFrame, key: str, bucket: str, order: str, values: list[str], out: str, following: bool
) -> DataFrame:
    vals = F.struct(*[F.col(v) for v in values])
    inner_w = Window.partitionBy(key, bucket).orderBy(order)
    inner = df.withColumn(out, (F.lead if following else F.lag)(vals).over(inner_w))
    # One summary row per (key, bucket): the bucket's edge row and the values that the
    # neighbouring bucket's edge row needs.
    if following:
        summary = df.groupBy(key, bucket).agg(
            F.max(order).alias("_edge"), F.min_by(vals, F.col(order)).alias("_vals")
        )
        across = F.lead("_vals")
    else:
        summary = df.groupBy(key, bucket).agg(
            F.min(order).alias("_edge"), F.max_by(vals, F.col(order)).alias("_vals")
        )
        across = F.lag("_vals")
    crossing = summary.select(
        key,
        bucket,
        F.col("_edge").alias(order),
        across.over(Window.partitionBy(key).orderBy(bucket)).alias("_across"),
    )
    return inner.join(crossing, [key, bucket, order], "left").withColumn(
        out, F.coalesce(F.col(out), F.col("_across"))
    ).drop("_across")


def number_within_key(df: DataFrame, key: str, bucket: str, order: str, out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``key`` in ``(bucket, order)`` order, two levels deep.

    Rows are numbered inside ``(key, bucket)``; each bucket adds the row counts of the
    key's earlier buckets, summed over one row per ``(key, bucket)``.
    """
    counts = df.groupBy(key, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = df.withColumn("_pos", F.row_number().over(Window.partitionBy(key, bucket).orderBy(order)))
    return (
        inner.join(offsets, [key, bucket])
        .withColumn(out, (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_offset", "_pos")
    )


def number_in_order(df: DataFrame, order: list[str], out: str, start: Column | int = 0) -> DataFrame:
    """Add ``out`` = ``start`` + 1, 2, ... in the total order ``order`` (unique per row).

    A window over all rows would put every row in one task, and a window per document
    would put a hot document in one task.  Instead the rows are range-partitioned and
    sorted by ``order`` (the sampled range bounds split any hot value), each row takes its
    position inside its partition, and each partition adds the number of rows in the
    partitions before it: a table with one row per partition, which is broadcast.  The
    rows with their positions are checkpointed to the shared folder.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The positions are written once to the shared folder: the per-partition sizes and
    # the rows must see the same partitions, which two evaluations of a sampled range
    # partitioning do not guarantee.
    ordered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
        .checkpoint()
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(out, (start_col + F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1).cast("long"))
        .drop("_part", "_mono", "_first", "_offset")
    )
