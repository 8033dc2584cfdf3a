"""Shared parts of the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is present, finite in all components and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, dtype: str = "f8") -> np.ndarray:
    """A column of vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype)


def sample_vectors(vectors: DataFrame, vector: str, n: int) -> np.ndarray:
    """At most ``n`` vectors as a matrix, chosen by a hash of their components."""
    rows = vectors.select(vector).orderBy(F.xxhash64(vector)).limit(n).toArrow()
    return matrix(rows.column(0)) if rows.num_rows else np.zeros((0, 1))


def sample_distinct(vectors: DataFrame, vector: str, n: int) -> np.ndarray:
    """At most ``n`` different vectors as a matrix, chosen like ``sample_vectors`` whatever their copies."""
    hashed = vectors.select(F.xxhash64(vector).alias("hash"), F.col(vector).alias("vector"))
    lowest = F.broadcast(hashed.select("hash").distinct().orderBy("hash").limit(n))
    rows = hashed.join(lowest, "hash").groupBy("hash").agg(F.min("vector").alias("vector"))
    table = rows.toArrow().sort_by("hash")
    return matrix(table.column("vector")) if table.num_rows else np.zeros((0, 1))


def into_chunks(rows: DataFrame, key: list[str], left: str, right: str, size: int, row: str = "vec_id") -> DataFrame:
    """Split the groups of ``key`` so that each pair of rows meets in one task of bounded size.

    ``left`` and ``right`` are boolean columns: on which side of the group's join a row stands.  A
    group with more than ``size`` rows on its larger side is cut into chunks, and every left chunk
    meets every right chunk in a group of its own, told apart by ``chunk``; ``row`` says which row goes where.
    """
    counts = rows.groupBy(key).agg(F.greatest(F.count_if(left), F.count_if(right)).alias("n"))
    counts = counts.select(*key, F.ceil(F.col("n") / size).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64(F.col(row), F.lit(7)), F.col("chunks")).cast("int")
    rows = rows.join(counts, key).withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))

    def side(flag: str, chunk: Column, also: Column) -> Column:
        return F.struct(chunk.alias("chunk"), (F.lit(flag == left) | also).alias(left), (F.lit(flag == right) | also).alias(right))

    n, own, other = F.col("chunks"), F.col("own"), F.col("other")
    # Where a row meets its own chunk, one copy stands on both sides.
    both = (own == other) & F.col(left) & F.col(right)
    as_left = F.when(F.col(left), side(left, own * n + other, both))
    as_right = F.when(F.col(right) & ~both, side(right, other * n + own, F.lit(False)))
    rows = rows.withColumn("as", F.explode(F.array_compact(F.array(as_left, as_right)))).drop(left, right)
    return rows.select("*", "as.*").drop("as", "chunks", "own", "other")
