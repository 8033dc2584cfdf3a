"""Approximate statistics and sampling over stored approaches.

All of these are aggregates that Spark combines map-side: quantile sketches
(``percentile_approx``, a Greenwald-Khanna summary) refined by an exact rank count of a
few candidates, theta sketches and Bernoulli sampling.  Their memory per group is
fixed by the accuracy, not by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.functions.time import utc_year
from flyby.sources.tables import APPROACH_COLUMNS, read_approaches

# Accuracy of percentile_approx: the rank error is at most n / QUANTILE_ACCURACY, far
# inside a 1 % rank bound.
QUANTILE_ACCURACY = 10_000


def rank_checked_quantiles(df: DataFrame, group: str, value: str, qs: list[float]) -> DataFrame:
    """Per ``group``: ``n`` and, for each q, a value whose rank is nearest to ``q * n``.

    The rank of a value is the number of values not above it.  ``percentile_approx``
    picks the value ``c`` at position about ``q * n``; when ``c`` is repeated (an approach
    loaded several times) its rank is the end of its run of copies and can lie far past
    ``q * n``.  The only other value that can be nearer is the largest value below ``c``,
    whose rank is the number of values below ``c``.  One more pass computes, per group
    and q, ``count(v <= c)``, ``max(v < c)`` and ``count(v < c)``, and the nearer of the two is kept.

    The candidates, one row per group, are broadcast, so no group's values ever meet in one task: each
    task counts its own rows and passes on one row of numbers per group.  Groups must be few enough for that.
    """
    cands = df.groupBy(group).agg(F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("c"))
    v = F.col(value)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(qs)):
        c = F.col("c")[i]
        aggs += [
            F.first(c).alias(f"c{i}"),  # single numbers: an array would need all rows sorted
            F.count(F.when(v <= c, 1)).alias(f"hi_rank{i}"),
            F.max(F.when(v < c, v)).alias(f"lo{i}"),
            F.count(F.when(v < c, 1)).alias(f"lo_rank{i}"),
        ]
    counted = df.join(F.broadcast(cands), group).groupBy(group).agg(*aggs)
    picks = []
    for i, q in enumerate(qs):
        target = F.lit(q) * F.col("n")
        hi_d = F.abs(F.col(f"hi_rank{i}") - target)
        lo_d = F.abs(F.col(f"lo_rank{i}") - target)
        picks.append(
            F.when(F.col(f"lo{i}").isNotNull() & (lo_d < hi_d), F.col(f"lo{i}")).otherwise(F.col(f"c{i}")).alias(f"q{i}")
        )
    return counted.select(group, "n", *picks)


def velocity_quantiles_from(approaches: DataFrame) -> DataFrame:
    rows = approaches.where(F.col("relative_velocity_kms").isNotNull() & F.col("orbiting_body").isNotNull())
    q = rank_checked_quantiles(rows, "orbiting_body", "relative_velocity_kms", [0.5, 0.9, 0.99])
    return q.select("orbiting_body", "n", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))


def velocity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_quantiles_from(read_approaches(spark, data_dir))


def miss_distance_median_approx_from(approaches: DataFrame) -> DataFrame:
    rows = approaches.where(
        F.col("close_approach_date_stamp").isNotNull() & F.col("miss_distance_km").isNotNull()
    ).withColumn("year", utc_year("close_approach_date_stamp"))
    q = rank_checked_quantiles(rows, "year", "miss_distance_km", [0.5])
    return q.select("year", "n", F.col("q0").alias("median_km"))


def miss_distance_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return miss_distance_median_approx_from(read_approaches(spark, data_dir))


def distinct_objects_approx_from(approaches: DataFrame) -> DataFrame:
    """Per UTC year: exact row count and an estimate of distinct objects.

    A theta sketch keeps up to ``2 ** 14`` hashes: it is exact below that and has a relative standard
    error of 0.8 % beyond.
    """
    rows = approaches.where(F.col("close_approach_date_stamp").isNotNull())
    return rows.groupBy(utc_year("close_approach_date_stamp").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("reference_id", 14)), F.lit(0)).cast("long").alias("objects"),
    )


def distinct_objects_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_objects_approx_from(read_approaches(spark, data_dir))


def frequent_objects_approx_from(approaches: DataFrame, share: float) -> DataFrame:
    """Objects holding at least ``share`` of all approach rows with a known object.

    Per-object counts are a combinable aggregate, so they are computed exactly at the
    cost of one shuffle of (object, count) pairs; the threshold is a scalar subquery.
    """
    rows = approaches.where(F.col("reference_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("reference_id").agg(F.count(F.lit(1)).alias("approaches"))
    return counts.where(F.col("approaches") >= F.lit(float(share)) * total)


def frequent_objects_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return frequent_objects_approx_from(read_approaches(spark, data_dir), share)


def sample_approaches_from(approaches: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return approaches.select(*APPROACH_COLUMNS).sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_approaches(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return sample_approaches_from(read_approaches(spark, data_dir), fraction, seed)
