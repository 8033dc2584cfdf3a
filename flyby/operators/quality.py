"""Integrity checks and repair for the stored tables.

Plain Parquet enforces no keys, so key rules become reports: NULL or repeated primary
keys, repeated unique values, and references that point to no stored row.  Repeated
loads of one approach can be collapsed to the latest-loaded copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.sources.tables import APPROACH_COLUMNS, read_approaches, read_bodies, read_objects

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'near_earth_objects' AS table_name, 'reference_id' AS column_name,
       CAST(reference_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM near_earth_objects GROUP BY reference_id HAVING reference_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'close_approaches', 'id', CAST(id AS VARCHAR), count(*)
FROM close_approaches GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'orbiting_bodies', 'id', CAST(id AS VARCHAR), count(*)
FROM orbiting_bodies GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'orbiting_bodies', 'body', body, count(*)
FROM orbiting_bodies WHERE body IS NOT NULL GROUP BY body HAVING count(*) > 1
"""


def key_violations(df: DataFrame, table: str, column: str, primary: bool) -> DataFrame:
    """Values of ``column`` occurring more than once; for a primary key also its NULLs."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    key = F.col(column)
    bad = (key.isNull() | (F.col("occurrences") > 1)) if primary else (key.isNotNull() & (F.col("occurrences") > 1))
    return counts.where(bad).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        key.cast("string").alias("key_value"),
        "occurrences",
    )


def check_unique_keys_from(objects: DataFrame, approaches: DataFrame, bodies: DataFrame) -> DataFrame:
    return (
        key_violations(objects, "near_earth_objects", "reference_id", True)
        .unionByName(key_violations(approaches, "close_approaches", "id", True))
        .unionByName(key_violations(bodies, "orbiting_bodies", "id", True))
        .unionByName(key_violations(bodies, "orbiting_bodies", "body", False))
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_unique_keys_from(
        read_objects(spark, data_dir), read_approaches(spark, data_dir), read_bodies(spark, data_dir)
    )


CHECK_FOREIGN_KEYS_SQL = """
SELECT c.id, c.reference_id, c.orbiting_body,
       (c.reference_id IS NOT NULL AND n.reference_id IS NULL) AS missing_object,
       (c.orbiting_body IS NOT NULL AND o.id IS NULL) AS missing_body
FROM close_approaches c
LEFT JOIN (SELECT DISTINCT reference_id FROM near_earth_objects) n ON c.reference_id = n.reference_id
LEFT JOIN (SELECT DISTINCT id FROM orbiting_bodies) o ON c.orbiting_body = o.id
WHERE (c.reference_id IS NOT NULL AND n.reference_id IS NULL)
   OR (c.orbiting_body IS NOT NULL AND o.id IS NULL)
"""


def check_foreign_keys_from(objects: DataFrame, approaches: DataFrame, bodies: DataFrame) -> DataFrame:
    """Approaches whose non-NULL object or body reference matches no stored row."""
    known_objects = objects.select("reference_id").distinct().withColumn("has_object", F.lit(True))
    known_bodies = bodies.select(F.col("id").alias("body_id")).distinct().withColumn("has_body", F.lit(True))
    flagged = (
        approaches.select("id", "reference_id", "orbiting_body")
        .join(known_objects, "reference_id", "left")
        .join(known_bodies, F.col("orbiting_body") == F.col("body_id"), "left")
        .select(
            "id",
            "reference_id",
            "orbiting_body",
            (F.col("reference_id").isNotNull() & F.col("has_object").isNull()).alias("missing_object"),
            (F.col("orbiting_body").isNotNull() & F.col("has_body").isNull()).alias("missing_body"),
        )
    )
    return flagged.where(F.col("missing_object") | F.col("missing_body"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_foreign_keys_from(
        read_objects(spark, data_dir), read_approaches(spark, data_dir), read_bodies(spark, data_dir)
    )


DEDUPE_APPROACHES_SQL = """
SELECT id, reference_id, close_approach_date_stamp, relative_velocity_kms, miss_distance_km, orbiting_body,
       copies_removed
FROM (SELECT *, row_number() OVER (PARTITION BY reference_id, close_approach_date_stamp, orbiting_body
                                   ORDER BY id DESC) AS rn,
             count(*) OVER (PARTITION BY reference_id, close_approach_date_stamp, orbiting_body) - 1 AS copies_removed
      FROM close_approaches)
WHERE rn = 1
"""


def dedupe_approaches_from(approaches: DataFrame) -> DataFrame:
    """One row per (object, time, body), NULLs equal: the copy with the highest id."""
    groups = approaches.groupBy("reference_id", "close_approach_date_stamp", "orbiting_body").agg(
        F.max_by(F.struct(*APPROACH_COLUMNS), F.col("id")).alias("r"),
        F.count(F.lit(1)).alias("n"),
    )
    return groups.select(*[F.col(f"r.{c}").alias(c) for c in APPROACH_COLUMNS], (F.col("n") - 1).alias("copies_removed"))


def dedupe_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_approaches_from(read_approaches(spark, data_dir))
