"""Repair of the stored tables: unique body names, no dangling references, each approach once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.operators.even import look_up, task_count
from flyby.operators.quality import dedupe_approaches_from
from flyby.session import run_folder
from flyby.sources.store import TableStore
from flyby.sources.tables import APPROACH_COLUMNS, read_approaches, read_bodies, read_objects

REPAIR_TABLES_SQL = """
WITH merged AS (
  SELECT id, CASE WHEN body IS NULL THEN id ELSE min(id) OVER (PARTITION BY body) END AS body_id FROM orbiting_bodies
), sound AS (
  SELECT c.id, c.reference_id, c.close_approach_date_stamp, c.relative_velocity_kms, c.miss_distance_km,
         m.body_id AS orbiting_body
  FROM close_approaches c LEFT JOIN (SELECT id, min(body_id) AS body_id FROM merged GROUP BY id) m ON c.orbiting_body = m.id
  WHERE (c.reference_id IS NULL OR c.reference_id IN (SELECT reference_id FROM near_earth_objects WHERE reference_id IS NOT NULL))
    AND (c.orbiting_body IS NULL OR m.id IS NOT NULL)
)
SELECT * FROM sound
QUALIFY row_number() OVER (PARTITION BY reference_id, close_approach_date_stamp, orbiting_body ORDER BY id DESC) = 1
"""


def merged_body_ids(bodies: DataFrame) -> DataFrame:
    """Per body id, the lowest id with the same name (``body_id``); a body without a name stays alone."""
    lowest = bodies.where(F.col("body").isNotNull()).groupBy("body").agg(F.min("id").alias("lowest"))
    return bodies.join(lowest, "body", "left").groupBy("id").agg(F.min(F.coalesce("lowest", "id")).alias("body_id"))


def judged_approaches(approaches: DataFrame, objects: DataFrame, bodies: DataFrame) -> DataFrame:
    """Approaches moved to their merged body, with ``reasons``: the references that lead nowhere."""
    known = objects.select("reference_id").distinct().withColumn("known", F.lit(True))
    merged = merged_body_ids(bodies).withColumnRenamed("id", "orbiting_body")
    lost_object = F.col("reference_id").isNotNull() & F.col("known").isNull()
    lost_body = F.col("orbiting_body").isNotNull() & F.col("body_id").isNull()
    joined = look_up(approaches, known, "reference_id", "left").join(merged, "orbiting_body", "left")
    reasons = F.array_compact(F.array(F.when(lost_object, "reference_id"), F.when(lost_body, "orbiting_body")))
    return joined.withColumn("reasons", reasons).withColumn("orbiting_body", F.coalesce("body_id", "orbiting_body"))


def kept_approaches(sound: DataFrame, tasks: int) -> DataFrame:
    """Each approach once, found by ``tasks`` tasks that share the approaches of every object."""
    dealt = sound.select(*APPROACH_COLUMNS).repartition(tasks, "reference_id", "close_approach_date_stamp", "orbiting_body")
    return dedupe_approaches_from(dealt)


def repair_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired body and approach tables to a new store and return the approaches.

    Approaches that name a missing object or body go to the store's quarantine.  Of repeated loads the
    row with the highest id stays.
    """
    store = TableStore(spark, f"{run_folder(spark, 'repair-tables')}/tables")
    bodies = read_bodies(spark, data_dir)
    approaches = read_approaches(spark, data_dir)
    judged = judged_approaches(approaches, read_objects(spark, data_dir), bodies)
    orphan = F.size("reasons") > 0
    store.write_bodies(bodies.join(merged_body_ids(bodies).where("id = body_id").select("id"), "id", "left_semi"), 0)
    store.write_quarantine(judged.where(orphan).select(*APPROACH_COLUMNS, "reasons"), 0)
    store.write_approaches(kept_approaches(judged.where(~orphan), task_count(approaches)), 0)
    return store.approaches()
