"""Row-level reports over the stored tables: approach listings and lookups.

Each report has a DataFrame-level function (``*_from``) that takes the tables as
DataFrames, and a job function taking ``(spark, data_dir)`` that reads them.  The
``*_SQL`` constants state the same result in plain SQL over views named after the tables;
tests run them on DuckDB and compare.

Layout notes for large tables: approach times are instants, reported as UTC wall-clock
times independent of the session zone.  The body dimension is broadcast only after its
size is checked; object/approach joins are left to Catalyst and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flyby.functions.params import utc_instant
from flyby.functions.time import utc_wall_clock, utc_year
from flyby.functions.units import km_to_au, km_to_lunar, km_to_miles, kms_to_kmh, kms_to_mph
from flyby.operators.even import look_up, task_count
from flyby.sources.tables import (
    APPROACH_COLUMNS,
    OBJECT_COLUMNS,
    read_approaches,
    read_bodies,
    read_objects,
)


def _bodies(bodies: DataFrame) -> DataFrame:
    return bodies.select(F.col("id").alias("body_id"), "body")


# --- every approach with its object and body -------------------------------------------

ALL_APPROACHES_SQL = """
SELECT n.reference_id, n.neo_name, n.nasa_jpl_url, n.absolute_magnitude_h,
       n.estimated_diameter_min_km, n.estimated_diameter_max_km,
       n.is_potentially_hazardous, n.is_sentry_object,
       timezone('UTC', c.close_approach_date_stamp) AS close_approach_date,
       c.relative_velocity_kms, c.miss_distance_km, o.body
FROM near_earth_objects n
JOIN close_approaches c ON n.reference_id = c.reference_id
JOIN orbiting_bodies o ON c.orbiting_body = o.id
ORDER BY close_approach_date ASC NULLS LAST
"""


def all_approaches_from(objects: DataFrame, approaches: DataFrame, bodies: DataFrame) -> DataFrame:
    """Every approach with its object's current attributes and body name, by time.

    Tasks sort ranges of time and id, so approaches of one time, or of none, are shared among them.
    """
    joined = look_up(approaches, objects, "reference_id").join(
        _bodies(bodies), F.col("orbiting_body") == F.col("body_id"), "inner"
    )
    by_time = F.col("close_approach_date").asc_nulls_last()
    listed = joined.select(
        *OBJECT_COLUMNS,
        utc_wall_clock("close_approach_date_stamp").alias("close_approach_date"),
        "relative_velocity_kms",
        "miss_distance_km",
        "body",
        "id",
    )
    return listed.repartitionByRange(task_count(approaches), by_time, "id").orderBy(by_time, "id").drop("id")


def all_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_approaches_from(
        read_objects(spark, data_dir), read_approaches(spark, data_dir), read_bodies(spark, data_dir)
    )


# --- distinct approaches of hazardous objects ------------------------------------------

HAZARDOUS_APPROACHES_SQL = """
SELECT DISTINCT n.reference_id, n.neo_name, n.absolute_magnitude_h,
       n.estimated_diameter_min_km, n.estimated_diameter_max_km,
       timezone('UTC', c.close_approach_date_stamp) AS close_approach_date_utc,
       c.relative_velocity_kms, c.miss_distance_km
FROM near_earth_objects n
JOIN close_approaches c ON n.reference_id = c.reference_id
WHERE n.is_potentially_hazardous = true
ORDER BY close_approach_date_utc ASC NULLS LAST
"""


def hazardous_approaches_from(objects: DataFrame, approaches: DataFrame) -> DataFrame:
    """Distinct approaches of objects currently flagged hazardous, by time.

    The hazard filter reaches the object scan; rows equal in all eight columns collapse,
    so identical reloads appear once while revised ones stay separate.
    """
    hazardous = objects.where(F.col("is_potentially_hazardous"))
    joined = hazardous.join(approaches, "reference_id", "inner")
    return (
        joined.select(
            "reference_id",
            "neo_name",
            "absolute_magnitude_h",
            "estimated_diameter_min_km",
            "estimated_diameter_max_km",
            utc_wall_clock("close_approach_date_stamp").alias("close_approach_date_utc"),
            "relative_velocity_kms",
            "miss_distance_km",
        )
        .distinct()
        .orderBy(F.col("close_approach_date_utc").asc_nulls_last())
    )


def hazardous_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return hazardous_approaches_from(read_objects(spark, data_dir), read_approaches(spark, data_dir))


FILTER_HAZARDOUS_SQL = "SELECT * FROM near_earth_objects WHERE is_potentially_hazardous = true"


def filter_hazardous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored objects currently flagged potentially hazardous (false and NULL left out)."""
    return read_objects(spark, data_dir).where(F.col("is_potentially_hazardous"))


# --- lookups ----------------------------------------------------------------------------

OBJECT_HISTORY_SQL = """
SELECT c.id, c.reference_id, timezone('UTC', c.close_approach_date_stamp) AS close_approach_date,
       c.relative_velocity_kms, c.miss_distance_km, o.body
FROM close_approaches c JOIN orbiting_bodies o ON c.orbiting_body = o.id
WHERE c.reference_id IN (2000047)
ORDER BY close_approach_date ASC NULLS LAST, c.id
"""


def object_history_from(approaches: DataFrame, bodies: DataFrame, reference_ids) -> DataFrame:
    """All stored approaches of the given objects with body names, in time order."""
    ids = [int(i) for i in reference_ids]
    picked = approaches.where(F.col("reference_id").isin(ids))
    return (
        picked.join(_bodies(bodies), F.col("orbiting_body") == F.col("body_id"), "inner")
        .select(
            "id",
            "reference_id",
            utc_wall_clock("close_approach_date_stamp").alias("close_approach_date"),
            "relative_velocity_kms",
            "miss_distance_km",
            "body",
        )
        .orderBy(F.col("close_approach_date").asc_nulls_last(), "id")
    )


def object_history(spark: SparkSession, data_dir: str, reference_ids=(2000047,)) -> DataFrame:
    return object_history_from(read_approaches(spark, data_dir), read_bodies(spark, data_dir), reference_ids)


APPROACHES_TO_BODY_SQL = """
SELECT c.id, c.reference_id, c.close_approach_date_stamp, c.relative_velocity_kms, c.miss_distance_km
FROM close_approaches c
WHERE c.orbiting_body IN (SELECT id FROM orbiting_bodies WHERE body = 'Mars')
"""


def approaches_to_body_from(approaches: DataFrame, bodies: DataFrame, body: str) -> DataFrame:
    """Stored approaches to the body named exactly ``body``."""
    target = _bodies(bodies.where(F.col("body") == F.lit(body)))
    return approaches.join(target, F.col("orbiting_body") == F.col("body_id"), "left_semi").select(
        "id", "reference_id", "close_approach_date_stamp", "relative_velocity_kms", "miss_distance_km"
    )


def approaches_to_body(spark: SparkSession, data_dir: str, body: str = "Mars") -> DataFrame:
    return approaches_to_body_from(read_approaches(spark, data_dir), read_bodies(spark, data_dir), body)


LATEST_APPROACHES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY close_approach_date_stamp DESC, id) AS INTEGER) AS rank, *
FROM close_approaches
WHERE close_approach_date_stamp >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
  AND close_approach_date_stamp < TIMESTAMPTZ '2023-01-01 00:00:00+00'
ORDER BY rank LIMIT 100
"""


def latest_approaches_from(approaches: DataFrame, start, end, k: int) -> DataFrame:
    """The ``k`` most recent approaches in ``[start, end)``, newest first, ranked.

    A top-k: each task keeps its best ``k`` rows (``TakeOrderedAndProject``), so only
    ``k`` rows per task cross the network; the rank is numbered over those ``k`` rows.
    """
    stamp = F.col("close_approach_date_stamp")
    in_range = approaches.where((stamp >= utc_instant(start)) & (stamp < utc_instant(end)))
    top = in_range.orderBy(stamp.desc(), F.col("id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(stamp.desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), *APPROACH_COLUMNS)


def latest_approaches(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-01-01 00:00:00",
    end: str = "2023-01-01 00:00:00",
    k: int = 100,
) -> DataFrame:
    return latest_approaches_from(read_approaches(spark, data_dir), start, end, k)


CLOSEST_OF_YEAR_SQL = """
SELECT * FROM (
  SELECT CAST(year(timezone('UTC', close_approach_date_stamp)) AS INTEGER) AS year,
         CAST(row_number() OVER (PARTITION BY year(timezone('UTC', close_approach_date_stamp))
                                 ORDER BY miss_distance_km, id) AS INTEGER) AS rank,
         id, reference_id, close_approach_date_stamp, relative_velocity_kms, miss_distance_km, orbiting_body
  FROM close_approaches
  WHERE close_approach_date_stamp IS NOT NULL AND miss_distance_km IS NOT NULL)
WHERE rank <= 10
"""


def closest_of_year_from(approaches: DataFrame, k: int) -> DataFrame:
    """Per UTC year, the ``k`` approaches with the smallest miss distance.

    Years are heavily skewed (most approaches fall in a few years), so the rank filter
    must not send a whole year to one task: Spark plans a partial ``WindowGroupLimit``
    before the shuffle, which keeps at most ``k`` rows per year and task.
    """
    rows = approaches.where(
        F.col("close_approach_date_stamp").isNotNull() & F.col("miss_distance_km").isNotNull()
    ).withColumn("year", utc_year("close_approach_date_stamp"))
    w = Window.partitionBy("year").orderBy("miss_distance_km", "id")
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), *APPROACH_COLUMNS)


def closest_of_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return closest_of_year_from(read_approaches(spark, data_dir), k)


# --- close calls and sentry objects ------------------------------------------------------

CLOSE_CALLS_SQL = """
SELECT d.reference_id, n.neo_name, n.is_potentially_hazardous,
       timezone('UTC', d.close_approach_date_stamp) AS close_approach_date,
       d.orbiting_body, o.body, d.relative_velocity_kms, d.miss_distance_km
FROM (SELECT DISTINCT reference_id, close_approach_date_stamp, orbiting_body,
             relative_velocity_kms, miss_distance_km
      FROM close_approaches WHERE miss_distance_km < 384400) d
LEFT JOIN near_earth_objects n ON d.reference_id = n.reference_id
LEFT JOIN orbiting_bodies o ON d.orbiting_body = o.id
"""


def close_calls_from(
    objects: DataFrame, approaches: DataFrame, bodies: DataFrame, max_km: float
) -> DataFrame:
    """Distinct approaches closer than ``max_km`` with object and body names."""
    near = (
        approaches.where(F.col("miss_distance_km") < F.lit(float(max_km)))
        .select(
            "reference_id",
            "close_approach_date_stamp",
            "orbiting_body",
            "relative_velocity_kms",
            "miss_distance_km",
        )
        .distinct()
    )
    named = near.join(
        objects.select("reference_id", "neo_name", "is_potentially_hazardous"), "reference_id", "left"
    ).join(_bodies(bodies), F.col("orbiting_body") == F.col("body_id"), "left")
    return named.select(
        "reference_id",
        "neo_name",
        "is_potentially_hazardous",
        utc_wall_clock("close_approach_date_stamp").alias("close_approach_date"),
        "orbiting_body",
        "body",
        "relative_velocity_kms",
        "miss_distance_km",
    )


def close_calls(spark: SparkSession, data_dir: str, max_km: float = 384400.0) -> DataFrame:
    return close_calls_from(
        read_objects(spark, data_dir), read_approaches(spark, data_dir), read_bodies(spark, data_dir), max_km
    )


SENTRY_APPROACHES_SQL = """
SELECT DISTINCT n.reference_id, n.neo_name, c.close_approach_date_stamp, c.orbiting_body,
       c.relative_velocity_kms, c.miss_distance_km
FROM near_earth_objects n JOIN close_approaches c ON n.reference_id = c.reference_id
WHERE n.is_sentry_object = true
  AND c.close_approach_date_stamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
"""


def sentry_approaches_from(objects: DataFrame, approaches: DataFrame, now) -> DataFrame:
    """Distinct approaches at or after ``now`` of objects on the impact-monitoring list."""
    sentry = objects.where(F.col("is_sentry_object")).select("reference_id", "neo_name")
    upcoming = approaches.where(F.col("close_approach_date_stamp") >= utc_instant(now))
    return (
        sentry.join(upcoming, "reference_id", "inner")
        .select(
            "reference_id",
            "neo_name",
            "close_approach_date_stamp",
            "orbiting_body",
            "relative_velocity_kms",
            "miss_distance_km",
        )
        .distinct()
    )


def sentry_approaches(spark: SparkSession, data_dir: str, now: str = "2020-01-01 00:00:00") -> DataFrame:
    return sentry_approaches_from(read_objects(spark, data_dir), read_approaches(spark, data_dir), now)


# --- unit standardisation ----------------------------------------------------------------

STANDARDISE_UNITS_SQL = """
SELECT id, miss_distance_km / 149597870.7 AS miss_distance_au, miss_distance_km / 384400 AS miss_distance_ld,
       miss_distance_km / 1.609344 AS miss_distance_mi, relative_velocity_kms * 3600 AS velocity_kmh,
       relative_velocity_kms * 3600 / 1.609344 AS velocity_mph
FROM close_approaches
"""


def standardise_units_from(approaches: DataFrame) -> DataFrame:
    """Miss distance in AU, lunar distances and miles; velocity in km/h and mph."""
    return approaches.select(
        "id",
        km_to_au("miss_distance_km").alias("miss_distance_au"),
        km_to_lunar("miss_distance_km").alias("miss_distance_ld"),
        km_to_miles("miss_distance_km").alias("miss_distance_mi"),
        kms_to_kmh("relative_velocity_kms").alias("velocity_kmh"),
        kms_to_mph("relative_velocity_kms").alias("velocity_mph"),
    )


def standardise_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardise_units_from(read_approaches(spark, data_dir))
