"""Readers for the stored tables and the raw feed responses.

A data folder holds one Parquet dataset per table: ``near_earth_objects``,
``close_approaches``, ``orbiting_bodies`` and ``feed_responses``.  Each reader declares
the columns it returns, so Catalyst prunes every other column at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBJECT_COLUMNS = [
    "reference_id",
    "neo_name",
    "nasa_jpl_url",
    "absolute_magnitude_h",
    "estimated_diameter_min_km",
    "estimated_diameter_max_km",
    "is_potentially_hazardous",
    "is_sentry_object",
]
APPROACH_COLUMNS = [
    "id",
    "reference_id",
    "close_approach_date_stamp",
    "relative_velocity_kms",
    "miss_distance_km",
    "orbiting_body",
]
BODY_COLUMNS = ["id", "body"]
ORBIT_COLUMNS = [
    "solution_id",
    "reference_id",
    "computed_at",
    "semi_major_axis_au",
    "eccentricity",
    "inclination_deg",
    "earth_moid_au",
]
RESPONSE_COLUMNS = ["response_id", "start_date", "fetched_at", "http_status", "payload"]


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``near_earth_objects``: current state per object, one row per ``reference_id``."""
    return spark.read.parquet(_path(data_dir, "near_earth_objects")).select(*OBJECT_COLUMNS)


def read_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``close_approaches``: every loaded approach, repeated loads included."""
    return spark.read.parquet(_path(data_dir, "close_approaches")).select(*APPROACH_COLUMNS)


def read_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``orbiting_bodies``: the small body dimension (id, name)."""
    return spark.read.parquet(_path(data_dir, "orbiting_bodies")).select(*BODY_COLUMNS)


def read_orbit_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``orbit_solutions``: published orbit solutions, several per object."""
    return spark.read.parquet(_path(data_dir, "orbit_solutions")).select(*ORBIT_COLUMNS)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feed_responses``: raw HTTP responses of the feed service, payloads verbatim."""
    return spark.read.parquet(_path(data_dir, "feed_responses")).select(*RESPONSE_COLUMNS)
