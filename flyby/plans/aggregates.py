"""Aggregations over the stored tables: counts, per-object picks, gaps and histograms.

Approaches are stored once per load, so the same approach usually occurs several times.
"Distinct approaches" are distinct ``(reference_id, close_approach_date_stamp,
orbiting_body)`` with NULLs equal; they are counted by grouping on the triple first (a
partial, map-side-combined aggregate) and counting groups second, never by collecting.

One object holds a large share of all approaches.  Every per-object pick below is an
aggregate (``min_by``/``max_by`` over a struct), which Spark combines map-side, so the hot
object never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flyby.functions.params import utc_instant
from flyby.functions.time import utc_date, utc_year
from flyby.sources.tables import read_approaches, read_bodies, read_objects

APPROACH_KEY = ["reference_id", "close_approach_date_stamp", "orbiting_body"]


def _hazardous_ids(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("is_potentially_hazardous")).select("reference_id").distinct()


def _with_hazard_flag(df: DataFrame, objects: DataFrame) -> DataFrame:
    flags = _hazardous_ids(objects).withColumn("hazardous_object", F.lit(True))
    return df.join(flags, "reference_id", "left").withColumn(
        "hazardous_object", F.coalesce("hazardous_object", F.lit(False))
    )


# --- per body -----------------------------------------------------------------------------

APPROACH_STATS_BY_BODY_SQL = """
SELECT o.body, count(*) AS approaches, count(DISTINCT c.reference_id) AS objects,
       min(c.miss_distance_km) AS min_miss_distance_km,
       avg(c.relative_velocity_kms) AS avg_relative_velocity_kms,
       max(c.relative_velocity_kms) AS max_relative_velocity_kms
FROM close_approaches c JOIN orbiting_bodies o ON c.orbiting_body = o.id
GROUP BY o.body
"""


def approach_stats_by_body_from(approaches: DataFrame, bodies: DataFrame) -> DataFrame:
    b = bodies.select(F.col("id").alias("body_id"), "body")
    return (
        approaches.join(b, F.col("orbiting_body") == F.col("body_id"), "inner")
        .groupBy("body")
        .agg(
            F.count(F.lit(1)).alias("approaches"),
            F.count_distinct("reference_id").alias("objects"),
            F.min("miss_distance_km").alias("min_miss_distance_km"),
            F.avg("relative_velocity_kms").alias("avg_relative_velocity_kms"),
            F.max("relative_velocity_kms").alias("max_relative_velocity_kms"),
        )
    )


def approach_stats_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return approach_stats_by_body_from(read_approaches(spark, data_dir), read_bodies(spark, data_dir))


# --- per year and per day ------------------------------------------------------------------

YEARLY_APPROACH_COUNTS_SQL = """
WITH c AS (SELECT *, CAST(year(timezone('UTC', close_approach_date_stamp)) AS INTEGER) AS year
           FROM close_approaches WHERE close_approach_date_stamp IS NOT NULL),
t AS (SELECT DISTINCT year, reference_id, close_approach_date_stamp, orbiting_body FROM c)
SELECT y.year, y.row_count, d.distinct_approaches, y.objects, y.hazardous_objects
FROM (SELECT year, count(*) AS row_count, count(DISTINCT reference_id) AS objects,
             count(DISTINCT CASE WHEN reference_id IN (SELECT reference_id FROM near_earth_objects
                                                       WHERE is_potentially_hazardous)
                                 THEN reference_id END) AS hazardous_objects
      FROM c GROUP BY year) y
JOIN (SELECT year, count(*) AS distinct_approaches FROM t GROUP BY year) d USING (year)
"""


def yearly_approach_counts_from(approaches: DataFrame, objects: DataFrame) -> DataFrame:
    rows = approaches.where(F.col("close_approach_date_stamp").isNotNull()).withColumn(
        "year", utc_year("close_approach_date_stamp")
    )
    per_approach = rows.groupBy("year", *APPROACH_KEY).agg(F.count(F.lit(1)).alias("rows"))
    per_object = per_approach.groupBy("year", "reference_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("approaches")
    )
    flagged = _with_hazard_flag(per_object, objects)
    return flagged.groupBy("year").agg(
        F.sum("rows").alias("row_count"),
        F.sum("approaches").alias("distinct_approaches"),
        F.count("reference_id").alias("objects"),
        F.count(F.when(F.col("hazardous_object"), F.col("reference_id"))).alias("hazardous_objects"),
    )


def yearly_approach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_approach_counts_from(read_approaches(spark, data_dir), read_objects(spark, data_dir))


DAILY_APPROACH_COUNTS_SQL = """
WITH t AS (
  SELECT CAST(timezone('UTC', close_approach_date_stamp) AS DATE) AS day, reference_id,
         close_approach_date_stamp, orbiting_body, min(miss_distance_km) AS m
  FROM close_approaches WHERE close_approach_date_stamp IS NOT NULL
  GROUP BY ALL)
SELECT day, count(*) AS approaches,
       count(*) FILTER (WHERE reference_id IN (SELECT reference_id FROM near_earth_objects
                                               WHERE is_potentially_hazardous)) AS hazardous,
       min(m) AS min_miss_distance_km
FROM t GROUP BY day
"""


def daily_approach_counts_from(approaches: DataFrame, objects: DataFrame) -> DataFrame:
    rows = approaches.where(F.col("close_approach_date_stamp").isNotNull()).withColumn(
        "day", utc_date("close_approach_date_stamp")
    )
    per_approach = rows.groupBy("day", *APPROACH_KEY).agg(F.min("miss_distance_km").alias("m"))
    flagged = _with_hazard_flag(per_approach, objects)
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("approaches"),
        F.count(F.when(F.col("hazardous_object"), F.lit(1))).alias("hazardous"),
        F.min("m").alias("min_miss_distance_km"),
    )


def daily_approach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_approach_counts_from(read_approaches(spark, data_dir), read_objects(spark, data_dir))


BUSIEST_DAYS_SQL = """
WITH t AS (SELECT DISTINCT CAST(timezone('UTC', close_approach_date_stamp) AS DATE) AS day,
                  reference_id, close_approach_date_stamp, orbiting_body
           FROM close_approaches WHERE close_approach_date_stamp IS NOT NULL),
d AS (SELECT day, count(*) AS approaches FROM t GROUP BY day)
SELECT CAST(row_number() OVER (ORDER BY approaches DESC, day) AS INTEGER) AS rank, day, approaches
FROM d ORDER BY rank LIMIT 10
"""


def busiest_days_from(approaches: DataFrame, k: int) -> DataFrame:
    rows = approaches.where(F.col("close_approach_date_stamp").isNotNull()).withColumn(
        "day", utc_date("close_approach_date_stamp")
    )
    per_day = rows.select("day", *APPROACH_KEY).distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("approaches")
    )
    order = [F.col("approaches").desc(), F.col("day").asc()]
    top = per_day.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "day", "approaches")


def busiest_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return busiest_days_from(read_approaches(spark, data_dir), k)


# --- per object ---------------------------------------------------------------------------

CLOSEST_APPROACH_PER_OBJECT_SQL = """
SELECT c.reference_id, n.neo_name, c.id, c.close_approach_date_stamp, c.miss_distance_km, c.relative_velocity_kms
FROM (SELECT *, row_number() OVER (PARTITION BY reference_id
                 ORDER BY miss_distance_km, close_approach_date_stamp NULLS LAST, id) AS rn
      FROM close_approaches WHERE reference_id IS NOT NULL AND miss_distance_km IS NOT NULL) c
LEFT JOIN near_earth_objects n ON c.reference_id = n.reference_id
WHERE c.rn = 1
"""


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def closest_approach_per_object_from(approaches: DataFrame, objects: DataFrame) -> DataFrame:
    rows = approaches.where(F.col("reference_id").isNotNull() & F.col("miss_distance_km").isNotNull())
    key = F.struct(F.col("miss_distance_km"), *_nulls_last("close_approach_date_stamp"), F.col("id"))
    picked = rows.groupBy("reference_id").agg(
        F.min_by(
            F.struct("id", "close_approach_date_stamp", "miss_distance_km", "relative_velocity_kms"), key
        ).alias("p")
    )
    return picked.join(objects.select("reference_id", "neo_name"), "reference_id", "left").select(
        "reference_id",
        "neo_name",
        "p.id",
        "p.close_approach_date_stamp",
        "p.miss_distance_km",
        "p.relative_velocity_kms",
    )


def closest_approach_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    return closest_approach_per_object_from(read_approaches(spark, data_dir), read_objects(spark, data_dir))


NEXT_APPROACH_AFTER_SQL = """
SELECT reference_id, id, close_approach_date_stamp, miss_distance_km,
       CAST(floor((epoch_us(close_approach_date_stamp) - epoch_us(TIMESTAMPTZ '2020-01-01 00:00:00+00'))
                  / 86400000000.0) AS INTEGER) AS days_until
FROM (SELECT *, row_number() OVER (PARTITION BY reference_id ORDER BY close_approach_date_stamp, id) AS rn
      FROM close_approaches
      WHERE reference_id IS NOT NULL AND close_approach_date_stamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00')
WHERE rn = 1
"""


def next_approach_after_from(approaches: DataFrame, t) -> DataFrame:
    start = utc_instant(t)
    rows = approaches.where(F.col("reference_id").isNotNull() & (F.col("close_approach_date_stamp") >= start))
    picked = rows.groupBy("reference_id").agg(
        F.min_by(
            F.struct("id", "close_approach_date_stamp", "miss_distance_km"),
            F.struct("close_approach_date_stamp", "id"),
        ).alias("p")
    )
    micros = F.unix_micros(F.col("p.close_approach_date_stamp")) - F.unix_micros(start)
    return picked.select(
        "reference_id",
        "p.id",
        "p.close_approach_date_stamp",
        "p.miss_distance_km",
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_until"),
    )


def next_approach_after(spark: SparkSession, data_dir: str, t: str = "2020-01-01 00:00:00") -> DataFrame:
    return next_approach_after_from(read_approaches(spark, data_dir), t)


DUPLICATE_APPROACH_GROUPS_SQL = """
SELECT reference_id, close_approach_date_stamp, orbiting_body, count(*) AS copies,
       min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT (relative_velocity_kms, miss_distance_km)) AS versions,
       max(relative_velocity_kms) - min(relative_velocity_kms) AS velocity_spread
FROM close_approaches
GROUP BY reference_id, close_approach_date_stamp, orbiting_body
HAVING count(*) >= 2
"""


def duplicate_approach_groups_from(approaches: DataFrame) -> DataFrame:
    """Approaches stored more than once, with copy counts and how far copies disagree.

    Two aggregation levels (per version, then per approach) keep the distinct count a
    combinable aggregate.
    """
    per_version = approaches.groupBy(*APPROACH_KEY, "relative_velocity_kms", "miss_distance_km").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")
    )
    groups = per_version.groupBy(*APPROACH_KEY).agg(
        F.sum("n").alias("copies"),
        F.min("lo").alias("first_id"),
        F.max("hi").alias("last_id"),
        F.count(F.lit(1)).alias("versions"),
        (F.max("relative_velocity_kms") - F.min("relative_velocity_kms")).alias("velocity_spread"),
    )
    return groups.where(F.col("copies") >= 2)


def duplicate_approach_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_approach_groups_from(read_approaches(spark, data_dir))


OBJECTS_WITHOUT_APPROACHES_SQL = """
SELECT * FROM near_earth_objects n
WHERE NOT EXISTS (SELECT 1 FROM close_approaches c WHERE c.reference_id = n.reference_id)
"""


def objects_without_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = read_objects(spark, data_dir)
    refs = read_approaches(spark, data_dir).where(F.col("reference_id").isNotNull()).select("reference_id")
    return objects.join(refs, "reference_id", "left_anti")


TOP_OBJECTS_BY_APPROACHES_SQL = """
WITH c AS (SELECT reference_id, count(*) AS approaches,
                  count(DISTINCT close_approach_date_stamp) AS distinct_times
           FROM close_approaches WHERE reference_id IS NOT NULL GROUP BY reference_id)
SELECT CAST(row_number() OVER (ORDER BY c.approaches DESC, c.reference_id) AS INTEGER) AS rank,
       c.reference_id, n.neo_name, c.approaches, c.distinct_times
FROM c LEFT JOIN near_earth_objects n ON c.reference_id = n.reference_id
ORDER BY rank LIMIT 20
"""


def top_objects_by_approaches_from(approaches: DataFrame, objects: DataFrame, k: int) -> DataFrame:
    per_object = (
        approaches.where(F.col("reference_id").isNotNull())
        .groupBy("reference_id")
        .agg(
            F.count(F.lit(1)).alias("approaches"),
            F.count_distinct("close_approach_date_stamp").alias("distinct_times"),
        )
    )
    order = [F.col("approaches").desc(), F.col("reference_id").asc()]
    top = per_object.orderBy(*order).limit(k)
    named = top.join(objects.select("reference_id", "neo_name"), "reference_id", "left")
    return named.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "reference_id",
        "neo_name",
        "approaches",
        "distinct_times",
    )


def top_objects_by_approaches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return top_objects_by_approaches_from(read_approaches(spark, data_dir), read_objects(spark, data_dir), k)


APPROACH_GAPS_SQL = """
WITH d AS (SELECT DISTINCT reference_id, close_approach_date_stamp AS s FROM close_approaches
           WHERE reference_id IS NOT NULL AND close_approach_date_stamp IS NOT NULL),
g AS (SELECT reference_id, lag(s) OVER (PARTITION BY reference_id ORDER BY s) AS prev_stamp, s AS next_stamp FROM d)
SELECT reference_id, prev_stamp, next_stamp,
       (epoch_us(next_stamp) - epoch_us(prev_stamp)) / 1e6 / 86400 AS gap_days
FROM g WHERE prev_stamp IS NOT NULL
"""


def approach_gaps_from(approaches: DataFrame) -> DataFrame:
    """Time between consecutive distinct approach times of each object.

    A window over all times of an object would put the hot object in one task, so times
    are bucketed by UTC year: consecutive pairs inside a year come from a window over
    ``(reference_id, year)``, and the pair that crosses into a year links its first time
    to the last time of the object's previous non-empty year (a window over the few
    per-year summaries of each object).
    """
    times = (
        approaches.where(F.col("reference_id").isNotNull() & F.col("close_approach_date_stamp").isNotNull())
        .select("reference_id", F.col("close_approach_date_stamp").alias("s"))
        .distinct()
        .withColumn("y", utc_year("s"))
    )
    inner = times.withColumn("prev_stamp", F.lag("s").over(Window.partitionBy("reference_id", "y").orderBy("s")))
    years = times.groupBy("reference_id", "y").agg(F.min("s").alias("first_s"), F.max("s").alias("last_s"))
    crossing = years.select(
        "reference_id",
        "y",
        F.col("first_s").alias("s"),
        F.lag("last_s").over(Window.partitionBy("reference_id").orderBy("y")).alias("prev_year_last"),
    )
    linked = inner.join(crossing, ["reference_id", "y", "s"], "left").select(
        "reference_id",
        F.coalesce("prev_stamp", "prev_year_last").alias("prev_stamp"),
        F.col("s").alias("next_stamp"),
    )
    gap = (F.unix_micros("next_stamp") - F.unix_micros("prev_stamp")) / F.lit(1e6) / F.lit(86400.0)
    return linked.where(F.col("prev_stamp").isNotNull()).select(
        "reference_id", "prev_stamp", "next_stamp", gap.alias("gap_days")
    )


def approach_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return approach_gaps_from(read_approaches(spark, data_dir))


# --- histograms and classes ------------------------------------------------------------

VELOCITY_HISTOGRAM_SQL = """
WITH b AS (SELECT floor(relative_velocity_kms / 5) * 5 AS bin_start, * FROM close_approaches
           WHERE relative_velocity_kms IS NOT NULL)
SELECT bin_start, count(*) AS approach_rows,
       count(DISTINCT (reference_id, close_approach_date_stamp, orbiting_body)) AS distinct_approaches
FROM b GROUP BY bin_start
"""


def velocity_histogram_from(approaches: DataFrame) -> DataFrame:
    rows = approaches.where(F.col("relative_velocity_kms").isNotNull()).withColumn(
        "bin_start", (F.floor(F.col("relative_velocity_kms") / 5) * 5).cast("double")
    )
    per_approach = rows.groupBy("bin_start", *APPROACH_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_approach.groupBy("bin_start").agg(
        F.sum("n").alias("approach_rows"), F.count(F.lit(1)).alias("distinct_approaches")
    )


def velocity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_histogram_from(read_approaches(spark, data_dir))


SIZE_CLASS_COUNTS_SQL = """
SELECT CASE WHEN estimated_diameter_max_km IS NULL THEN 'unknown'
            WHEN estimated_diameter_max_km < 0.05 THEN 'under_50m'
            WHEN estimated_diameter_max_km < 0.14 THEN '50m_to_140m'
            WHEN estimated_diameter_max_km < 1 THEN '140m_to_1km'
            ELSE '1km_plus' END AS size_class,
       count(*) AS objects,
       count(*) FILTER (WHERE is_potentially_hazardous) AS hazardous,
       count(*) FILTER (WHERE is_sentry_object) AS sentry,
       avg(absolute_magnitude_h) AS avg_magnitude
FROM near_earth_objects GROUP BY 1
"""


def size_class(d: Column) -> Column:
    """Diameter class of a maximum diameter in km."""
    return (
        F.when(d.isNull(), "unknown")
        .when(d < 0.05, "under_50m")
        .when(d < 0.14, "50m_to_140m")
        .when(d < 1.0, "140m_to_1km")
        .otherwise("1km_plus")
    )


def size_class_counts_from(objects: DataFrame) -> DataFrame:
    return (
        objects.withColumn("size_class", size_class(F.col("estimated_diameter_max_km")))
        .groupBy("size_class")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.count(F.when(F.col("is_potentially_hazardous"), F.lit(1))).alias("hazardous"),
            F.count(F.when(F.col("is_sentry_object"), F.lit(1))).alias("sentry"),
            F.avg("absolute_magnitude_h").alias("avg_magnitude"),
        )
    )


def size_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_class_counts_from(read_objects(spark, data_dir))


ROLLING_HAZARD_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT reference_id, close_approach_date_stamp, orbiting_body FROM close_approaches
           WHERE close_approach_date_stamp IS NOT NULL
             AND reference_id IN (SELECT reference_id FROM near_earth_objects WHERE is_potentially_hazardous)),
d AS (SELECT CAST(timezone('UTC', close_approach_date_stamp) AS DATE) AS day, count(*) AS daily FROM t GROUP BY 1),
r AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT r.day, coalesce(d.daily, 0) AS daily FROM r LEFT JOIN d USING (day))
SELECT day, daily, CAST(sum(daily) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM f
"""


def rolling_hazard_counts_from(approaches: DataFrame, objects: DataFrame) -> DataFrame:
    """Daily distinct hazardous approaches and their seven-day running sum.

    Each day's count is sent to the seven days it contributes to and summed there, a
    distributed alternative to one global window.  Days without approaches are filled
    from a generated calendar of the covered range (at most a few hundred thousand days).
    """
    hazardous = _hazardous_ids(objects)
    distinct = (
        approaches.where(F.col("close_approach_date_stamp").isNotNull())
        .join(hazardous, "reference_id", "left_semi")
        .select(*APPROACH_KEY)
        .distinct()
    )
    daily = distinct.groupBy(utc_date("close_approach_date_stamp").alias("day")).agg(
        F.count(F.lit(1)).alias("daily")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"), F.col("daily").alias("part")
    )
    rolling = spread.groupBy("day").agg(F.sum("part").alias("rolling_7d"))
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return (
        calendar.join(daily, "day", "left")
        .join(rolling, "day", "left")
        .select(
            "day",
            F.coalesce("daily", F.lit(0)).cast("long").alias("daily"),
            F.coalesce("rolling_7d", F.lit(0)).cast("long").alias("rolling_7d"),
        )
    )


def rolling_hazard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_hazard_counts_from(read_approaches(spark, data_dir), read_objects(spark, data_dir))


# --- names ---------------------------------------------------------------------------------

NAME_COLLISIONS_SQL = """
SELECT neo_name, count(DISTINCT reference_id) AS objects, list_sort(list(DISTINCT reference_id)) AS reference_ids
FROM near_earth_objects WHERE neo_name IS NOT NULL
GROUP BY neo_name HAVING count(DISTINCT reference_id) >= 2
"""


def name_collisions_from(objects: DataFrame) -> DataFrame:
    """Cleaned names held by two or more objects, with the sorted ids holding them.

    Groups are counted first and only colliding names collect their ids, so the id lists
    are built for the (small) collision groups only.
    """
    named = objects.where(F.col("neo_name").isNotNull()).select("neo_name", "reference_id").distinct()
    counts = named.groupBy("neo_name").agg(F.count(F.lit(1)).alias("objects")).where(F.col("objects") >= 2)
    return (
        named.join(counts, "neo_name", "left_semi")
        .groupBy("neo_name")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.array_sort(F.collect_list("reference_id")).alias("reference_ids"),
        )
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_collisions_from(read_objects(spark, data_dir))
