"""Model-style analyses: duplicate-object groups, a size fit, a hazard classifier, clusters
and hazard metrics.

All training runs on Spark: closed-form fits are aggregates, the classifier and the
clustering use Spark ML estimators, which train with distributed passes over the data.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flyby.functions.time import utc_year
from flyby.functions.units import LUNAR_DISTANCE_KM
from flyby.operators import even
from flyby.operators.components import component_groups
from flyby.sources.tables import read_approaches, read_objects, read_orbit_solutions

# --- likely duplicate objects ------------------------------------------------------------


def name_collision_groups_from(objects: DataFrame) -> DataFrame:
    """Objects linked transitively by an equal cleaned name or an equal page link."""
    edges = objects.select(
        F.col("reference_id").alias("node"), F.concat(F.lit("name:"), "neo_name").alias("key")
    ).unionByName(
        objects.select(F.col("reference_id").alias("node"), F.concat(F.lit("url:"), "nasa_jpl_url").alias("key"))
    )
    groups = component_groups(edges)
    return groups.select(F.col("node").alias("reference_id"), "group_id", "group_size")


def name_collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_collision_groups_from(read_objects(spark, data_dir))


# --- size against brightness -------------------------------------------------------------


def diameter_magnitude_fit_from(objects: DataFrame) -> DataFrame:
    """Least-squares fit of log10(max diameter km) on absolute magnitude, with r2 and n.

    The closed form comes from one pass of combinable moments (covariance, variance,
    correlation), so the fit costs a single aggregate.
    """
    rows = objects.where(
        F.col("absolute_magnitude_h").isNotNull()
        & F.col("estimated_diameter_max_km").isNotNull()
        & (F.col("estimated_diameter_max_km") > 0)
    ).select(F.col("absolute_magnitude_h").alias("x"), F.log10("estimated_diameter_max_km").alias("y"))
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    slope = F.col("cxy") / F.col("vx")
    return m.select(
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        (F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
        F.col("n").cast("long").alias("n"),
    )


def diameter_magnitude_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return diameter_magnitude_fit_from(read_objects(spark, data_dir))


# --- per-object approach features --------------------------------------------------------


def object_features(objects: DataFrame, approaches: DataFrame) -> DataFrame:
    """Objects with size, brightness and summary measures of their stored approaches."""
    per_object = approaches.where(F.col("reference_id").isNotNull()).groupBy("reference_id").agg(
        F.min("miss_distance_km").alias("min_miss_km"),
        F.avg("relative_velocity_kms").alias("avg_velocity_kms"),
        F.max("relative_velocity_kms").alias("max_velocity_kms"),
        F.count(F.lit(1)).alias("approach_rows"),
    )
    return objects.join(per_object, "reference_id", "left").select(
        "reference_id",
        "neo_name",
        "is_potentially_hazardous",
        "absolute_magnitude_h",
        "estimated_diameter_max_km",
        F.log10(F.col("estimated_diameter_max_km")).alias("log_diameter"),
        F.log10(F.col("min_miss_km")).alias("log_min_miss"),
        "avg_velocity_kms",
        "max_velocity_kms",
        F.coalesce("approach_rows", F.lit(0)).cast("double").alias("approach_rows"),
    )


FEATURES = ["absolute_magnitude_h", "log_diameter", "log_min_miss", "avg_velocity_kms", "max_velocity_kms", "approach_rows"]


def hazard_classifier_from(objects: DataFrame, approaches: DataFrame, seed: int = 7) -> DataFrame:
    """Train a gradient-boosted tree hazard model on labelled objects and score all objects.

    The flag follows threshold rules on brightness and distance, which trees express
    directly.

    Objects with a known flag are split 80/20 by a hash of their id into training and
    held-out rows; missing features are imputed with training medians.  Every stored
    object gets ``probability`` and ``predicted``; ``held_out`` marks rows not trained on.
    """
    data = object_features(objects, approaches).withColumn(
        "held_out", (F.abs(F.xxhash64("reference_id", F.lit(seed))) % 5) == 0
    ).withColumn("label", F.col("is_potentially_hazardous").cast("double"))
    imputed = [f"{c}_i" for c in FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed),
        ]
    )
    model = pipeline.fit(data.where(F.col("label").isNotNull() & ~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        "reference_id",
        "neo_name",
        "is_potentially_hazardous",
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"),
        "held_out",
    )


def hazard_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return hazard_classifier_from(read_objects(spark, data_dir), read_approaches(spark, data_dir))


def approach_clusters_from(objects: DataFrame, approaches: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """K-means clusters of approaches on log miss distance, velocity and object magnitude.

    Features are standardised so no unit dominates; k-means|| initialisation and Lloyd
    iterations run as distributed passes.  Rows lacking a feature are left out.  The passes keep the
    rows in memory, in even shares that don't grow with the table; a table that is one share stays as read.
    """
    measured = approaches.select("id", "reference_id", "miss_distance_km", "relative_velocity_kms").where(
        F.col("miss_distance_km").isNotNull()
        & (F.col("miss_distance_km") > 0)
        & F.col("relative_velocity_kms").isNotNull()
    )
    magnitudes = objects.select("reference_id", "absolute_magnitude_h").where(F.col("absolute_magnitude_h").isNotNull())
    if approaches.count() <= even.ROWS_PER_TASK:
        joined = measured.join(magnitudes, "reference_id")
    else:
        joined = even.look_up(measured, magnitudes, "reference_id").repartition(even.task_count(approaches), "id")
    rows = joined.withColumn("log_miss_km", F.log10("miss_distance_km"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["log_miss_km", "relative_velocity_kms", "absolute_magnitude_h"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(featuresCol="features", k=k, seed=seed, maxIter=40, predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(rows)
    return model.transform(rows).select(
        "id", "reference_id", "miss_distance_km", "relative_velocity_kms", "absolute_magnitude_h", "cluster"
    )


def approach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approach_clusters_from(read_objects(spark, data_dir), read_approaches(spark, data_dir))


# --- hazard metrics ------------------------------------------------------------------------

# Assumed bulk density of a stony asteroid, kg/m^3, and joules per megaton of TNT.
DENSITY_KG_M3 = 2600.0
JOULES_PER_MEGATON = 4.184e15
# Hazard screening limits: miss distance 0.05 au and absolute magnitude 22.
SCREEN_DISTANCE_KM = 0.05 * 149597870.7
SCREEN_MAGNITUDE = 22.0


def hazard_metrics_from(objects: DataFrame, approaches: DataFrame) -> DataFrame:
    """Per distinct stored approach: size, mass and impact-energy estimates and screening flags.

    * ``mean_diameter_m`` -- mean of the stored diameter range;
    * ``mass_kg`` -- a sphere of that diameter at stony density;
    * ``impact_energy_mt`` -- kinetic energy at the approach velocity, in megatons TNT;
    * ``miss_distance_ld`` -- miss distance in lunar distances;
    * ``within_screen_distance`` / ``bright_enough`` -- the two screening tests behind the
      potentially-hazardous label (miss distance under 0.05 au, magnitude 22 or brighter);
    * ``screened_hazardous`` -- both tests pass, beside the stored flag for comparison.
    """
    return _metric_rows(objects, approaches).select(
        "reference_id",
        "neo_name",
        "close_approach_date_stamp",
        "orbiting_body",
        "mean_diameter_m",
        "mass_kg",
        "impact_energy_mt",
        "miss_distance_ld",
        "within_screen_distance",
        "bright_enough",
        "screened_hazardous",
        "is_potentially_hazardous",
    )


def _metric_rows(objects: DataFrame, approaches: DataFrame) -> DataFrame:
    """Distinct approaches (latest-loaded copy) joined to their objects, with the metrics."""
    distinct = approaches.where(F.col("reference_id").isNotNull()).groupBy(
        "reference_id", "close_approach_date_stamp", "orbiting_body"
    ).agg(F.max_by(F.struct("relative_velocity_kms", "miss_distance_km"), "id").alias("a"))
    joined = distinct.join(objects, "reference_id", "inner")
    d_m = (F.col("estimated_diameter_min_km") + F.col("estimated_diameter_max_km")) / 2 * 1000
    mass = F.lit(DENSITY_KG_M3 * math.pi / 6) * F.pow(d_m, 3)
    v_ms = F.col("a.relative_velocity_kms") * 1000
    energy_mt = F.lit(0.5) * mass * v_ms * v_ms / F.lit(JOULES_PER_MEGATON)
    near = F.col("a.miss_distance_km") < F.lit(SCREEN_DISTANCE_KM)
    bright = F.col("absolute_magnitude_h") <= F.lit(SCREEN_MAGNITUDE)
    return joined.select(
        "reference_id",
        "neo_name",
        "close_approach_date_stamp",
        "orbiting_body",
        "a.relative_velocity_kms",
        "a.miss_distance_km",
        d_m.alias("mean_diameter_m"),
        mass.alias("mass_kg"),
        energy_mt.alias("impact_energy_mt"),
        (F.col("a.miss_distance_km") / F.lit(LUNAR_DISTANCE_KM)).alias("miss_distance_ld"),
        near.alias("within_screen_distance"),
        bright.alias("bright_enough"),
        (near & bright).alias("screened_hazardous"),
        "is_potentially_hazardous",
    )


def hazard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return hazard_metrics_from(read_objects(spark, data_dir), read_approaches(spark, data_dir))


# --- energy ranking ----------------------------------------------------------------------

APPROACH_ENERGY_RANKING_SQL = """
WITH distinct_approaches AS (
  SELECT reference_id, close_approach_date_stamp, orbiting_body,
         arg_max({'v': relative_velocity_kms, 'km': miss_distance_km}, id) AS latest
  FROM close_approaches WHERE reference_id IS NOT NULL
  GROUP BY reference_id, close_approach_date_stamp, orbiting_body),
metrics AS (
  SELECT a.reference_id, n.neo_name, a.close_approach_date_stamp, a.orbiting_body,
         (n.estimated_diameter_min_km + n.estimated_diameter_max_km) / 2 * 1000 AS d_m,
         a.latest.v AS v, a.latest.km AS km, n.is_potentially_hazardous
  FROM distinct_approaches a JOIN near_earth_objects n USING (reference_id)),
energy AS (
  SELECT *, 0.5 * (2600.0 * pi() / 6 * pow(d_m, 3)) * (v * 1000) * (v * 1000) / 4.184e15 AS e
  FROM metrics)
SELECT * FROM (
  SELECT CAST(year(timezone('UTC', close_approach_date_stamp)) AS INTEGER) AS year,
         CAST(row_number() OVER (PARTITION BY year(timezone('UTC', close_approach_date_stamp))
              ORDER BY e DESC, reference_id, close_approach_date_stamp, orbiting_body NULLS LAST) AS INTEGER) AS rank,
         reference_id, neo_name, close_approach_date_stamp, orbiting_body,
         d_m AS mean_diameter_m, v AS relative_velocity_kms, km AS miss_distance_km,
         e AS impact_energy_mt, is_potentially_hazardous
  FROM energy WHERE e IS NOT NULL AND close_approach_date_stamp IS NOT NULL)
WHERE rank <= 10
"""


def approach_energy_ranking_from(objects: DataFrame, approaches: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC year, the ``k`` distinct stored approaches with the largest impact energy.

    Energies come from :func:`hazard_metrics_from` (latest-loaded copy of each approach,
    the object's current size).  Approaches without a size or velocity have no energy and
    are not ranked.  Ties are broken by object, time and body (unknown body last).  The rank filter runs as a
    partial per-task limit before the shuffle, so a year holding most approaches is cut to
    ``k`` rows per task first.
    """
    metrics = _metric_rows(objects, approaches)
    rows = metrics.where(
        F.col("impact_energy_mt").isNotNull() & F.col("close_approach_date_stamp").isNotNull()
    ).withColumn("year", utc_year("close_approach_date_stamp"))
    w = Window.partitionBy("year").orderBy(
        F.col("impact_energy_mt").desc(), "reference_id", "close_approach_date_stamp",
        F.col("orbiting_body").asc_nulls_last(),
    )
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("year").cast("int").alias("year"),
        F.col("rank").cast("int").alias("rank"),
        "reference_id",
        "neo_name",
        "close_approach_date_stamp",
        "orbiting_body",
        "mean_diameter_m",
        "relative_velocity_kms",
        "miss_distance_km",
        "impact_energy_mt",
        "is_potentially_hazardous",
    )


def approach_energy_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return approach_energy_ranking_from(read_objects(spark, data_dir), read_approaches(spark, data_dir), k)


# --- orbits --------------------------------------------------------------------------------

# Limits of the hazard definition: orbit distance in astronomical units, and magnitude.
HAZARD_MOID_AU = 0.05
HAZARD_MAGNITUDE = 22.0

ORBIT_HAZARD_METRICS_SQL = """
WITH latest AS (
  SELECT * FROM orbit_solutions WHERE computed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reference_id ORDER BY computed_at DESC, solution_id DESC) = 1
), judged AS (
  SELECT n.reference_id, l.solution_id, l.earth_moid_au,
         l.semi_major_axis_au * (1 - l.eccentricity) AS perihelion_au,
         l.semi_major_axis_au * (1 + l.eccentricity) AS aphelion_au,
         l.earth_moid_au <= 0.05 AND n.absolute_magnitude_h <= 22 AS expected_hazardous,
         n.is_potentially_hazardous
  FROM near_earth_objects n LEFT JOIN latest l USING (reference_id)
)
SELECT reference_id, solution_id, earth_moid_au, perihelion_au, aphelion_au, expected_hazardous,
       expected_hazardous = is_potentially_hazardous AS flag_agrees
FROM judged
"""


def orbit_hazard_metrics_from(objects: DataFrame, solutions: DataFrame) -> DataFrame:
    """Per stored object the orbit of its latest solution, and whether its hazard flag fits.

    The latest solution is the one computed last, ties going to the highest id.  An object is
    expected to be hazardous when its orbit comes close to Earth's and it is bright enough; one
    known value beyond its limit rules that out, otherwise a missing one leaves it open.
    """
    orbit = ["solution_id", "earth_moid_au", "semi_major_axis_au", "eccentricity"]
    dated = solutions.where("computed_at IS NOT NULL AND reference_id IS NOT NULL")
    latest = dated.groupBy("reference_id").agg(F.max_by(F.struct(*orbit), F.struct("computed_at", "solution_id")).alias("orbit"))
    axis, eccentricity = F.col("orbit.semi_major_axis_au"), F.col("orbit.eccentricity")
    close = F.col("orbit.earth_moid_au") <= HAZARD_MOID_AU
    expected = close & (F.col("absolute_magnitude_h") <= HAZARD_MAGNITUDE)
    return objects.join(latest, "reference_id", "left").select(
        "reference_id",
        "orbit.solution_id",
        "orbit.earth_moid_au",
        (axis * (1 - eccentricity)).alias("perihelion_au"),
        (axis * (1 + eccentricity)).alias("aphelion_au"),
        expected.alias("expected_hazardous"),
        (expected == F.col("is_potentially_hazardous")).alias("flag_agrees"),
    )


def orbit_hazard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orbit distances of every stored object, and a check of its hazard flag against them."""
    return orbit_hazard_metrics_from(read_objects(spark, data_dir), read_orbit_solutions(spark, data_dir))
