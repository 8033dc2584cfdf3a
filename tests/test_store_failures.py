import json

import pytest
from pyspark.sql import functions as F

from flyby.plans.sketches import distinct_objects_approx_from
from flyby.session import run_folder
from flyby.sources import feed
from flyby.sources.store import TableStore, stored_order
from flyby.sources.tables import APPROACH_COLUMNS, read_approaches, read_bodies, read_objects


def failing(df, column):
    """``df`` whose rows can't be computed, as when executors are lost for good midway."""
    return df.withColumn(column, F.raise_error(F.lit("lost")).cast(df.schema[column].dataType))


def test_a_failed_write_leaves_every_table_as_it_was(spark, sf0001):
    store = TableStore(spark, run_folder(spark, "failures"))
    objects, approaches, bodies = (read(spark, sf0001) for read in (read_objects, read_approaches, read_bodies))
    store.seed(objects, approaches, bodies)
    before = [df.count() for df in (store.objects(), store.approaches(), store.bodies())]
    with pytest.raises(Exception, match="lost"):
        store.write_objects(failing(objects, "neo_name").withColumn("_order", stored_order()), 1)
    with pytest.raises(Exception, match="lost"):
        store.write_approaches(failing(approaches, "miss_distance_km"), 1)
    with pytest.raises(Exception, match="lost"):
        store.write_bodies(failing(bodies, "body"), 1)
    assert [df.count() for df in (store.objects(), store.approaches(), store.bodies())] == before
    store.write_approaches(approaches.limit(5), 1)
    assert store.approaches().count() == before[1] + 5


def test_many_tasks_write_the_approaches_of_one_year(spark):
    rows = spark.range(200_000).select(
        "id", (F.col("id") % 50).alias("reference_id"),
        F.timestamp_seconds(F.lit(1_680_000_000) + F.col("id")).alias("close_approach_date_stamp"),
        F.rand(1).alias("relative_velocity_kms"), F.rand(2).alias("miss_distance_km"), F.lit(1).alias("orbiting_body"),
    ).select(*APPROACH_COLUMNS)
    store = TableStore(spark, run_folder(spark, "one-year"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        store.write_approaches(rows, 1)
        store.write_approaches(rows.where("id < 150000"), 1)  # a retry replaces the folder
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert store.approaches().count() == 150_000
    assert store.approaches().select(F.input_file_name()).distinct().count() > 2


def test_repeated_keys_keep_the_last_value_and_blank_texts_are_no_json(spark):
    entry = '{"id": "1", "id": "2"}'
    document = f'{{"element_count": 1, "near_earth_objects": {{"2023-01-01": [{entry}]}}}}'
    rows = [(i, p) for i, p in enumerate([document, "", "  ", "\n", None])]
    parsed = feed.parse_responses(spark.createDataFrame(rows, "response_id long, payload string"))
    found = {r["response_id"]: r for r in parsed.withColumn("neo", F.to_json("neo")).collect()}
    assert found[0]["is_feed"] and json.loads(found[0]["neo"]) == {"2023-01-01": [{"id": "2"}]}
    assert [found[i]["is_json"] for i in range(1, 5)] == [False] * 4
    assert [found[i]["is_empty"] for i in range(1, 5)] == [True, False, False, True]


def test_distinct_objects_are_exact_when_few_and_close_when_many(spark):
    rows = spark.range(300_000).select(
        F.when(F.col("id") < 5000, F.lit(86400)).otherwise(86400 * 800).cast("timestamp").alias("close_approach_date_stamp"),
        F.when(F.col("id") < 5000, F.col("id") % 99).otherwise(F.col("id")).alias("reference_id"),
    )
    found = {r["year"]: r["objects"] for r in distinct_objects_approx_from(rows).collect()}
    assert found[1970] == 99
    assert found[1972] == pytest.approx(295_000, rel=0.05)
