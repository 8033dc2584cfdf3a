"""Which payloads are JSON values and feed documents, and documents of any size. All payloads are made up."""

import json

import pytest
from pyspark.sql import functions as F

from flyby.operators.flatten import checked_entries, valid_approaches
from flyby.sources.feed import is_object, parse_responses, whole_value

FEED = '{"element_count": %s, "near_earth_objects": %s}'
PAYLOADS = [
    None, "", "  ", "null", " { } ", "[ ]", '"{}"', '"null"', "12", "1 2", "1,2", "1],[2", '{"a": 1} x', '{"a": 1}}', "{'a': 1}", "{a: 1}",
    "NaN", '{"a": 1', '{"a": 1}\n\t', "[1,]", "/**/1", FEED % (1, "{}"), FEED % (1.5, "{}"), FEED % ("2.0", "{}"), FEED % ('"1"', "{}"),
    FEED % (1, '{"b": [{}, 3], "a": []}'), FEED % (1, '{"b": null}'), FEED % (1, '{"b": {}}'), FEED % (1, "[]"), FEED % (1, "{}") + ",", "[" + FEED % (1, "{}") + "]",
]


def described(payload):
    """What plain Python makes of a payload: is_json, is_empty, is_object_with_keys, is_feed."""
    try:
        value = json.loads(payload, parse_constant=lambda name: 1 / 0)
    except (TypeError, ValueError, ZeroDivisionError):
        return False, not payload, False, False
    count, lists = (value.get(k) for k in ("element_count", "near_earth_objects")) if isinstance(value, dict) else (None, None)
    is_feed = type(count) in (int, float) and count == int(count) and isinstance(lists, dict) and all(isinstance(x, list) for x in lists.values())
    return True, value is None or value in ({}, []), isinstance(value, dict) and bool(value), is_feed


def test_each_parser_reads_a_payload_once(spark):
    df = spark.createDataFrame(list(enumerate(PAYLOADS)), "response_id long, payload string")
    flags = parse_responses(df)._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "is_feed" in flags and "from_json" not in flags  # they are made from what the parsers below them found
    objects = df.where(is_object(F.col("payload")))
    assert objects.select(whole_value(F.col("payload"))[1].alias("text")).where("text IS NOT NULL").count() == 0


def entry(number, note):
    measure = {"kilometers_per_second": "12.5"}, {"kilometers": str(1000 + number)}
    approach = {"epoch_date_close_approach": 1_700_000_000_000 + number, "relative_velocity": measure[0], "miss_distance": measure[1], "orbiting_body": "Earth"}
    return {
        "neo_reference_id": str(number), "name": f"({number})", "nasa_jpl_url": "x", "absolute_magnitude_h": 20.5, "note": note,
        "estimated_diameter": {"kilometers": {"estimated_diameter_min": 0.1, "estimated_diameter_max": 0.3}},
        "is_potentially_hazardous_asteroid": number % 2 == 0, "is_sentry_object": False, "close_approach_data": [approach] * 2,
    }


@pytest.mark.parametrize("megabytes", [1, 150])
def test_a_large_document_gives_the_rows_of_its_entries_in_small_ones(spark, megabytes):
    """A value of type variant holds at most 128 MB."""
    entries = 50
    small = [(i, 0, FEED % (1, json.dumps({"d": [entry(i, "")]}))) for i in range(entries)]
    text = FEED % (entries, json.dumps({"d": [entry(i, "@") for i in range(entries)]}))
    schema = "response_id long, fetched_at timestamp, start_date date, payload string"
    row = [F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("date").alias("start_date")]
    large = spark.createDataFrame([(0, text)], "response_id long, payload string").select(
        "response_id", *row, F.replace("payload", F.lit("@"), F.repeat(F.lit("long note "), F.lit(megabytes * 100_000 // entries))).alias("payload")
    )
    small = spark.createDataFrame([(i, None, None, p) for i, _, p in small], schema)
    columns = ["reference_id", "close_approach_date_epoch", "miss_distance_km", "is_potentially_hazardous"]
    want, found = (sorted(map(tuple, valid_approaches(df).select(columns).collect())) for df in (small, large))
    assert found == want and len(found) == 2 * entries
    assert large.select(F.octet_length("payload")).first()[0] > megabytes * 1_000_000
    assert checked_entries(large).where("valid").count() == entries
