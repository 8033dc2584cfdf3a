"""Unnesting, typing and validating feed documents.

Document order -- response by ``fetched_at`` then ``response_id``, then the date key's
position in the payload text (``key_pos``), the entry's position in its list
(``object_pos``) and the approach's position in ``close_approach_data``
(``approach_pos``) -- is carried as data, because "last entry wins" upserts and
first-seen ids depend on it.  All positions are 0-based.

Validation rules of an object entry (every field required, JSON null fails):

* ``neo_reference_id``: a string of ASCII digits or a JSON integer;
* ``name``, ``nasa_jpl_url``: strings;
* ``absolute_magnitude_h``, ``estimated_diameter.kilometers.estimated_diameter_min`` and
  ``..._max``: numbers, or strings holding a decimal number;
* ``is_potentially_hazardous_asteroid``, ``is_sentry_object``: booleans;
* ``close_approach_data``: a list.

Rules of an approach: ``epoch_date_close_approach`` is an integer;
``relative_velocity.kilometers_per_second`` and ``miss_distance.kilometers`` are numbers
or decimal strings; ``orbiting_body`` is a string.  Failing fields are reported by their
last path segment.  Nothing is range-checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flyby.functions import json_types as J
from flyby.functions.names import clean_name
from flyby.sources.feed import parse_responses

OBJECT_FIELDS = [
    "reference_id",
    "neo_name",
    "nasa_jpl_url",
    "absolute_magnitude_h",
    "estimated_diameter_min_km",
    "estimated_diameter_max_km",
    "is_potentially_hazardous",
    "is_sentry_object",
]
ENTRY_ORDER = ["fetched_at", "response_id", "key_pos", "object_pos"]
APPROACH_ORDER = ENTRY_ORDER + ["approach_pos"]

_KM = "$.estimated_diameter.kilometers"


def entry_order() -> Column:
    """Sort key of an object entry in document order."""
    return F.struct(*[F.col(c) for c in ENTRY_ORDER])


def approach_order() -> Column:
    """Sort key of an approach in document order."""
    return F.struct(*[F.col(c) for c in APPROACH_ORDER])


def explode_entries(responses: DataFrame) -> DataFrame:
    """One row per object entry of every feed document, unvalidated.

    ``responses`` may be raw or already parsed by :func:`parse_responses`.

    Columns: the response columns (response_id, fetched_at, start_date), date_key,
    key_pos, object_pos and the entry as ``VARIANT``.
    """
    parsed = responses if "neo" in responses.columns else parse_responses(responses)
    # ``neo`` is NULL for anything but a feed document, and exploding a NULL list gives no rows.  A
    # filter on ``is_feed``, or the one that Spark derives from a plain explode, would be pushed below
    # the parser and parse every payload a second time.
    by_key = parsed.select(
        "response_id",
        "fetched_at",
        "start_date",
        F.posexplode_outer("neo").alias("key_pos", "date_key", "entries"),
    )
    return by_key.select(
        "response_id",
        "fetched_at",
        "start_date",
        "date_key",
        "key_pos",
        F.posexplode("entries").alias("object_pos", "entry"),
    )


def explode_feed(responses: DataFrame) -> DataFrame:
    """One row per list entry: response_id, date_key, key_pos, object_pos, neo_reference_id."""
    e = explode_entries(responses)
    return e.select(
        "response_id",
        "date_key",
        "key_pos",
        "object_pos",
        F.when(J.is_string(F.col("entry"), "$.neo_reference_id"),
               F.try_variant_get("entry", "$.neo_reference_id", "string")).alias("neo_reference_id"),
    )


def object_checks(entry: Column) -> list[tuple[str, Column]]:
    return [
        ("neo_reference_id", J.is_digit_string_or_integer(entry, "$.neo_reference_id")),
        ("name", J.is_string(entry, "$.name")),
        ("nasa_jpl_url", J.is_string(entry, "$.nasa_jpl_url")),
        ("absolute_magnitude_h", J.is_decimal(entry, "$.absolute_magnitude_h")),
        ("estimated_diameter_min", J.is_decimal(entry, f"{_KM}.estimated_diameter_min")),
        ("estimated_diameter_max", J.is_decimal(entry, f"{_KM}.estimated_diameter_max")),
        ("is_potentially_hazardous_asteroid", J.is_boolean(entry, "$.is_potentially_hazardous_asteroid")),
        ("is_sentry_object", J.is_boolean(entry, "$.is_sentry_object")),
        ("close_approach_data", J.is_array(entry, "$.close_approach_data")),
    ]


def checked_entries(responses: DataFrame) -> DataFrame:
    """Every object entry with its failing fields (``reasons``) and typed fields.

    Typed fields are read whether the entry is valid or not; use ``valid`` to filter.
    """
    e = explode_entries(responses)
    entry = F.col("entry")
    return e.select(
        "response_id",
        "fetched_at",
        "start_date",
        "date_key",
        "key_pos",
        "object_pos",
        "entry",
        J.failing_fields(object_checks(entry)).alias("reasons"),
        F.try_variant_get(entry, "$.neo_reference_id", "bigint").alias("reference_id"),
        F.try_variant_get(entry, "$.name", "string").alias("neo_name"),
        F.try_variant_get(entry, "$.nasa_jpl_url", "string").alias("nasa_jpl_url"),
        F.try_variant_get(entry, "$.absolute_magnitude_h", "double").alias("absolute_magnitude_h"),
        F.try_variant_get(entry, f"{_KM}.estimated_diameter_min", "double").alias("estimated_diameter_min_km"),
        F.try_variant_get(entry, f"{_KM}.estimated_diameter_max", "double").alias("estimated_diameter_max_km"),
        F.try_variant_get(entry, "$.is_potentially_hazardous_asteroid", "boolean").alias("is_potentially_hazardous"),
        F.try_variant_get(entry, "$.is_sentry_object", "boolean").alias("is_sentry_object"),
    ).withColumn("valid", F.size("reasons") == 0)


def valid_entries(responses: DataFrame) -> DataFrame:
    """Valid object entries with typed fields and document positions (approach list kept)."""
    return checked_entries(responses).where("valid").drop("valid", "reasons")


def flatten_objects(responses: DataFrame) -> DataFrame:
    """Typed rows of every valid object entry; raw (uncleaned) names, no approach list."""
    return valid_entries(responses).select("response_id", "key_pos", "object_pos", *OBJECT_FIELDS)


def validate_objects(responses: DataFrame) -> DataFrame:
    """Every invalid object entry with the sorted names of its failing fields and its JSON text."""
    return (
        checked_entries(responses)
        .where(~F.col("valid"))
        .select(
            "response_id",
            "key_pos",
            "object_pos",
            F.when(J.is_string(F.col("entry"), "$.neo_reference_id"),
                   F.try_variant_get("entry", "$.neo_reference_id", "string")).alias("neo_reference_id"),
            "reasons",
            F.to_json("entry").alias("raw"),
        )
    )


def clean_entries(entries: DataFrame) -> DataFrame:
    """Replace ``neo_name`` by its standardised form, keeping the raw one as ``raw_name``."""
    return entries.withColumn("raw_name", F.col("neo_name")).withColumn("neo_name", clean_name("raw_name"))


def explode_approaches_of(entries: DataFrame) -> DataFrame:
    """One row per element of ``close_approach_data`` of the given (valid) entries."""
    keep = [c for c in entries.columns if c != "entry"]
    return entries.select(
        *keep,
        F.posexplode(F.try_variant_get("entry", "$.close_approach_data", "array<variant>")).alias(
            "approach_pos", "approach"
        ),
    )


def approach_checks(a: Column) -> list[tuple[str, Column]]:
    return [
        ("epoch_date_close_approach", J.is_integer(a, "$.epoch_date_close_approach")),
        ("kilometers_per_second", J.is_decimal(a, "$.relative_velocity.kilometers_per_second")),
        ("kilometers", J.is_decimal(a, "$.miss_distance.kilometers")),
        ("orbiting_body", J.is_string(a, "$.orbiting_body")),
    ]


def checked_approaches(entries: DataFrame) -> DataFrame:
    """Approaches of the given valid entries, typed, with ``reasons`` and ``valid``."""
    a = F.col("approach")
    return (
        explode_approaches_of(entries)
        .withColumns(
            {
                "approach_reasons": J.failing_fields(approach_checks(a)),
                "close_approach_date_epoch": F.try_variant_get(a, "$.epoch_date_close_approach", "bigint"),
                "relative_velocity_kms": F.try_variant_get(a, "$.relative_velocity.kilometers_per_second", "double"),
                "miss_distance_km": F.try_variant_get(a, "$.miss_distance.kilometers", "double"),
                "orbiting_body": F.try_variant_get(a, "$.orbiting_body", "string"),
            }
        )
        .withColumn("approach_valid", F.size("approach_reasons") == 0)
    )


def valid_approaches(responses: DataFrame) -> DataFrame:
    """Valid approaches of valid entries, with the parent entry's typed fields."""
    return (
        checked_approaches(valid_entries(responses))
        .where("approach_valid")
        .drop("approach", "approach_reasons", "approach_valid")
    )


def explode_approaches(responses: DataFrame) -> DataFrame:
    """Every approach element of every valid entry, valid or not, with positions."""
    return explode_approaches_of(valid_entries(responses)).select(
        "response_id", "key_pos", "object_pos", "approach_pos", "reference_id"
    )


def flatten_approaches(responses: DataFrame) -> DataFrame:
    """Typed rows of every valid approach of a valid entry."""
    return valid_approaches(responses).select(
        "response_id",
        "key_pos",
        "object_pos",
        "approach_pos",
        "reference_id",
        "close_approach_date_epoch",
        "relative_velocity_kms",
        "miss_distance_km",
        "orbiting_body",
    )


def validate_approaches(responses: DataFrame) -> DataFrame:
    """Every invalid approach of a valid entry with its failing fields' sorted names and its JSON text."""
    return (
        checked_approaches(valid_entries(responses))
        .where(~F.col("approach_valid"))
        .select(
            "response_id",
            "key_pos",
            "object_pos",
            "approach_pos",
            "reference_id",
            F.col("approach_reasons").alias("reasons"),
            F.to_json("approach").alias("raw"),
        )
    )
