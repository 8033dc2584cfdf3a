"""Parsing raw feed responses into feed documents.

A feed document is a JSON object with an integer ``element_count`` and an object
``near_earth_objects`` whose values are all lists of object entries, keyed by date::

    {"links": {...}, "element_count": 151,
     "near_earth_objects": {"2023-01-02": [{...}, ...], "2023-01-06": [...], ...}}

Responses also hold error bodies, HTML pages, truncated text, empty bodies and the JSON
values ``null``, ``{}`` and ``[]``.  Parsing never fails on them; it flags them.

Two parsers run side by side on each payload:

* :func:`whole_value` decides whether the payload is one JSON value and nothing else;
* ``from_json`` with a declared envelope cuts the document into its entries in one pass.  It
  keeps the date keys in the order they appear in the text, which defines document order.

Each entry is a ``VARIANT`` of its own, so that validation sees exact JSON types.  The document as a
whole never is one: a variant has a largest size, and documents may be larger.

Documents cannot be split, so parsing is parallel across responses; a task holds one
document (a few hundred kB) at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.functions import json_types as J

# Date-key lists are declared as lists: a document whose near_earth_objects holds any
# other value parses to a NULL map (a JSON null value to a NULL list), so the feed
# check needs no per-list conversion.
ENVELOPE = "struct<element_count: variant, near_earth_objects: map<string, array<variant>>>"
# Any object under near_earth_objects, for reporting its keys whatever the values are.
KEYS_ENVELOPE = "struct<element_count: variant, near_earth_objects: map<string, string>>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _lists(m: Column) -> Column:
    return F.map_values(m)


def keep_last_repeated_key() -> None:
    """Let the active session parse objects that repeat a key, keeping the last value.

    By default Spark rejects a whole document for one repeated key in one entry.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def whole_value(payload: Column) -> tuple[Column, Column]:
    """Whether a payload is one complete JSON value, and that value as text; null and objects have none.

    The parser stops at the end of a value and wouldn't see what stands behind it.  So the payload is
    read as the first element of a list, followed by its own length: only if the list holds exactly these
    two is nothing else in the payload.  Objects are read as if they had one field at most, which passes
    over their contents instead of writing them out again.
    """
    size = F.length(payload).cast("string")
    in_object, other = F.when(is_object(payload), payload), F.when(~is_object(payload), payload)
    objects = F.from_json(F.concat(F.lit("["), in_object, F.lit(',{"length":'), size, F.lit("}]")), "array<struct<length: string>>", STRICT)
    texts = F.from_json(F.concat(F.lit("["), other, F.lit(","), size, F.lit("]")), "array<string>", STRICT)
    is_whole = [(F.size(found) == 2) & (last == size) for found, last in (
        (objects, F.element_at(objects, -1).getField("length")), (texts, F.element_at(texts, -1))
    )]
    return F.coalesce(is_whole[0], F.lit(False)) | F.coalesce(is_whole[1], F.lit(False)), F.get(texts, F.lit(0))


def is_object(payload: Column) -> Column:
    """Whether a payload that is a JSON value is an object."""
    return F.startswith(F.ltrim(payload, F.lit(" \t\r\n")), F.lit("{"))


def parse_payload(payload: Column | str = "payload") -> dict[str, Column]:
    """Column expressions describing a payload: is_json, is_object_with_keys, is_feed, ..."""
    p = F.col(payload) if isinstance(payload, str) else payload
    keep_last_repeated_key()
    return describe_payload(p, *whole_value(p), F.from_json(p, ENVELOPE))


def describe_payload(p: Column, is_json: Column, value: Column, env: Column) -> dict[str, Column]:
    """The same expressions for a payload whose :func:`whole_value` and envelope are known."""
    neo, count = env.getField("near_earth_objects"), env.getField("element_count")
    lists = F.coalesce(F.forall(_lists(neo), lambda x: x.isNotNull()), F.lit(False))
    # Keys and strings have quotes: an object without any is empty, and "[]" with some is a string.
    quoted = F.contains(p, F.lit('"'))
    empty = is_json & F.when(is_object(p), ~quoted).otherwise(value.isNull() | ((value == "[]") & ~quoted))
    return {
        "env": env,
        "is_json": is_json,
        # A JSON object holding at least one key: what the raw archive keeps.
        "is_object_with_keys": is_json & F.coalesce(is_object(p) & quoted, F.lit(False)),
        # NULL, no text, or the JSON values null, {} and []: nothing to process.
        "is_empty": p.isNull() | (p == F.lit("")) | F.coalesce(empty, F.lit(False)),
        "is_feed": is_json & F.coalesce(J.is_integer(count, "$") & neo.isNotNull() & lists, F.lit(False)),
    }


def spread_documents(responses: DataFrame) -> DataFrame:
    """Spread responses over all cores before parsing when they sit in fewer partitions.

    A day's feed is a few hundred kilobytes in one row, so a file of responses is often a
    single scan split while parsing it is the costliest step of a load.  A round-robin
    repartition (one shuffle of the raw payloads) lets every core parse documents; input
    that already has enough partitions is left alone.  Streams are left as they are.
    """
    if responses.isStreaming:
        return responses
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() >= cores:
        return responses
    return responses.repartition(cores)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add parse results to each response row.

    Adds ``is_json``, ``is_feed``, ``is_empty``, ``is_object_with_keys``, ``element_count``
    (the integer, NULL unless a feed document) and ``neo`` (the date-key map, NULL unless a
    feed document).
    """
    keep_last_repeated_key()
    payload = F.col("payload")
    is_json, value = whole_value(payload)
    # The parsers' results are columns of their own, because expressions that share a parser may run it several times.
    read = spread_documents(responses).withColumns({"_is_json": is_json, "_value": value, "_env": F.from_json(payload, ENVELOPE)})
    e = describe_payload(payload, F.col("_is_json"), F.col("_value"), F.col("_env"))
    return read.select(
        *responses.columns,
        e["is_json"].alias("is_json"),
        e["is_feed"].alias("is_feed"),
        e["is_empty"].alias("is_empty"),
        e["is_object_with_keys"].alias("is_object_with_keys"),
        F.when(e["is_feed"], F.try_variant_get(e["env"].getField("element_count"), "$", "bigint")).alias("element_count"),
        F.when(e["is_feed"], e["env"].getField("near_earth_objects")).alias("neo"),
    )


def occurrences(neo: Column | str = "neo") -> Column:
    """Total number of entries over all date lists of a feed document."""
    m = F.col(neo) if isinstance(neo, str) else neo
    return F.aggregate(
        _lists(m),
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.size(x).cast("long"),
    )


def parse_feed(responses: DataFrame) -> DataFrame:
    """One row per response: is_json, is_feed, element_count, date_keys, occurrences."""
    parsed = parse_responses(responses)
    return parsed.select(
        "response_id",
        "is_json",
        "is_feed",
        "element_count",
        F.map_keys("neo").alias("date_keys"),
        F.when(F.col("is_feed"), occurrences("neo")).alias("occurrences"),
    )


def skip_empty(responses: DataFrame) -> DataFrame:
    """Responses whose payload is a decodable JSON value other than null, {} and []."""
    e = parse_payload("payload")
    return responses.where(e["is_json"] & ~e["is_empty"]).select("response_id", "fetched_at", "payload")


def feed_count(responses: DataFrame) -> DataFrame:
    """Declared ``element_count`` beside the number of entries a feed document holds."""
    parsed = parse_responses(responses).where("is_feed")
    return parsed.select(
        "response_id",
        F.col("element_count").alias("neo_count"),
        occurrences("neo").alias("occurrences"),
    ).withColumn("matches", F.col("neo_count") == F.col("occurrences"))
