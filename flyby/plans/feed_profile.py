"""Which fields the feed documents hold, of which JSON type, since when and until when.

The service may rename a field, drop it or change its type without notice.  The profile shows
that as a new row, or as a row whose last sighting lies in the past.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.sources import feed
from flyby.sources.tables import read_responses

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def field_counts(document: Any) -> Counter[tuple[str, str]]:
    """How often each path occurs with each JSON type, at every depth of a decoded document."""
    found: Counter[tuple[str, str]] = Counter()
    open_values = [(None, document)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            start = "" if path is None else f"{path}."
            inner = [(start + ("*" if path == "near_earth_objects" else name), v) for name, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        open_values += inner
    return found


def _document_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, path and type."""
    for batch in batches:
        rows, paths, types, counts = [], [], [], []
        for row, payload in enumerate(batch.column("payload")):
            # Numbers of any length become floats: only their type matters.
            for (path, json_type), n in field_counts(json.loads(payload.as_py(), parse_int=float, strict=False)).items():
                rows.append(row)
                paths.append(path.encode("utf-8", "replace").decode())  # half a surrogate pair isn't text
                types.append(json_type)
                counts.append(n)
        seen = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("response_id", "fetched_at")]
        columns = [*seen, pa.array(paths, pa.string()), pa.array(types, pa.string()), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["response_id", "fetched_at", "path", "json_type", "n"])


def feed_field_profile_from(responses: DataFrame) -> DataFrame:
    """One row per path and JSON type over all feed documents.

    A path joins member names by ``.`` and adds ``[]`` for list elements; date keys are written ``*``.
    Objects and lists count as well as plain values.  Where an object repeats a name, the last value
    counts.  Documents are read one at a time and leave one row per path, which Spark adds up.
    """
    documents = feed.spread_documents(responses).where(feed.parse_payload()["is_feed"])
    fields = documents.select("response_id", "fetched_at", "payload").mapInArrow(
        _document_fields, "response_id long, fetched_at timestamp, path string, json_type string, n long"
    )
    return fields.groupBy("path", "json_type").agg(
        F.sum("n").alias("occurrences"),
        F.count_distinct("response_id").alias("documents"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_field_profile_from(read_responses(spark, data_dir))
