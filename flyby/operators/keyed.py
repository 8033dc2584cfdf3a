"""Keyed writes expressed as set operations: object upserts, new bodies, appended approaches.

Plain Parquet has no ``MERGE``, sequences or constraints, so each write is a DataFrame
that computes the next state of a table from its previous state and the feed:

* objects -- the last valid entry of each id in document order wins over earlier entries
  and over the stored row.  Stored rows and entries are unioned and reduced with
  ``max_by`` over a source-then-document-order key: one shuffle, combined map-side, so
  an object repeated in every document costs one row per task.
* bodies -- names not yet stored get ids above the stored maximum, in order of first
  appearance.
* approaches -- every valid approach is appended (nothing is deduplicated) with its body
  id resolved and a new id above the stored maximum that increases in document order.
  Ids follow document order and are assigned by a range-partitioned sort with
  per-partition offsets, never by numbering all facts, or one document's facts, in one
  window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flyby.functions.time import epoch_ms_to_instant
from flyby.operators.flatten import APPROACH_ORDER, ENTRY_ORDER, OBJECT_FIELDS
from flyby.operators.sequences import number_in_order
from flyby.sources.store import stored_order
from flyby.sources.tables import APPROACH_COLUMNS

ATTRIBUTES = [c for c in OBJECT_FIELDS if c != "reference_id"]


def entry_order_key() -> Column:
    """Order key of a feed entry, comparable with the ``_order`` of stored rows."""
    return F.struct(
        F.lit(1).alias("source"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        F.col("response_id").cast("bigint").alias("response_id"),
        F.col("key_pos").cast("int").alias("key_pos"),
        F.col("object_pos").cast("int").alias("object_pos"),
    )


def fold_objects_ordered(state: DataFrame, entries: DataFrame) -> DataFrame:
    """Fold ``entries`` into ``state``, both carrying ``_order``; returns it too.

    ``state`` rows carry the order key of the entry that wrote them (or the stored-row
    key), so the result does not depend on how entries were split into loads.
    """
    old = state.select("reference_id", F.struct(*ATTRIBUTES).alias("attrs"), F.col("_order").alias("o"))
    new = entries.select("reference_id", F.struct(*ATTRIBUTES).alias("attrs"), entry_order_key().alias("o"))
    winners = old.unionByName(new).groupBy("reference_id").agg(F.max_by(F.struct("attrs", "o"), "o").alias("w"))
    return winners.select(
        "reference_id", *[F.col(f"w.attrs.{c}").alias(c) for c in ATTRIBUTES], F.col("w.o").alias("_order")
    )


def fold_objects(objects: DataFrame, entries: DataFrame) -> DataFrame:
    """Next object table: ``entries`` (valid, cleaned, with positions) folded into ``objects``.

    ``entries`` needs ``reference_id``, the seven attributes and the document-order
    columns (fetched_at, response_id, key_pos, object_pos).  Every entry beats every
    stored row; among entries the last in document order wins.
    """
    state = objects.select("reference_id", *ATTRIBUTES).withColumn("_order", stored_order())
    return fold_objects_ordered(state, entries).drop("_order")


def new_bodies(bodies: DataFrame, approaches: DataFrame) -> DataFrame:
    """Bodies named by ``approaches`` (valid feed approaches) that ``bodies`` lacks, with ids.

    Ids continue after the stored maximum in order of each name's first appearance.  The
    numbering window runs over the new names only, a set bounded by the number of body
    names, not by the data.
    """
    first_seen = approaches.groupBy(F.col("orbiting_body").alias("body")).agg(
        F.min(F.struct(*APPROACH_ORDER)).alias("first")
    )
    unseen = first_seen.join(bodies.select("body"), "body", "left_anti")
    base = bodies.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = unseen.select(
        (base + F.row_number().over(Window.orderBy("first"))).cast("int").alias("id"), "body"
    )
    return numbered


def insert_new_bodies(bodies: DataFrame, approaches: DataFrame) -> DataFrame:
    """The body table after adding every unseen name; stored ids never change."""
    return bodies.select(F.col("id").cast("int").alias("id"), "body").unionByName(new_bodies(bodies, approaches))


def body_ids(bodies: DataFrame) -> DataFrame:
    """Name to id map, one id per name (the lowest, should a name be stored twice)."""
    return bodies.groupBy("body").agg(F.min("id").cast("int").alias("body_id"))


def new_approach_rows(approaches: DataFrame, bodies: DataFrame, feed_approaches: DataFrame) -> DataFrame:
    """Rows to append for ``feed_approaches``: resolved body ids, instants and new ids.

    ``bodies`` must already hold every name (see :func:`insert_new_bodies`).
    """
    base = approaches.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    resolved = feed_approaches.join(body_ids(bodies), F.col("orbiting_body") == F.col("body"), "inner")
    # Only what is stored or sorted by is sorted and numbered, not the approach and its entry as text.
    measures = ["reference_id", "close_approach_date_epoch", "relative_velocity_kms", "miss_distance_km", "body_id"]
    numbered = number_in_order(resolved.select(*APPROACH_ORDER, *measures), APPROACH_ORDER, "id", base)
    return numbered.select(
        "id",
        "reference_id",
        epoch_ms_to_instant("close_approach_date_epoch").alias("close_approach_date_stamp"),
        "relative_velocity_kms",
        "miss_distance_km",
        F.col("body_id").alias("orbiting_body"),
    )


def append_approaches(approaches: DataFrame, bodies: DataFrame, feed_approaches: DataFrame) -> DataFrame:
    """The approach table after appending every valid feed approach."""
    return approaches.select(*APPROACH_COLUMNS).unionByName(new_approach_rows(approaches, bodies, feed_approaches))


__all__ = [
    "ENTRY_ORDER",
    "append_approaches",
    "body_ids",
    "fold_objects",
    "fold_objects_ordered",
    "insert_new_bodies",
    "new_approach_rows",
    "new_bodies",
]
