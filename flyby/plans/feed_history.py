"""Questions answered from the raw feed history rather than the stored tables.

Every response ever fetched is kept in ``feed_responses``, so the feed can be replayed:
which objects are new, how values were revised between documents, what the object table
looked like at an instant, and so on.  All functions read the responses, parse them once
per query (see :mod:`flyby.operators.flatten`) and work on entries and approaches in
document order: ``fetched_at``, ``response_id``, date-key position in the payload text,
entry position, approach position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.functions.names import clean_name
from flyby.functions.params import utc_instant
from flyby.functions.time import epoch_ms_to_wall_clock, utc_date
from flyby.operators import flatten as FL
from flyby.operators import keyed
from flyby.operators.as_of import as_of_join
from flyby.operators.sequences import next_in_sequence, number_within_key, previous_in_sequence
from flyby.sources import feed
from flyby.session import run_folder, shared_dir
from flyby.sources.store import TableStore
from flyby.sources.tables import read_objects, read_responses

APPROACH_KEY = ["reference_id", "close_approach_date_epoch", "orbiting_body"]


# --- parsing and flattening as jobs ------------------------------------------------------


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_feed(read_responses(spark, data_dir))


def skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.skip_empty(read_responses(spark, data_dir))


def feed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_count(read_responses(spark, data_dir))


def explode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.explode_feed(read_responses(spark, data_dir))


def flatten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.flatten_objects(read_responses(spark, data_dir))


def _quarantined(spark: SparkSession, data_dir: str, job: str, rejected: DataFrame) -> DataFrame:
    """Write ``rejected`` to the quarantine of a new store and list it without the raw text."""
    store = _store(spark, data_dir, job)
    store.write_quarantine(rejected, 1)
    return store.quarantine().select(*[c for c in rejected.columns if c != "raw"])


def validate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid object entry, its approaches included, and list why it failed."""
    return _quarantined(spark, data_dir, "validate-objects", FL.validate_objects(read_responses(spark, data_dir)))


def explode_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.explode_approaches(read_responses(spark, data_dir))


def flatten_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.flatten_approaches(read_responses(spark, data_dir))


def validate_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid approach of a valid entry and list why it failed."""
    rejected = FL.validate_approaches(read_responses(spark, data_dir))
    return _quarantined(spark, data_dir, "validate-approaches", rejected)


# --- names -------------------------------------------------------------------------------


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw name of a valid entry beside its standardised form."""
    names = FL.valid_entries(read_responses(spark, data_dir)).select("neo_name").distinct()
    return names.select("neo_name", clean_name("neo_name").alias("clean_neo_name"))


def preview_objects_from(responses: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` valid entries in document order with raw and cleaned names."""
    entries = FL.valid_entries(responses)
    return (
        entries.orderBy(*FL.ENTRY_ORDER)
        .limit(n)
        .select(
            "response_id",
            "key_pos",
            "object_pos",
            "reference_id",
            "neo_name",
            clean_name("neo_name").alias("clean_neo_name"),
        )
    )


def preview_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_objects_from(read_responses(spark, data_dir))


# --- folding the feed into the stored tables ---------------------------------------------


def cleaned_entries(responses: DataFrame) -> DataFrame:
    return FL.clean_entries(FL.valid_entries(responses))


def upsert_objects_from(objects: DataFrame, responses: DataFrame) -> DataFrame:
    return keyed.fold_objects(objects, cleaned_entries(responses))


def _store(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    return TableStore(spark, f"{run_folder(spark, job)}/tables", base=data_dir)


def upsert_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the object table after applying every valid feed entry; return it read back.

    The new table is a new snapshot beside the stored one, so a failed write leaves the
    stored table as it was.
    """
    store = _store(spark, data_dir, "upsert-objects")
    entries = cleaned_entries(read_responses(spark, data_dir))
    store.write_objects(keyed.fold_objects_ordered(store.objects_with_order(before=1), entries), 1)
    return store.objects()


def objects_as_of(spark: SparkSession, data_dir: str, t: str = "2024-01-01 00:00:00") -> DataFrame:
    """The object table after loading only the responses fetched at or before ``t``."""
    responses = read_responses(spark, data_dir).where(F.col("fetched_at") <= utc_instant(t))
    return upsert_objects_from(read_objects(spark, data_dir), responses)


def insert_new_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the body table with every new body name of a valid feed approach added."""
    store = _store(spark, data_dir, "insert-new-bodies")
    approaches = FL.valid_approaches(read_responses(spark, data_dir))
    store.write_bodies(keyed.insert_new_bodies(store.bodies(before=1), approaches), 1)
    return store.bodies()


def append_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid feed approach to the approach table; return the whole table.

    The appended rows form their own load folder, so running the append again for the
    same load replaces them instead of adding them twice.
    """
    store = _store(spark, data_dir, "append-approaches")
    shared_dir(spark)
    approaches = FL.valid_approaches(read_responses(spark, data_dir)).checkpoint()
    store.write_bodies(keyed.insert_new_bodies(store.bodies(before=1), approaches), 1)
    new_rows = keyed.new_approach_rows(store.approaches(except_batch=1), store.bodies(before=2), approaches)
    store.write_approaches(new_rows, 1)
    return store.approaches()


# --- object history ----------------------------------------------------------------------


def first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object in the feed: first and last fetch, documents, entries, and whether stored."""
    entries = FL.valid_entries(read_responses(spark, data_dir))
    per_object = entries.groupBy("reference_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("response_id").alias("documents"),
        F.count(F.lit(1)).alias("entries"),
    )
    stored = read_objects(spark, data_dir).select("reference_id").distinct().withColumn("stored", F.lit(True))
    return per_object.join(stored, "reference_id", "left").withColumn(
        "stored", F.coalesce("stored", F.lit(False))
    )


def _first_entries_of_unstored(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = FL.valid_entries(read_responses(spark, data_dir))
    unstored = entries.join(read_objects(spark, data_dir).select("reference_id"), "reference_id", "left_anti")
    first = unstored.groupBy("reference_id").agg(
        F.min_by(
            F.struct("response_id", "fetched_at", "neo_name", "is_potentially_hazardous"), FL.entry_order()
        ).alias("f")
    )
    return first.select("reference_id", "f.*")


def new_objects_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC fetch date, objects first reported then that the stored table lacks."""
    first = _first_entries_of_unstored(spark, data_dir)
    return first.groupBy(utc_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("new_objects"),
        F.count(F.when(F.col("is_potentially_hazardous"), F.lit(1))).alias("new_hazardous"),
    )


def flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of an object's hazard or sentry flag, starting from the stored value."""
    shared_dir(spark)
    entries = FL.valid_entries(read_responses(spark, data_dir)).select(
        "reference_id", "response_id", "fetched_at", "key_pos", "object_pos",
        "is_potentially_hazardous", "is_sentry_object",
    ).checkpoint()
    order_type = "struct<source:int,fetched_at:timestamp,response_id:bigint,key_pos:int,object_pos:int>"
    fed = entries.withColumns(
        {
            "stored_row": F.lit(False),
            "bucket": F.unix_date(utc_date("fetched_at")),
            "o": F.struct(F.lit(1).alias("source"), *[F.col(c) for c in FL.ENTRY_ORDER]).cast(order_type),
        }
    )
    stored = (
        read_objects(spark, data_dir)
        .join(entries.select("reference_id").distinct(), "reference_id", "left_semi")
        .select(
            "reference_id",
            F.lit(None).cast("bigint").alias("response_id"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("int").alias("key_pos"),
            F.lit(None).cast("int").alias("object_pos"),
            "is_potentially_hazardous",
            "is_sentry_object",
            F.lit(True).alias("stored_row"),
            F.lit(-(2**31)).alias("bucket"),
            F.struct(F.lit(0).alias("source")).alias("o0"),
        )
        .withColumn(
            "o",
            F.struct(
                F.lit(0).alias("source"),
                F.lit(None).cast("timestamp").alias("fetched_at"),
                F.lit(None).cast("bigint").alias("response_id"),
                F.lit(None).cast("int").alias("key_pos"),
                F.lit(None).cast("int").alias("object_pos"),
            ),
        )
        .drop("o0")
    )
    seq = previous_in_sequence(
        fed.unionByName(stored), "reference_id", "bucket", "o",
        ["is_potentially_hazardous", "is_sentry_object"],
    ).where(~F.col("stored_row") & F.col("prev").isNotNull())
    changes = seq.select(
        "reference_id", "response_id", "fetched_at", "key_pos", "object_pos",
        F.explode(
            F.array(
                F.struct(F.lit("hazardous").alias("flag"), F.col("prev.is_potentially_hazardous").alias("old_value"),
                         F.col("is_potentially_hazardous").alias("new_value")),
                F.struct(F.lit("sentry").alias("flag"), F.col("prev.is_sentry_object").alias("old_value"),
                         F.col("is_sentry_object").alias("new_value")),
            )
        ).alias("c"),
    ).select("reference_id", "response_id", "fetched_at", "key_pos", "object_pos", "c.*")
    return changes.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object's version history from the feed, valid between fetch times."""
    attrs = keyed.ATTRIBUTES
    shared_dir(spark)
    # Checkpointed: the lookups below read the entries several times, and parsing the
    # documents is the expensive part.
    entries = cleaned_entries(read_responses(spark, data_dir)).select(
        "reference_id", *attrs, "fetched_at",
        F.unix_date(utc_date("fetched_at")).alias("bucket"), FL.entry_order().alias("o"),
    ).checkpoint()
    seq = previous_in_sequence(entries, "reference_id", "bucket", "o", attrs)
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(f"prev.{a}").eqNullSafe(F.col(a))
    starts = seq.where(F.col("prev").isNull() | ~same).drop("prev")
    numbered = number_within_key(starts, "reference_id", "bucket", "o", "version")
    linked = next_in_sequence(numbered, "reference_id", "bucket", "o", ["fetched_at"])
    return linked.select(
        "reference_id",
        "version",
        *attrs,
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
    )


def object_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object in the feed, how often and how far consecutive entries revised it.

    Entries are the object's valid feed entries in document order; each entry is compared
    with the one before it.  A revision is any change, a value appearing or vanishing
    included.  ``max_magnitude_change`` and ``max_diameter_change_km`` are the largest
    absolute changes between two known values (0.0 if they never change, NULL if no two
    consecutive entries both know them).  The previous entry is found per day bucket and
    every figure is a combinable aggregate, so an object in every document costs one
    partial row per task.
    """
    measures = ["absolute_magnitude_h", "estimated_diameter_min_km", "estimated_diameter_max_km",
                "is_potentially_hazardous", "is_sentry_object"]
    shared_dir(spark)
    entries = cleaned_entries(read_responses(spark, data_dir)).select(
        "reference_id", *measures,
        F.unix_date(utc_date("fetched_at")).alias("bucket"), FL.entry_order().alias("o"),
    ).checkpoint()
    seq = previous_in_sequence(entries, "reference_id", "bucket", "o", measures)

    def changed(*cols: str):
        has_prev = F.col("prev").isNotNull()
        differs = F.lit(False)
        for c in cols:
            differs = differs | ~F.col(f"prev.{c}").eqNullSafe(F.col(c))
        return F.count_if(has_prev & differs)

    def largest_change(c: str):
        return F.max(F.abs(F.col(c) - F.col(f"prev.{c}")))

    return seq.groupBy("reference_id").agg(
        F.count(F.lit(1)).alias("entries"),
        changed("absolute_magnitude_h").alias("magnitude_revisions"),
        largest_change("absolute_magnitude_h").alias("max_magnitude_change"),
        changed("estimated_diameter_min_km", "estimated_diameter_max_km").alias("diameter_revisions"),
        F.greatest(
            largest_change("estimated_diameter_min_km"), largest_change("estimated_diameter_max_km")
        ).alias("max_diameter_change_km"),
        changed("is_potentially_hazardous").alias("hazard_flag_changes"),
        changed("is_sentry_object").alias("sentry_flag_changes"),
    )


# --- responses ---------------------------------------------------------------------------


def late_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses fetched more than a day after their requested start date."""
    late = read_responses(spark, data_dir).withColumn(
        "lag_days", F.datediff(utc_date("fetched_at"), F.col("start_date"))
    ).where(F.col("lag_days") > 1)
    shared_dir(spark)
    parsed = feed.parse_responses(late).drop("payload").checkpoint()
    counts = FL.valid_approaches(parsed).groupBy("response_id").agg(F.count(F.lit(1)).alias("approaches"))
    return parsed.join(counts, "response_id", "left").select(
        "response_id", "start_date", "fetched_at", F.col("lag_days").cast("int").alias("lag_days"), "is_feed",
        F.when(F.col("is_feed"), F.coalesce("approaches", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("approaches"),
    )


def response_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC fetch date and HTTP status: responses, feed documents and empty bodies."""
    parsed = feed.parse_responses(read_responses(spark, data_dir))
    return parsed.groupBy(utc_date("fetched_at").alias("fetch_date"), "http_status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("is_feed"), F.lit(1))).alias("feed_documents"),
        F.count_if(F.col("is_empty") | F.col("payload").rlike(r"^\s*$")).alias("empty"),
    )


# --- approaches across documents ---------------------------------------------------------


def approaches_at_load_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed approach with the object attributes of the same entry."""
    a = FL.valid_approaches(read_responses(spark, data_dir))
    return a.select(
        "response_id", "key_pos", "object_pos", "approach_pos", "reference_id",
        epoch_ms_to_wall_clock("close_approach_date_epoch").alias("close_approach_date"),
        "relative_velocity_kms", "miss_distance_km", "orbiting_body",
        "absolute_magnitude_h", "is_potentially_hazardous",
    )


def attributes_at_flyby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed approach with its object's magnitude and hazard flag as known when it happened.

    They come from the last valid entry fetched until then, or else from the stored object.  ``known_at`` is
    when that entry was fetched; ``revised_later`` says whether the feed's last entry differs.
    """
    shared_dir(spark)
    attributes = ["absolute_magnitude_h", "is_potentially_hazardous"]
    entries = FL.valid_entries(read_responses(spark, data_dir)).checkpoint()
    happened = FL.checked_approaches(entries).where("approach_valid").select(*APPROACH_KEY).distinct()
    # Fetch times in whole milliseconds, rounded up, compare with epochs as the exact times do.
    fetched = F.ceil(F.unix_micros("fetched_at") / F.lit(1000).cast("decimal(4,0)")).cast("long")
    known = as_of_join(
        happened.withColumn("at", F.col("close_approach_date_epoch")), entries.withColumn("at", fetched),
        "reference_id", "at", FL.ENTRY_ORDER, [*attributes, "fetched_at"], "known",
    )
    last = entries.groupBy("reference_id").agg(F.max_by(F.struct(*attributes), FL.entry_order()).alias("last"))
    stored = read_objects(spark, data_dir).select("reference_id", F.struct(*attributes).alias("stored"))
    found = known.join(last, "reference_id").join(stored, "reference_id", "left")
    then = {c: F.when(F.col("known").isNotNull(), F.col(f"known.{c}")).otherwise(F.col(f"stored.{c}")) for c in attributes}
    same = [then[c].eqNullSafe(F.col(f"last.{c}")) for c in attributes]
    return found.select(
        *APPROACH_KEY, *(then[c].alias(c) for c in attributes), F.col("known.fetched_at").alias("known_at"),
        (~(same[0] & same[1])).alias("revised_later"),
    )


def latest_feed_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct feed approach with its last reported velocity and distance."""
    a = FL.valid_approaches(read_responses(spark, data_dir))
    groups = a.groupBy(*APPROACH_KEY).agg(
        F.max_by(F.struct("relative_velocity_kms", "miss_distance_km", "response_id"), FL.approach_order()).alias("l"),
        F.count(F.lit(1)).alias("occurrences"),
    )
    return groups.select(
        *APPROACH_KEY,
        epoch_ms_to_wall_clock("close_approach_date_epoch").alias("close_approach_date"),
        "l.relative_velocity_kms",
        "l.miss_distance_km",
        F.col("l.response_id").alias("last_response_id"),
        "occurrences",
    )


def approach_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed approaches whose velocity or miss distance changed between documents."""
    shared_dir(spark)
    a = FL.valid_approaches(read_responses(spark, data_dir)).select(
        *FL.APPROACH_ORDER, *APPROACH_KEY, "relative_velocity_kms", "miss_distance_km"
    ).checkpoint()
    pair = F.struct("relative_velocity_kms", "miss_distance_km")
    per_version = a.groupBy(*APPROACH_KEY, "relative_velocity_kms", "miss_distance_km").agg(
        F.min(FL.approach_order()).alias("first_o"), F.max(FL.approach_order()).alias("last_o")
    )
    versions = per_version.groupBy(*APPROACH_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(pair, "first_o").alias("f"),
        F.max_by(pair, "last_o").alias("l"),
    ).where(F.col("versions") > 1)
    documents = (
        a.join(versions.select(*APPROACH_KEY), APPROACH_KEY, "left_semi")
        .groupBy(*APPROACH_KEY)
        .agg(F.count_distinct("response_id").alias("documents"))
    )
    return versions.join(documents, APPROACH_KEY).select(
        *APPROACH_KEY, "documents", "versions",
        F.col("f.relative_velocity_kms").alias("first_velocity_kms"),
        F.col("f.miss_distance_km").alias("first_miss_distance_km"),
        F.col("l.relative_velocity_kms").alias("last_velocity_kms"),
        F.col("l.miss_distance_km").alias("last_miss_distance_km"),
    )


def distance_error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far reported miss distances are from the last report, by whole days left to the approach.

    Equal reports of an approach on the same day are counted before the join with its final distance,
    so an approach in every document costs few rows.
    """
    shared_dir(spark)
    # Milliseconds left, rounded down, then whole days, rounded down: integers throughout.
    left = F.col("close_approach_date_epoch") + F.expr("(-unix_micros(fetched_at) - pmod(-unix_micros(fetched_at), 1000)) div 1000")
    reports = (
        FL.valid_approaches(read_responses(spark, data_dir))
        .withColumn("left", left)
        .withColumn("lead_days", F.expr("(left - pmod(left, 86400000)) div 86400000").cast("int"))
        .groupBy(*APPROACH_KEY, "lead_days", "miss_distance_km")
        .agg(F.count(F.lit(1)).alias("n"), F.max(FL.approach_order()).alias("last"))
        .checkpoint()
    )
    final = reports.groupBy(*APPROACH_KEY).agg(F.max_by("miss_distance_km", "last").alias("final_km"))
    error = F.abs(F.col("miss_distance_km") - F.col("final_km"))
    per_approach = reports.join(final, APPROACH_KEY).groupBy("lead_days", *APPROACH_KEY).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(error > 0, F.col("n")).otherwise(0)).alias("off"),
        F.sum(error * F.col("n")).alias("sum_km"),
        F.max(error).alias("max_km"),
    )
    return per_approach.groupBy("lead_days").agg(
        F.sum("n").alias("reports"),
        F.count(F.lit(1)).alias("approaches"),
        F.sum("off").alias("off_final"),
        (F.sum("sum_km") / F.sum("n")).alias("mean_error_km"),
        F.max("max_km").alias("max_error_km"),
    )
