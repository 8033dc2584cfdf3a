"""The stored tables on plain Parquet, with safe replacement and retry-safe appends.

Layout below a store root::

    near_earth_objects/version=<batch>/bucket=<n>/   objects of the buckets that load <batch> touched
    near_earth_objects/version=<batch>/_index/       which version holds each bucket after load <batch>
    orbiting_bodies/version=<batch>/      full snapshot written by load <batch>
    close_approaches/batch=<batch>/approach_year=<year>/   rows appended by load <batch>
    quarantine/batch=<batch>/             rejected responses, entries and approaches

Overwriting a Parquet folder that the same plan reads deletes the data before the read
finishes, so a dimension is never rewritten in place: load ``b`` reads the newest
snapshot older than ``b`` and writes ``version=b``.  Objects are dealt to buckets by a hash of
their id, and a load writes only the buckets that hold its objects.  The index, written last, makes
the new buckets and the older ones of all others one snapshot; its size doesn't grow with the table.  Only finished writes count, which Spark
marks with a ``_SUCCESS`` file: if one fails, the previous snapshot is still the newest and
none of its facts are read.  Facts are appended as folder ``batch=b``, written in
overwrite mode, so a retried load replaces its own rows instead of adding them twice,
while a new load still appends.  Partitioning facts by UTC year lets time-range
queries prune files.

The object snapshot carries a hidden ``_order`` column (the document-order key of the
entry that wrote each row), so that folding batches in any grouping gives the same table
as one load of everything.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flyby.functions.time import utc_year
from flyby.sources.tables import APPROACH_COLUMNS, BODY_COLUMNS, OBJECT_COLUMNS

OBJECTS = "near_earth_objects"
BODIES = "orbiting_bodies"
APPROACHES = "close_approaches"
QUARANTINE = "quarantine"

ORDER_TYPE = "struct<source:int,fetched_at:timestamp,response_id:bigint,key_pos:int,object_pos:int>"
INDEX_SCHEMA = "bucket int, version int, rows long"


def stored_order() -> F.Column:
    """``_order`` of rows that predate the feed: before every feed entry."""
    return F.struct(
        F.lit(0).alias("source"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("response_id"),
        F.lit(None).cast("int").alias("key_pos"),
        F.lit(None).cast("int").alias("object_pos"),
    )


@contextmanager
def micros_timestamps(spark: SparkSession):
    """Write Parquet timestamps as INT64 microseconds while the block runs.

    The legacy INT96 encoding carries no usable min/max statistics, so files sorted by
    approach time could not skip row groups on a time filter.
    """
    key = "spark.sql.parquet.outputTimestampType"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


class TableStore:
    """The object, body and approach tables of one store root.

    ``base``, when given, is a folder of existing ``<table>.parquet`` datasets the store
    starts from in place: they count as load 0 without being copied, and every later load
    is layered on top (new dimension snapshots, new fact folders).

    ``buckets`` is the number of parts of the object table that loads rewrite; it must stay the same
    for the life of a store.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None, buckets: int = 32):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    def _base(self, table: str) -> DataFrame | None:
        if not self.base:
            return None
        return self.spark.read.parquet(f"{self.base}/{table}.parquet")

    # -- paths and versions --------------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def partitions(self, table: str, column: str) -> list[int]:
        """Values of the finished folders ``column=<n>`` directly below ``table``."""
        finished = "_index/_SUCCESS" if table == OBJECTS else "_SUCCESS"
        fs, p = self._fs(self.path(table))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), finished)
            if name.startswith(f"{column}=") and fs.exists(done):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def _has_partitions(self, path: str) -> bool:
        fs, p = self._fs(path)
        return any("=" in status.getPath().getName() for status in fs.listStatus(p))

    def latest_version(self, table: str, before: int | None = None) -> int | None:
        versions = [v for v in self.partitions(table, "version") if before is None or v < before]
        return versions[-1] if versions else None

    # -- reads ---------------------------------------------------------------------------

    def _snapshot(self, table: str, before: int | None) -> DataFrame | None:
        v = self.latest_version(table, before)
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path(table)}/version={v}")

    def bucket(self) -> F.Column:
        """The bucket of an object, by its ``reference_id``."""
        return F.pmod(F.xxhash64(F.col("reference_id").cast("bigint")), F.lit(self.buckets)).cast("int")

    def buckets_of(self, objects: DataFrame) -> list[int]:
        """The buckets that hold any of ``objects``."""
        return sorted(r[0] for r in objects.select(self.bucket()).distinct().collect())

    def _object_index(self, before: int | None = None) -> dict[int, Row]:
        """The index of the newest snapshot: per bucket its ``version``, NULL for the base table, and ``rows``."""
        v = self.latest_version(OBJECTS, before)
        if v is None:
            return {}
        rows = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path(OBJECTS)}/version={v}/_index").collect()
        if len(rows) != self.buckets:
            raise ValueError(f"the object table has {len(rows)} buckets, not {self.buckets}")
        return {r.bucket: r for r in rows}

    def objects_with_order(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The object table and each row's ``_order``, as a whole or only some buckets of it."""
        index = self._object_index(before)
        wanted = range(self.buckets) if buckets is None else buckets
        in_base = [b for b in wanted if b not in index or index[b].version is None]
        folders = [f"{self.path(OBJECTS)}/version={index[b].version}/bucket={b}" for b in wanted if b not in in_base and index[b].rows]
        out = self.spark.createDataFrame([], f"{_objects_schema()}, _order {ORDER_TYPE}")
        if folders:
            out = self.spark.read.schema(out.schema).parquet(*folders)
        base = self._base(OBJECTS) if in_base else None
        if base is not None:
            kept = base if len(in_base) == self.buckets else base.where(self.bucket().isin(in_base))
            kept = kept.select(*OBJECT_COLUMNS).withColumn("_order", stored_order())
            out = out.unionByName(kept) if folders else kept
        return out

    def objects(self, before: int | None = None) -> DataFrame:
        return self.objects_with_order(before).select(*OBJECT_COLUMNS)

    def bodies(self, before: int | None = None) -> DataFrame:
        df = self._snapshot(BODIES, before)
        if df is None:
            df = self._base(BODIES)
        if df is None:
            return self.spark.createDataFrame([], "id int, body string")
        return df.select(F.col("id").cast("int").alias("id"), "body")

    def approaches(self, except_batch: int | None = None) -> DataFrame:
        """Every approach row: the base table's plus each load's, optionally but one load's."""
        parts = []
        base = self._base(APPROACHES)
        if base is not None:
            parts.append(base.select(*APPROACH_COLUMNS))
        batches = [b for b in self.partitions(APPROACHES, "batch") if b != except_batch]
        if batches:
            parts.append(self._approach_batches(batches).select(*APPROACH_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], _approaches_schema())
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _approach_batches(self, batches: list[int]) -> DataFrame:
        # Declared columns: a load that appended nothing leaves a folder without data files,
        # from which no schema can be inferred.
        return (
            self.spark.read.schema(_approaches_schema() + ", batch int, approach_year int")
            .option("basePath", self.path(APPROACHES))
            .parquet(*(f"{self.path(APPROACHES)}/batch={b}" for b in batches))
        )

    def sizes(self, table: str) -> DataFrame:
        """Rows per load of ``table``: ``(batch, rows)``, the base tables counting as load 0.

        Dimension tables have one full snapshot per load, facts one folder of new rows per
        load.  Counts need no column data, so they read Parquet footers only; those of the objects
        stand in the snapshots' indexes.
        """
        column = "batch" if table == APPROACHES else "version"
        parts = [self.spark.createDataFrame([], "batch int, rows long")]
        base = self._base(table)
        if base is not None and 0 not in self.partitions(table, column):
            parts.append(base.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(0).alias("batch"), "rows"))
        finished = self.partitions(table, column)
        if finished and table == OBJECTS:
            rows = [(v, sum(r.rows for r in self._object_index(v + 1).values())) for v in finished]
            parts.append(self.spark.createDataFrame(rows, "batch int, rows long"))
        elif finished:
            if table == APPROACHES:
                stored = self._approach_batches(finished)
            else:
                folders = [f"{self.path(table)}/version={v}" for v in finished]
                stored = self.spark.read.option("basePath", self.path(table)).parquet(*folders)
            parts.append(stored.groupBy(F.col(column).cast("int").alias("batch")).agg(F.count(F.lit(1)).alias("rows")))
        return reduce(DataFrame.unionByName, parts)

    # -- writes --------------------------------------------------------------------------

    def write_objects(self, df: DataFrame, batch: int, buckets: list[int] | None = None) -> None:
        """Write snapshot ``version=batch`` of the object table (columns plus ``_order``).

        With ``buckets``, ``df`` holds the new rows of these buckets alone; the others stay where they are.
        """
        folder = f"{self.path(OBJECTS)}/version={batch}"
        rows = df.select(*OBJECT_COLUMNS, "_order", self.bucket().alias("bucket")).repartition("bucket")
        with micros_timestamps(self.spark):
            rows.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        replaced = set(range(self.buckets) if buckets is None else buckets)
        written = self.spark.read.schema("reference_id bigint, bucket int").parquet(folder)
        index = {b: (batch, 0) for b in replaced} | {r.bucket: (batch, r["count"]) for r in written.groupBy("bucket").count().collect()}
        if len(replaced) < self.buckets:
            before = {b: (r.version, r.rows) for b, r in self._object_index(batch).items()} or self._base_index()
            index = before | index
        rows = [(b, *index[b]) for b in range(self.buckets)]
        self.spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_index")

    def _base_index(self) -> dict[int, tuple[None, int]]:
        """The index entries of the tables that the store starts from."""
        base = self._base(OBJECTS)
        counts = {} if base is None else {r.bucket: r["count"] for r in base.groupBy(self.bucket().alias("bucket")).count().collect()}
        return {b: (None, counts.get(b, 0)) for b in range(self.buckets)}

    def write_bodies(self, df: DataFrame, batch: int) -> None:
        df.select(*BODY_COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{self.path(BODIES)}/version={batch}")

    def write_approaches(self, df: DataFrame, batch: int) -> None:
        """Append ``df`` as folder ``batch=<batch>``; a rerun of the batch replaces all of it.

        The batch folder is overwritten as a whole, so a retry also drops year partitions
        that only a failed earlier attempt had written.  Rows are dealt to tasks by ranges of
        year, time and id, so many tasks write a load that falls into a single year.
        """
        rows = df.select(*APPROACH_COLUMNS).withColumn("approach_year", utc_year("close_approach_date_stamp"))
        with micros_timestamps(self.spark):
            (
                rows.repartitionByRange("approach_year", "close_approach_date_stamp", "id")
                .sortWithinPartitions("approach_year", "close_approach_date_stamp")
                .write.mode("overwrite")
                .partitionBy("approach_year")
                .parquet(f"{self.path(APPROACHES)}/batch={batch}")
            )

    def write_quarantine(self, df: DataFrame, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(QUARANTINE)}/batch={batch}")

    def quarantine(self) -> DataFrame:
        folders = [f"{self.path(QUARANTINE)}/batch={b}" for b in self.partitions(QUARANTINE, "batch")]
        return self.spark.read.option("basePath", self.path(QUARANTINE)).parquet(*folders)

    # -- catalog -------------------------------------------------------------------------

    def register(self, database: str) -> list[str]:
        """Publish the current tables as views ``<database>.<table>``; returns their names.

        Creates the database if absent.  The views point at the newest snapshots and every
        fact folder, so queries can name tables by namespace (``SELECT ... FROM
        neo.close_approaches``); call again after a load to repoint them.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

        def scan(path: str) -> str:
            return f"parquet.`{path}`"

        sources: dict[str, list[str]] = {}
        index = self._object_index() or ({b: Row(version=None, rows=1) for b in range(self.buckets)} if self.base else {})
        for v in sorted({r.version for r in index.values() if r.rows}, key=str):
            held = ", ".join(str(b) for b, r in index.items() if r.version == v)
            if v is not None:
                sources.setdefault(OBJECTS, []).append(f"{scan(f'{self.path(OBJECTS)}/version={v}')} WHERE bucket IN ({held})")
            elif self.base:
                bucket = f"pmod(xxhash64(CAST(reference_id AS BIGINT)), {self.buckets})"
                sources.setdefault(OBJECTS, []).append(f"{scan(f'{self.base}/{OBJECTS}.parquet')} WHERE {bucket} IN ({held})")
        v = self.latest_version(BODIES)
        if v is not None:
            sources[BODIES] = [scan(f"{self.path(BODIES)}/version={v}")]
        elif self.base:
            sources[BODIES] = [scan(f"{self.base}/{BODIES}.parquet")]
        facts = [scan(f"{self.base}/{APPROACHES}.parquet")] if self.base else []
        loads = [f"{self.path(APPROACHES)}/batch={b}" for b in self.partitions(APPROACHES, "batch")]
        facts += [scan(path) for path in loads if self._has_partitions(path)]  # a load may have brought none
        if facts:
            sources[APPROACHES] = facts
        columns = {OBJECTS: OBJECT_COLUMNS, BODIES: BODY_COLUMNS, APPROACHES: APPROACH_COLUMNS}
        names = []
        for table, scans in sources.items():
            cols = ", ".join(columns[table])
            body = " UNION ALL ".join(f"SELECT {cols} FROM {t}" for t in scans)
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{table} AS {body}")
            names.append(f"{database}.{table}")
        return names

    def seed(self, objects: DataFrame, approaches: DataFrame, bodies: DataFrame) -> None:
        """Write existing tables as load 0."""
        self.write_objects(objects.withColumn("_order", stored_order()), 0)
        self.write_bodies(bodies, 0)
        self.write_approaches(approaches, 0)


def _objects_schema() -> str:
    return (
        "reference_id bigint, neo_name string, nasa_jpl_url string, absolute_magnitude_h double, "
        "estimated_diameter_min_km double, estimated_diameter_max_km double, "
        "is_potentially_hazardous boolean, is_sentry_object boolean"
    )


def _approaches_schema() -> str:
    return (
        "id bigint, reference_id bigint, close_approach_date_stamp timestamp, "
        "relative_velocity_kms double, miss_distance_km double, orbiting_body int"
    )


def create_missing_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Create the namespace and whichever of the three tables it lacks; existing ones keep their rows.

    Returns one row per column: table_name, position, column_name, data_type and the table's rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    found = None
    for table, columns in (
        (OBJECTS, _objects_schema()), (APPROACHES, _approaches_schema()), (BODIES, "id int, body string")
    ):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{table} ({columns}) USING parquet")
        stored = spark.table(f"{namespace}.{table}")
        fields = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString().upper()).alias("data_type"))
            for i, f in enumerate(stored.schema, 1)
        ])
        described = stored.agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(table).alias("table_name"), F.inline(fields), "table_rows"
        )
        found = described if found is None else found.unionByName(described)
    return found
