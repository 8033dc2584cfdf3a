"""The raw archive: each day's document as a file of its own, and an index of them.

Layout below an archive root::

    raw-neo/<yyyy-mm-dd>.json             the day's payload, byte for byte
    raw-neo-index/ingestion_date=<date>/  which response it came from, and when it was fetched

A day's index entry follows its document.  Only days that are written again are replaced; if a
write fails, writing it again mends both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.session import path_exists
from flyby.sources.files import write_files

DOCUMENTS = "raw-neo"
INDEX = "raw-neo-index"
INDEX_SCHEMA = "response_id bigint, fetched_at timestamp, archive_key string, status string, ingestion_date date"


def write_archive(rows: DataFrame, root: str) -> None:
    """Write each row's ``payload`` to its ``archive_key`` below ``root``, then the index of these days."""
    write_files(rows.select(F.col("archive_key").alias("name"), F.col("payload").alias("content")), root)
    tasks = rows.sparkSession.sparkContext.defaultParallelism  # each day is a folder, and making one takes time
    (
        rows.select("response_id", "fetched_at", "archive_key", "status", "ingestion_date")
        .repartition(tasks, "ingestion_date")
        .distinct()
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
        .parquet(f"{root}/{INDEX}")
    )


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per archived day without its document; a filter on ``ingestion_date`` prunes folders."""
    if not path_exists(spark, f"{root}/{INDEX}"):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/{INDEX}")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive as rows: ingestion_date, response_id, fetched_at, archive_key, status, payload."""
    index = read_index(spark, root)
    columns = ["ingestion_date", "response_id", "fetched_at", "archive_key", "status", "payload"]
    if not path_exists(spark, f"{root}/{DOCUMENTS}"):
        return index.withColumn("payload", F.lit(None).cast("string")).select(columns)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(f"{root}/{DOCUMENTS}")
    documents = files.select(
        F.concat(F.lit(f"{DOCUMENTS}/"), F.col("_metadata.file_name")).alias("archive_key"),
        F.col("content").cast("string").alias("payload"),
    )
    return documents.join(index, "archive_key").select(columns)
