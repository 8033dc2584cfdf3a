"""From raw documents to packed training windows, in five stages.

Each stage takes all documents that the one before it kept and decides for good: toxic documents go,
repeated passages are cut, one document of each near-duplicate group stays, secrets are masked, and
the rest is packed.  Stages are written to Parquet between each other, so a failed run can go on
from the last one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.llm.credentials import mask_secrets
from flyby.llm.line_windows import remove_repeated_lines
from flyby.llm.packing import packed_pieces
from flyby.llm.saved import saved
from flyby.llm.shingle_join import similar_documents
from flyby.llm.toxicity import score_documents, train

#: Score from which a document counts as toxic.
TOXIC = 0.3


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` counted again after its texts changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC``, by a model fitted to the table ``labels``."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_documents(docs.withColumnRenamed("score", "score_before"), model)
    return scored.where(F.col("score") < TOXIC).drop("score").withColumnRenamed("score_before", "score")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the three-line passages that repeat earlier ones.

    A document that consists of such passages alone is a copy and goes.
    """
    cut = remove_repeated_lines(docs, "cut_lines")
    return _counted(cut.where((F.col("cut_lines") == 0) | F.col("text").rlike(r"\S")), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id from each group of near duplicates; null ids come last.

    Rows are told apart by a key of their own, because ids may be null or repeat.
    """
    keyed = saved(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(F.min(rank).alias("first"))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with a mask in place of each secret."""
    return _counted(mask_secrets(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training windows."""
    return packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
