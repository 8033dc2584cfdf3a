"""The corpus operators applied to whole tables, with the parameters of production runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flyby.llm import byte_bpe, credentials, line_windows, packing, permutation_index, sharding, token_counts, toxicity, url_rules
from flyby.llm.shingle_join import similar_documents as join_similar
from flyby.llm.vector_links import link_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by rules for sites and their sections."""
    return url_rules.page_verdicts(_table(spark, data_dir, "pages"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return sharding.balanced_shards(_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training windows of 4096 tokens."""
    return packing.packed_pieces(_table(spark, data_dir, "documents"), _tokenizer_file("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones that aren't held out."""
    return toxicity.toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    return byte_bpe.token_digests(_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document, before anything of it is published or trained on."""
    return credentials.secret_report(_table(spark, data_dir, "documents"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return line_windows.remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links with a cosine of 0.95 or more, and the groups they form."""
    return link_vectors(_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth id."""
    return permutation_index.nearest_vectors(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: groups linked by a shingle similarity of 0.8 or more."""
    return join_similar(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 512."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"))
