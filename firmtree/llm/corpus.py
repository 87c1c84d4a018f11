"""Corpus table schemas, and helpers for joining per-document findings back to their documents.

Operators work on narrow rows to avoid shuffling the texts. The join key is ``doc_id`` plus a hash
of the text, so a null or duplicate id never matches a finding to a different text, and duplicate
texts with different ids do not share a join key.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.filesystem import require_path
from firmtree.scratch import measure

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        require_path(spark, f"{folder}/{table_name}.parquet")
    )


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``DOCUMENT_KEY`` along with ``columns``."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *columns)


def join_on_document_key(
    docs: DataFrame, findings: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join ``findings`` on ``DOCUMENT_KEY`` as a struct; return the result and its unique column name.

    A small ``findings`` table is broadcast to avoid shuffling the texts. Otherwise both sides read
    directly from a shuffle, which lets Spark split skewed partitions.
    """
    finding_col = f"finding_{uuid.uuid4().hex}"
    finding_structs = (
        measure(findings).for_join().select(F.struct("*").alias(finding_col))
    )
    id_matches = F.col("doc_id").eqNullSafe(F.col(finding_col)["doc_id"])
    hash_matches = F.xxhash64("text") == F.col(finding_col)["text_hash"]
    return docs.join(finding_structs, hash_matches & id_matches, how), finding_col


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is not in ``keys_df``, with all their columns."""
    filtered_docs, _ = join_on_document_key(
        docs, keys_df.select(*DOCUMENT_KEY).distinct(), "left_anti"
    )
    return filtered_docs


def keep_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is in ``keys_df``, with all their columns."""
    filtered_docs, _ = join_on_document_key(
        docs, keys_df.select(*DOCUMENT_KEY).distinct(), "left_semi"
    )
    return filtered_docs
