"""Queries that run each operator with production settings on a full table in a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.llm.boilerplate import strip_boilerplate
from firmtree.llm.corpus import read_corpus_table
from firmtree.llm.decontamination import find_contamination
from firmtree.llm.language import identify_languages, train_language_model
from firmtree.llm.licence_catalog import built_in_licences
from firmtree.llm.licences import scan_licences
from firmtree.llm.near_duplicates import group_near_duplicates
from firmtree.llm.packing import pack_documents, unpack_pieces
from firmtree.llm.pii.patterns import KINDS
from firmtree.llm.pii.scan import bootstrap_tagger, find_personal_data
from firmtree.llm.repetition import measure_repetition
from firmtree.llm.token_store import read_tokens, write_tokens
from firmtree.llm.tokens import CACHE_BYTES, TextEncoder, tokenizer_file
from firmtree.llm.warc import (
    page_chunks,
    read_archives,
    summarize_pages,
    write_archives,
)
from firmtree.scratch import new_folder


def packing_encoder(cache_bytes: int = CACHE_BYTES) -> TextEncoder:
    """Return an encoder with the vocabulary and EOS token id used for sequence packing."""
    return TextEncoder(
        tokenizer_file("word_bpe_49k.json"), end_id=1, cache_bytes=cache_bytes
    )


def storage_encoder() -> TextEncoder:
    """Return an encoder with the vocabulary and EOS token id used for the token store."""
    return TextEncoder(tokenizer_file("byte_bpe_50k.json"), end_id=0)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each piece."""
    sequences = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), packing_encoder()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return unpack_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's PII pattern matches, and list them with the tagger's spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: ~span.by_model)
    return find_personal_data(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *(count_spans(pattern_spans, kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_added"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return measure_repetition(docs).drop("repeated_spans")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("text_hash")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through a token store and return a summary of each."""
    store_dir = new_folder(spark, "tokens")
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"), store_dir, storage_encoder()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_tokens(spark, store_dir).select("doc_id", "start", "n_tokens", checksum)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span.lang, span.start, span.end)
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.array_join(spans, ",").alias("spans"),
    )


def stripped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the boilerplate lines shared by many sources."""
    return strip_boilerplate(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return a summary of each record."""
    archive_dir = new_folder(spark, "warc")
    write_archives(
        page_chunks(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    return summarize_pages(read_archives(spark, archive_dir))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, comma-separated, or null if there are none."""
    docs = read_corpus_table(spark, data_dir, "documents")
    licences = F.nullif(F.array_join("licences", ","), F.lit(""))
    return scan_licences(docs, built_in_licences(spark)).withColumn(
        "licences", licences
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and identify the one to keep per group."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def equivalent_sql(name: str) -> str:
    """Load the bundled DuckDB SQL that returns the same rows as the query ``name``."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
