"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
checkpointed as Parquet on shared storage, so executor loss never recomputes an earlier stage, and
its intermediate tables are then released. Stages accept nulls and duplicates in any column, empty
tables and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.llm.boilerplate import remove_boilerplate
from firmtree.llm.corpus import read_corpus_table
from firmtree.llm.decontamination import drop_contaminated
from firmtree.llm.near_duplicates import drop_near_duplicates
from firmtree.llm.packing import pack_documents, unpack_pieces
from firmtree.llm.queries import packing_encoder
from firmtree.llm.repetition import drop_repetitive
from firmtree.scratch import new_folder, scratch_scope
from firmtree.session import get_session

# Earlier stages grow the executor heaps to their maximum, leaving less memory outside the JVM.
WORD_CACHE_BYTES = 32 << 20


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or too repetitive."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate, drop documents left blank, and recompute ``n_chars``."""
    cleaned_df = remove_boilerplate(docs).filter(F.col("text").rlike(r"\S"))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return one row per piece with its ``ids``."""
    pieces_df = unpack_pieces(pack_documents(docs, packing_encoder(WORD_CACHE_BYTES)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    """Run the pipeline over a data folder, and write the packed pieces to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces, as Parquet")
    options = parser.parse_args()
    run(get_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
