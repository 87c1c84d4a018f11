"""Schemas and readers for the input tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from firmtree.filesystem import require_path

REGISTER_SCHEMA = "record_id BIGINT, snapshot_date DATE, code STRING, name STRING, address STRING, phone STRING"

SCHEMAS = {
    "branch_snapshots": REGISTER_SCHEMA,
    "head_snapshots": REGISTER_SCHEMA,
    "feed_responses": (
        "response_id BIGINT, feed STRING, page_no BIGINT, fetched_at TIMESTAMP, status INT, "
        "body STRING"
    ),
    "head_aliases": "alias_id BIGINT, prefix STRING, head_name STRING",
    "firm_to_group": "firm STRING, group_name STRING",
    "mapping_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "futures_ib": "futures_firm STRING, ib STRING",
    "search_log": "search_id BIGINT, searched_at TIMESTAMP, visitor_id BIGINT, keyword STRING",
    "match_reviews": "review_id BIGINT, branch_name STRING, head_name STRING, is_match BOOLEAN",
    "group_reviews": "review_id BIGINT, head_name STRING, group_name STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        require_path(spark, f"{folder}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    require_path(spark, f"{folder}/{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob so the path can be either a single file or a folder of files.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
