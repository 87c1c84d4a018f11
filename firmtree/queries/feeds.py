"""Queries on the landed responses and the raw snapshots built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.functions.dates import snapshot_name, utc_day
from firmtree.jobs.ingest import ingest
from firmtree.plans.quality import list_missing_pages, profile_fields
from firmtree.queries.dataset import Dataset
from firmtree.reporting import log_report
from firmtree.sources import responses
from firmtree.sources.responses import PAGE_KEY, RECORD_COLUMNS
from firmtree.sources.snapshot_store import SnapshotStore
from firmtree.sources.tables import read_table


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed response as usable, an HTTP failure or invalid JSON."""
    validated = responses.validate(read_table(spark, data_dir, "feed_responses"))
    body_chars = F.length("body").cast("long").alias("body_chars")
    return validated.select(
        "response_id", "feed", "verdict", "record_count", body_chars
    ).distinct()


def json_reserialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserialize each usable payload as readable single-line JSON, with its snapshot name."""
    landed = responses.drop_http_failures(
        read_table(spark, data_dir, "feed_responses")
    ).distinct()
    usable = responses.validate_and_rewrite(landed).filter(responses.is_usable())
    return usable.select(
        "response_id",
        snapshot_name("feed", "snapshot_date").alias("snapshot_name"),
        F.col("body").alias("json_text"),
        F.length("body").cast("long").alias("text_chars"),
    )


def snapshot_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each response with its dated snapshot name and its body length in characters."""
    landed = read_table(spark, data_dir, "feed_responses")
    return landed.select(
        "response_id",
        snapshot_name("feed", utc_day("fetched_at")).alias("snapshot_name"),
        F.length("body").cast("long").alias("body_chars"),
    ).distinct()


def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the usable payloads of both feeds into records with common column names."""
    landed = responses.drop_http_failures(read_table(spark, data_dir, "feed_responses"))
    pages = landed.filter(F.col("feed").isin(*responses.FEED_KEYS))
    records = responses.flatten_records(pages.drop("fetched_at", "status").distinct())
    other_keys = F.sort_array(F.map_keys("other_fields")).alias("other_keys")
    return records.select(
        "response_id", "row_no", "feed", "page_no", *RECORD_COLUMNS, other_keys
    )


def fetch_snapshots(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the ingest job and list the pages that it stored."""
    data = Dataset(spark, data_dir, folder)
    store = SnapshotStore(spark, data.output("snapshots"))
    log_report("Stored", ingest(data["feed_responses"], store.folder))
    name = snapshot_name("feed", "snapshot_date").alias("snapshot_name")
    return store.pages().select(*PAGE_KEY, "response_id", name, "record_count")


def snapshot_write(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the ingest job and report page, record and character counts for each snapshot."""
    data = Dataset(spark, data_dir, folder)
    return ingest(data["feed_responses"], data.output("snapshots"))


def snapshot_latest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the stored pages of each feed's latest snapshot, which a build would use."""
    pages = Dataset(spark, data_dir, folder).store_snapshots().latest_pages()
    return pages.select(
        "feed", "page_no", "snapshot_date", "response_id", "record_count"
    )


def conform_columns(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Conform the latest records of both feeds to one schema, keeping unknown fields as JSON."""
    pages = (
        Dataset(spark, data_dir, folder)
        .store_snapshots()
        .latest_pages(responses.FEED_KEYS)
    )
    return responses.flatten_records(pages).select(
        *PAGE_KEY,
        "row_no",
        *RECORD_COLUMNS,
        F.to_json("other_fields").alias("other_fields")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each day's payloads to detect new fields, missing fields and type changes."""
    validated = responses.validate(read_table(spark, data_dir, "feed_responses"))
    return profile_fields(
        responses.get_latest_responses(validated.filter(responses.is_usable()))
    )


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that have no usable response on a given day, with a fallback copy."""
    return list_missing_pages(read_table(spark, data_dir, "feed_responses"))
