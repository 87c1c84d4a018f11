"""Queries that read a table as a stream, process the available data, and return the stored result.

When run on a schedule with the same ``folder``, each query processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from firmtree.plans.batch_search import BatchSearch
from firmtree.queries.dataset import Dataset
from firmtree.sources.snapshot_store import SnapshotStore
from firmtree.streaming.branches import BranchState
from firmtree.streaming.feeds import (
    BranchResolution,
    FeedHealth,
    LiveFootprint,
    SnapshotIngest,
)
from firmtree.streaming.searches import SearchAnswers, SearchSessions, SearchTrends


def stream_snapshot_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate incoming responses and ingest them into the snapshot store."""
    dataset = Dataset(spark, data_dir, folder)
    store = SnapshotStore(spark, dataset.output("snapshots"))
    job = SnapshotIngest(spark, dataset.output("snapshot_ingest"), store)
    return job.catch_up(dataset.stream("feed_responses"))


def stream_resolve_branches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flatten incoming branch payloads and resolve each record's head office."""
    dataset = Dataset(spark, data_dir, folder)
    job = BranchResolution(spark, dataset.output("branch_resolution"), dataset.resolver)
    return job.catch_up(dataset.stream("feed_responses"))


def stream_group_footprint(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update each group's branch counts as newer pages replace older ones."""
    dataset = Dataset(spark, data_dir, folder)
    job = LiveFootprint(
        spark, dataset.output("live_footprint"), dataset.resolver, dataset.mapping
    )
    return job.catch_up(dataset.stream("feed_responses"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track hourly failures per feed from incoming responses."""
    dataset = Dataset(spark, data_dir, folder)
    return FeedHealth(spark, dataset.output("feed_health")).catch_up(
        dataset.stream("feed_responses")
    )


def stream_branch_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the latest record for each branch code, handling out-of-order rows."""
    dataset = Dataset(spark, data_dir, folder)
    return BranchState(spark, dataset.output("branch_state")).catch_up(
        dataset.stream("branch_snapshots")
    )


def stream_search_answers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run incoming searches against the chain."""
    dataset = Dataset(spark, data_dir, folder)
    job = SearchAnswers(
        spark, dataset.output("search_answers"), BatchSearch(dataset.counted_chain)
    )
    return job.catch_up(dataset.stream("search_log"))


def stream_search_trends(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the ten most searched keywords per hour."""
    dataset = Dataset(spark, data_dir, folder)
    return SearchTrends(spark, dataset.output("search_trends")).catch_up(
        dataset.stream("search_log")
    )


def stream_search_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group each visitor's searches into sessions as they arrive."""
    dataset = Dataset(spark, data_dir, folder)
    return SearchSessions(spark, dataset.output("search_sessions")).catch_up(
        dataset.stream("search_log")
    )
