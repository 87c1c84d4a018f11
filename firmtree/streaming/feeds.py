"""Streaming jobs that process responses from the register service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.functions.columns import total
from firmtree.functions.dates import utc_hour
from firmtree.operators.joins import skew_join
from firmtree.plans.chain import count_chain, filter_mapped
from firmtree.plans.resolution import HeadResolver
from firmtree.scratch import materialize
from firmtree.sources.responses import (
    BAD_JSON,
    HTTP_ERROR,
    PAGE_KEY,
    drop_http_failures,
    flatten_records,
    is_usable,
    get_latest_responses,
    validate,
    validate_and_rewrite,
)
from firmtree.sources.snapshot_store import SnapshotStore
from firmtree.sources.versioned_table import VersionedTable
from firmtree.streaming.job import AppendTable, StreamJob, deduplicate_stream


class SnapshotIngest(StreamJob):
    """Validates incoming responses and keeps a snapshot store up to date for the build."""

    def __init__(self, spark: SparkSession, folder: str, snapshots: SnapshotStore):
        super().__init__(spark, folder)
        self._snapshots = snapshots
        schema = "feed STRING, snapshot_date DATE, page_no BIGINT, count BIGINT"
        self._accepted = AppendTable(spark, f"{folder}/accepted", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_and_rewrite(deduplicate_stream(stream, "response_id"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._snapshots.append(batch)
        self._accepted.append(
            batch.filter(is_usable()).groupBy(*PAGE_KEY).count(), batch_id
        )

    def result(self) -> DataFrame:
        """Return each stored page with the number of usable responses that it ``superseded``."""
        superseded = (F.sum("count") - 1).alias("superseded")
        pages = self._snapshots.pages().select(*PAGE_KEY, "response_id", "record_count")
        return pages.join(
            self._accepted.read().groupBy(*PAGE_KEY).agg(superseded), list(PAGE_KEY)
        )


class BranchResolution(StreamJob):
    """Flattens incoming branch pages and appends each record with its resolved head office."""

    def __init__(self, spark: SparkSession, folder: str, resolver: HeadResolver):
        super().__init__(spark, folder)
        self._resolver = resolver
        self._records = AppendTable(
            spark,
            f"{folder}/records",
            "response_id BIGINT, row_no BIGINT, code STRING, name STRING, head_name STRING, "
            "matched_by STRING",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        pages = _filter_branch_pages(stream).select("response_id", "feed", "body")
        return flatten_records(deduplicate_stream(pages, "response_id")).select(
            "response_id", "row_no", "code", "name"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._records.append(self._resolver.resolve_branches(batch), batch_id)

    def result(self) -> DataFrame:
        return self._records.read()


class LiveFootprint(StreamJob):
    """Incrementally updates branch counts per group and head as newer pages replace older ones.

    Partial counts are stored per page. When a page is replaced, its old counts are retracted and
    the new ones added, so only the pages in the current batch are parsed and resolved.
    """

    _PAIR = ("group_name", "head_name")
    _COUNTS = "group_name STRING, head_name STRING, branch_count BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        resolver: HeadResolver,
        mapping: DataFrame,
    ):
        super().__init__(spark, folder)
        self._resolver = resolver
        self._mapping = mapping
        pages_schema = "page_no BIGINT, fetched_at TIMESTAMP, response_id BIGINT"
        self._pages = VersionedTable(
            spark, f"{folder}/pages", pages_schema, ["page_no"]
        )
        self._shares = VersionedTable(
            spark, f"{folder}/shares", f"page_no BIGINT, {self._COUNTS}", ["page_no"]
        )
        self._footprint = VersionedTable(
            spark, f"{folder}/footprint", self._COUNTS, self._PAIR
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate(_filter_branch_pages(stream)).filter(is_usable())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        pages = materialize(self._newer_pages(batch, batch_id))
        records = flatten_records(pages.select("feed", "page_no", "body"))
        resolved = self._resolver.resolve_names(
            records.select("page_no", "name"), "name"
        )
        page_counts = materialize(
            filter_mapped(count_chain(resolved, self._mapping, by=["page_no"]))
        )
        totals = materialize(self._new_counts(pages, page_counts, batch_id))
        has_branches = F.col("branch_count") > 0
        self._pages.merge(pages, version=batch_id)
        self._shares.merge(page_counts, deleted=pages, version=batch_id)
        self._footprint.merge(
            totals.filter(has_branches), totals.filter(~has_branches), version=batch_id
        )

    def result(self) -> DataFrame:
        return self._footprint.read()

    def _newer_pages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        recency = F.struct("fetched_at", "response_id")
        existing = self._pages.read(before=batch_id).select(
            "page_no", recency.alias("live")
        )
        candidates = skew_join(
            get_latest_responses(batch, ["page_no"]), existing, ["page_no"]
        )
        return candidates.filter(
            F.col("live").isNull() | (recency > F.col("live"))
        ).drop("live")

    def _new_counts(
        self, pages: DataFrame, page_counts: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return updated totals for the (group, head) pairs affected by this batch."""
        old_page_counts = self._shares.read_keys(pages, before=batch_id)
        retractions = old_page_counts.withColumn("branch_count", -F.col("branch_count"))
        deltas = page_counts.unionByName(retractions).drop("page_no")
        existing = self._footprint.read_keys(deltas, before=batch_id)
        grouped = existing.unionByName(deltas).groupBy(*self._PAIR)
        return grouped.agg(F.sum("branch_count").alias("branch_count"))


class FeedHealth(StreamJob):
    """Counts responses and failures per feed and event-time hour, including late responses."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = VersionedTable(
            spark,
            f"{folder}/hours",
            "feed STRING, window_start TIMESTAMP, responses BIGINT, http_errors BIGINT, "
            "bad_json BIGINT, records BIGINT",
            ["feed", "window_start"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(validate(stream).drop("body"), "response_id")
            .groupBy("feed", utc_hour("fetched_at").alias("window_start"))
            .agg(
                F.count("*").alias("responses"),
                F.count_if(F.col("verdict") == HTTP_ERROR).alias("http_errors"),
                F.count_if(F.col("verdict") == BAD_JSON).alias("bad_json"),
                total("record_count").alias("records"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.merge(batch, version=batch_id)

    def result(self) -> DataFrame:
        failures = F.col("http_errors") + F.col("bad_json")
        return self._hours.read().withColumn(
            "failure_rate", failures / F.col("responses")
        )


def _filter_branch_pages(responses: DataFrame) -> DataFrame:
    return drop_http_failures(responses).filter(F.col("feed") == "branches")
