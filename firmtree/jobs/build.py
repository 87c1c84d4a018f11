"""Build and publish the hierarchy from the latest raw snapshots and the mapping files."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.concurrency import run_concurrently
from firmtree.errors import SnapshotError
from firmtree.functions.columns import total
from firmtree.jobs.ingest import ingest
from firmtree.jobs.search_index import refresh_index_if_present
from firmtree.operators.stack import union_by_name
from firmtree.plans.chain import count_chain
from firmtree.plans.resolution import HeadResolver
from firmtree.scratch import materialize, scratch_scope
from firmtree.sources.commented_csv import MAPPING_COLUMNS, parse_csv, read_lines
from firmtree.sources.responses import FEED_KEYS, flatten_records
from firmtree.sources.snapshot_store import SnapshotStore
from firmtree.sources.warehouse import (
    BRANCHES,
    HEADS,
    MAPPING,
    REJECTED_MAPPING_LINES,
    Warehouse,
)

_REPORT_COLUMNS = (
    *("heads_date", "branches_date", "head_rows", "branch_rows", "mapping_rows"),
    *("matched", "unmatched", "chain_rows", "grouped_rows"),
)


@dataclass(frozen=True)
class Registers:
    """The latest records from both feeds, with every branch resolved to its head office."""

    heads: DataFrame
    branches: DataFrame


def load_registers(store: SnapshotStore, aliases: DataFrame) -> Registers:
    """Load each feed's latest snapshot and resolve the branches. The snapshot dates may differ."""
    pages_df = store.latest_pages(FEED_KEYS).select(
        "feed", "snapshot_date", "page_no", "body"
    )
    records_df = materialize(flatten_records(pages_df))
    non_empty_feeds = records_df.agg(F.collect_set("feed")).first()[0]
    for feed in FEED_KEYS:
        if feed not in non_empty_feeds:
            raise SnapshotError(
                f"The newest snapshot of the feed '{feed}' holds no records."
            )
    heads_df = records_df.filter(F.col("feed") == "heads").drop("feed")
    branches_df = records_df.filter(F.col("feed") == "branches").drop("feed")
    resolver = HeadResolver(heads_df, aliases, order=["page_no", "row_no"])
    return Registers(heads_df, resolver.resolve_branches(branches_df))


def build(
    snapshot_dir: str, mapping_path: str, aliases: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Replace the published tables and view, and return their ``summarize`` report.

    Both feeds are validated before any table is written. The snapshots are never modified.
    """
    spark = warehouse.spark
    with scratch_scope(spark):
        load = partial(load_registers, SnapshotStore(spark, snapshot_dir), aliases)
        registers, lines_df = run_concurrently(
            spark, [load, partial(read_lines, spark, mapping_path)]
        )
        mapping = parse_csv(lines_df)
        extra_tables = {
            HEADS: registers.heads,
            REJECTED_MAPPING_LINES: mapping.rejected,
        }
        publish_chain(warehouse, registers.branches, mapping.rows, **extra_tables)
    return summarize(warehouse)


def refresh(
    responses_df: DataFrame,
    snapshot_dir: str,
    mapping_path: str,
    aliases: DataFrame,
    warehouse: Warehouse,
    *,
    strict: bool = False,
) -> DataFrame:
    """Ingest responses, then build from the stored snapshots.

    The stages communicate only through files and each is idempotent, so rerunning this job
    recovers from an interruption at any point.
    """
    ingest(responses_df, snapshot_dir, strict=strict)
    return build(snapshot_dir, mapping_path, aliases, warehouse)


def publish_chain(
    warehouse: Warehouse,
    resolved_df: DataFrame,
    mapping: DataFrame,
    **extra_tables: DataFrame,
) -> None:
    """Overwrite the resolved branches, the mapping and any extra tables, and publish the view."""
    tables = {
        BRANCHES: resolved_df.drop("match_key"),
        MAPPING: mapping.select(*MAPPING_COLUMNS),
        **extra_tables,
    }
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, *table) for table in tables.items()],
    )
    run_concurrently(
        warehouse.spark,
        [warehouse.publish_view, partial(_refresh_search_tables, warehouse)],
    )


def replace_mapping(warehouse: Warehouse, mapping: DataFrame) -> None:
    """Publish an updated mapping without re-resolving branches. The view reflects it immediately."""
    warehouse.replace(MAPPING, mapping.select(*MAPPING_COLUMNS))
    if warehouse.has(BRANCHES):
        _refresh_search_tables(warehouse)


def _refresh_search_tables(warehouse: Warehouse) -> None:
    warehouse.edition().store_links()
    refresh_index_if_present(warehouse)


def remap(mapping_path: str, warehouse: Warehouse) -> None:
    """Reload the published mapping from CSV files, writing malformed lines to a rejects table."""
    with scratch_scope(warehouse.spark):
        mapping = parse_csv(read_lines(warehouse.spark, mapping_path))
        warehouse.replace(REJECTED_MAPPING_LINES, mapping.rejected)
        replace_mapping(warehouse, mapping.rows)


def summarize(warehouse: Warehouse) -> DataFrame:
    """Return a single-row report of snapshot dates and row counts from the published tables."""
    row_count = F.count("*")
    latest_date = F.max("snapshot_date")
    branches_df = warehouse.table(BRANCHES)
    mapping_df = warehouse.table(MAPPING)
    metric_dfs = [
        warehouse.table(HEADS).agg(
            latest_date.alias("heads_date"), row_count.alias("head_rows")
        ),
        branches_df.agg(
            latest_date.alias("branches_date"),
            row_count.alias("branch_rows"),
            F.count("head_name").alias("matched"),
            F.count_if(F.col("head_name").isNull()).alias("unmatched"),
        ),
        mapping_df.agg(row_count.alias("mapping_rows")),
        count_chain(branches_df, mapping_df).agg(
            total("branch_count").alias("chain_rows"),
            total("branch_count", F.isnotnull("group_name")).alias("grouped_rows"),
        ),
    ]
    return union_by_name(metric_dfs).agg(
        *(F.max(column).alias(column) for column in _REPORT_COLUMNS)
    )
