"""Queries on the relationships between firms: brokers, owners, mergers and shared addresses."""

from pyspark.sql import DataFrame, SparkSession

from firmtree.plans import networks
from firmtree.plans.futures import join_link_groups, count_reach
from firmtree.plans.history import count_transfers
from firmtree.queries.dataset import Dataset
from firmtree.queries.search import FIRM
from firmtree.sources.registers import build_snapshot_calendar
from firmtree.sources.tables import read_table


def futures_ib_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join futures firms and their introducing brokers to head offices and parent groups."""
    data = Dataset(spark, data_dir)
    return join_link_groups(data.broker_links, data.mapping)


def futures_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the branches that take orders for each futures firm, inside and outside its group."""
    data = Dataset(spark, data_dir)
    return count_reach(join_link_groups(data.broker_links, data.mapping), data.resolved)


def ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every mapped firm to its ultimate parent company."""
    return networks.trace_ownership(Dataset(spark, data_dir).mapping)


def ultimate_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the head offices and branches that each ultimate parent company controls."""
    data = Dataset(spark, data_dir)
    return networks.count_by_owner(data.resolved, data.mapping)


def head_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each deregistered head to the successor that now owns its branches."""
    data = Dataset(spark, data_dir)
    transfers = count_transfers(
        data.history, build_snapshot_calendar(data["branch_snapshots"])
    )
    return networks.trace_successors(data["head_snapshots"], data.heads, transfers)


def broker_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of head offices linked by shared groups or broker links."""
    data = Dataset(spark, data_dir)
    return networks.find_networks(data.heads, data.mapping, data.broker_links)


def relation_distance(
    spark: SparkSession, data_dir: str, start: str = FIRM
) -> DataFrame:
    """Compute each head office's graph distance from ``start`` and how the two are connected."""
    data = Dataset(spark, data_dir)
    return networks.compute_distances(
        data.heads, data.mapping, data.broker_links, start
    )


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster branch codes that ever shared an address or phone number, to detect code changes."""
    return networks.cluster_by_contact(read_table(spark, data_dir, "branch_snapshots"))


def near_duplicate_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current branch records that are near-duplicates by name and address."""
    return networks.find_near_duplicates(Dataset(spark, data_dir).branches)
