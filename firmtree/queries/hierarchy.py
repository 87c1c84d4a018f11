"""Queries that build, publish and count the chain from branch to head office to group."""

from pyspark.sql import DataFrame, SparkSession

from firmtree.concurrency import run_concurrently
from firmtree.jobs import build
from firmtree.jobs.incremental import ChainTable
from firmtree.operators.ranking import number_rows
from firmtree.plans import chain
from firmtree.queries.dataset import Dataset
from firmtree.reporting import log_report
from firmtree.sources.commented_csv import parse_csv
from firmtree.sources.tables import SCHEMAS, read_table
from firmtree.sources.warehouse import MAPPING, REJECTED_MAPPING_LINES


def commented_csv_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the manually maintained mapping files and quarantine malformed lines."""
    data = Dataset(spark, data_dir, folder)
    parsed = parse_csv(data["mapping_lines"])
    data.warehouse.replace(REJECTED_MAPPING_LINES, parsed.rejected)
    return parsed.rows


def build_hierarchy(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the hierarchy from raw snapshots and mapping files, and return the published chain."""
    data = Dataset(spark, data_dir, folder)
    store, mapping_dir = run_concurrently(
        spark, [data.store_snapshots, data.export_mapping_files]
    )
    report = build.build(
        store.folder, mapping_dir, data["head_aliases"], data.warehouse
    )
    log_report("Published", report)
    return data.warehouse.view()


def full_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the landed responses, rebuild the hierarchy, and report what was published."""
    data = Dataset(spark, data_dir, folder)
    return build.refresh(
        data["feed_responses"],
        data.output("snapshots"),
        data.export_mapping_files(),
        data["head_aliases"],
        data.warehouse,
    )


def incremental_rebuild(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the stored chain from the landed snapshots and edited mapping; return the changes."""
    data = Dataset(spark, data_dir, folder)
    table = ChainTable(spark, data.output("chain"))
    table.seed(data.counted_chain)
    registers = build.load_registers(data.store_snapshots(), data["head_aliases"])
    return table.update(chain.count_copies(registers.branches, data.edited_mapping))


def chain_view(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the current branches and mapping as tables, and return the chain view over them."""
    return Dataset(spark, data_dir, folder).publish().view()


def view_publish(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the chain and query it by name, as any SQL client of the catalog would."""
    view_name = Dataset(spark, data_dir, folder).publish().view_name
    return spark.sql(
        "SELECT DISTINCT head_name, group_name FROM IDENTIFIER(?)", [view_name]
    )


def mapping_replace(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the chain, overwrite only its mapping with the edited one, and return the view."""
    data = Dataset(spark, data_dir, folder)
    build.replace_mapping(data.publish(), data.edited_mapping)
    return data.warehouse.view()


def table_replace(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the mapping, overwrite it with the edited version, and return the stored table."""
    data = Dataset(spark, data_dir, folder)
    for mapping in (data.mapping, data.edited_mapping):
        build.replace_mapping(data.warehouse, mapping)
    return data.warehouse.table(MAPPING)


def group_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each current branch record to its head office and parent group."""
    data = Dataset(spark, data_dir)
    joined = chain.join_groups(data.resolved, data.mapping)
    return joined.select("record_id", "head_name", "matched_by", "group_name")


def chain_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the chain's five columns without publishing anything."""
    return Dataset(spark, data_dir).chain


def mapped_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chain rows that are mapped to a parent group."""
    return chain.filter_mapped(Dataset(spark, data_dir).chain)


def chain_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all chain rows in directory order: by head office, then branch code."""
    return chain.number_chain(Dataset(spark, data_dir).counted_chain)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every input table."""
    return chain.count_rows(
        {name: read_table(spark, data_dir, name) for name in SCHEMAS}
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current branches with and without a head office."""
    return chain.compute_coverage(Dataset(spark, data_dir).resolved, "head_name")


def group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chain rows with and without a parent group."""
    return chain.compute_coverage(
        Dataset(spark, data_dir).chain_counts, "group_name", "branch_count"
    )


def group_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the branches of each head office in every parent group, in display order."""
    counts = chain.filter_mapped(Dataset(spark, data_dir).chain_counts)
    return number_rows(counts, chain.footprint_order())


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up branch counts by head office, group and market, with shares of the parent level."""
    return chain.roll_up(Dataset(spark, data_dir).chain_counts)


def group_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the parent groups by branch count in each city or county."""
    data = Dataset(spark, data_dir)
    return chain.rank_groups_by_city(data.resolved, data.mapping)
