"""Data quality and history queries on the archived registers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.functions.text import branch_key, text_key
from firmtree.jobs.archive import backfill, deduplicate, store_versions
from firmtree.jobs.master import BranchMaster
from firmtree.jobs.register_archive import RegisterArchives
from firmtree.operators.ranking import number_within_groups
from firmtree.plans import history
from firmtree.plans.quality import check_completeness, profile_register
from firmtree.queries.dataset import Dataset
from firmtree.sources.dated_files import write_dated_files
from firmtree.sources.registers import (
    union_registers,
    build_snapshot_calendar,
    snapshot_dates,
)
from firmtree.sources.responses import FEED_KEYS, RECORD_COLUMNS


def register_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, encoded, duplicate and conflicting records in every register snapshot."""
    data = Dataset(spark, data_dir)
    return union_registers(
        profile_register(data["head_snapshots"], text_key("name")),
        profile_register(data["branch_snapshots"], branch_key("name")),
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots that appear truncated compared with the previous snapshot."""
    data = Dataset(spark, data_dir)
    return union_registers(
        check_completeness(data["head_snapshots"]),
        check_completeness(data["branch_snapshots"]),
    )


def dedupe_branches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate by snapshot and code, quarantine dropped records, and list each outcome."""
    data = Dataset(spark, data_dir, folder)
    deduplicated, quarantined = deduplicate(
        data["branch_snapshots"], data.output("archive")
    )
    return deduplicated.unionByName(quarantined).select(
        "record_id", "fate", "kept_record_id"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the branches and heads that opened, closed or changed between consecutive snapshots."""
    data = Dataset(spark, data_dir)
    return union_registers(
        history.diff_snapshots(data["head_snapshots"]),
        history.diff_snapshots(data["branch_snapshots"]),
    )


def branch_versions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the branch archive into one row per record version, with its validity period."""
    data = Dataset(spark, data_dir, folder)
    return store_versions(data["branch_snapshots"], data.output("archive"))


def branch_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the latest landed snapshot into a master table of every branch code ever seen."""
    data = Dataset(spark, data_dir, folder)
    master = BranchMaster(spark, data.output("master"))
    master.seed(data["branch_snapshots"])
    master.merge_latest(data.store_snapshots())
    return master.read()


def archive_import(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each landed snapshot to a dated JSON file and import the files into the archives."""
    data = Dataset(spark, data_dir, folder)
    pages = data.store_snapshots().pages().filter(F.col("feed").isin(*FEED_KEYS))
    write_dated_files(pages, data.output("dated_files"))
    archives = RegisterArchives(spark, data.output("registers"))
    archives.seed("heads", data["head_snapshots"])
    archives.seed("branches", data["branch_snapshots"])
    archives.import_files(data.output("dated_files"))
    snapshot_key = ["register", "snapshot_date"]
    records = union_registers(archives.read("heads"), archives.read("branches"))
    numbered = number_within_groups(records, snapshot_key, ["record_id"], stored=True)
    return numbered.select(*snapshot_key, "row_no", "record_id", *RECORD_COLUMNS)


def resolve_as_of(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Resolve every archived branch against the head register as of its snapshot date."""
    data = Dataset(spark, data_dir, folder)
    archives = data["branch_snapshots"], data["head_snapshots"]
    return backfill(*archives, data["head_aliases"], data.output("archive"))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many branches in each snapshot resolve to a head office and a parent group."""
    data = Dataset(spark, data_dir)
    return history.track_coverage(data.history, data.mapping)


def head_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count branch transfers between head offices to detect sales and mergers."""
    data = Dataset(spark, data_dir)
    return history.count_transfers(
        data.history, build_snapshot_calendar(data["branch_snapshots"])
    )


def footprint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each parent group's branch and head office counts across all snapshots."""
    data = Dataset(spark, data_dir)
    dates = snapshot_dates(data["branch_snapshots"])
    return history.track_footprints(data.history, data.mapping, dates)


def approx_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each head office's distinct branch count, per month and overall."""
    return history.estimate_branch_counts(Dataset(spark, data_dir).history)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of branches per head office in every snapshot."""
    return history.estimate_size_quantiles(Dataset(spark, data_dir).history)
