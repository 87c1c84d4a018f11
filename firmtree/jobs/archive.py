"""Jobs that derive deduplicated, versioned and resolved tables from the branch archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.plans.history import compact_versions
from firmtree.plans.quality import classify_duplicates
from firmtree.plans.resolution import get_as_of_head_dates, resolve_history


def deduplicate(archive_df: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Keep one record per snapshot and code, and quarantine the rest.

    Writes the ``records/area=kept`` and ``records/area=quarantine`` partitions in a single write
    and returns both. Each row includes its classification (``fate``) and the record that was kept
    instead.
    """
    area = F.when(F.col("fate") == "kept", "kept").otherwise("quarantine")
    classified_df = classify_duplicates(archive_df).withColumn("area", area)
    path = f"{output_dir}/records"
    writer = classified_df.write.option("partitionOverwriteMode", "static").partitionBy(
        "area"
    )
    writer.mode("overwrite").parquet(path)
    stored_df = _read_with_same_schema(classified_df, path)
    is_kept = F.col("area") == "kept"
    return stored_df.filter(is_kept).drop("area"), stored_df.filter(~is_kept).drop(
        "area"
    )


def store_versions(archive_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``versions`` table, with one row per record version."""
    versions_df = compact_versions(archive_df)
    path = f"{output_dir}/versions"
    versions_df.write.mode("overwrite").parquet(path)
    return _read_with_same_schema(versions_df, path)


def backfill(
    branch_archive_df: DataFrame,
    head_archive_df: DataFrame,
    aliases: DataFrame,
    output_dir: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write ``resolved_history``: each archived branch with its head office as of the snapshot date.

    Only the partitions for ``days`` (by default, every date in the archive) are recomputed and
    overwritten. Returns the full stored table.
    """
    if days is not None:
        branch_archive_df = branch_archive_df.filter(
            F.col("snapshot_date").isin(list(days))
        )
    history_df = (
        resolve_history(branch_archive_df, head_archive_df, aliases)
        .join(get_as_of_head_dates(branch_archive_df, head_archive_df), "snapshot_date")
        .select(
            "record_id",
            "snapshot_date",
            "code",
            "heads_date",
            "head_name",
            "matched_by",
        )
    )
    path = f"{output_dir}/resolved_history"
    writer = history_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "snapshot_date"
    )
    writer.mode("overwrite").parquet(path)
    return _read_with_same_schema(history_df, path)


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
