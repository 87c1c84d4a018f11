"""Helpers for the head and branch register archives, which hold one row per record and snapshot."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_FIELDS = ("name", "address", "phone")

_MIN_ROWS_PER_TASK = 20_000


def snapshot_dates(archive: DataFrame) -> list[date]:
    """Return the sorted snapshot dates. Collects at most one value per day at any archive size."""
    return sorted(archive.agg(F.collect_set("snapshot_date")).first()[0])


def get_latest_snapshot(archive: DataFrame) -> DataFrame:
    """Return the latest snapshot's rows, filtering on a date literal so the scan can be pruned.

    A snapshot may span only a few of the archive's input splits. If that would leave most cores
    idle, it is repartitioned; a snapshot with enough splits is never shuffled.
    """
    latest_stats = (
        archive.withColumn("split", F.spark_partition_id())
        .groupBy("snapshot_date")
        .agg(F.count("*"), F.max("split") - F.min("split") + 1)
        .orderBy(F.desc("snapshot_date"))
        .first()
    )
    if latest_stats is None:
        return archive
    latest_date, row_count, num_splits = latest_stats
    snapshot = archive.filter(F.col("snapshot_date") == latest_date)
    parallelism = archive.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, row_count // _MIN_ROWS_PER_TASK)
    return (
        snapshot.repartition(num_partitions, "record_id")
        if num_partitions > 2 * num_splits
        else snapshot
    )


def build_date_table(
    spark: SparkSession, **columns: Sequence[date | None]
) -> DataFrame:
    """Build a broadcast table of date columns with one row per snapshot date."""
    table = pa.table(
        {name: pa.array(dates, pa.date32()) for name, dates in columns.items()}
    )
    return F.broadcast(spark.createDataFrame(table))


def build_snapshot_calendar(archive: DataFrame) -> DataFrame:
    """Return each ``snapshot_date`` in the archive with its ``previous_date`` and ``next_date``."""
    dates = snapshot_dates(archive)
    return build_date_table(
        archive.sparkSession,
        snapshot_date=dates,
        previous_date=[None, *dates][:-1],
        next_date=[*dates, None][1:],
    )


def deduplicate_by_code(
    archive: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Keep the first record per snapshot and non-null code, with the row count in ``records``."""
    return (
        archive.filter(F.col("code").isNotNull())
        .groupBy("code", "snapshot_date")
        .agg(
            F.min(F.struct("record_id", *fields)).alias("first"),
            F.count("*").alias("records"),
        )
        .select("snapshot_date", "code", "first.*", "records")
    )


def union_registers(heads: DataFrame, branches: DataFrame) -> DataFrame:
    """Union two tables with the same schema; a leading ``register`` column names the source."""
    return heads.select(F.lit("heads").alias("register"), "*").unionByName(
        branches.select(F.lit("branches").alias("register"), "*")
    )
