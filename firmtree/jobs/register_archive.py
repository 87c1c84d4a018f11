"""Store the archives of the two registers and import dated JSON files into them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.concurrency import run_concurrently
from firmtree.operators.ranking import number_rows
from firmtree.scratch import scratch_scope
from firmtree.sources.dated_files import (
    SPLIT_KEY,
    DatedFile,
    list_dated_files,
    read_records,
)
from firmtree.sources.responses import FEED_KEYS, RECORD_COLUMNS
from firmtree.sources.tables import REGISTER_SCHEMA
from firmtree.sources.versioned_table import VersionedTable

_MAX_ID = (1 << 63) - 1


class RegisterArchives:
    """One versioned archive table per register under ``folder``, using ``REGISTER_SCHEMA``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._tables = {
            feed: VersionedTable(
                spark,
                f"{folder}/{feed}",
                REGISTER_SCHEMA,
                ["snapshot_date"],
                few_keys=True,
            )
            for feed in FEED_KEYS
        }

    def read(self, register: str) -> DataFrame:
        """Return all snapshots of the ``heads`` or ``branches`` register."""
        return self._tables[register].read()

    def seed(self, register: str, archive_df: DataFrame) -> None:
        """Initialize a register's table from an existing archive if it has no version yet."""
        if self._tables[register].next_version() == 0:
            self._tables[register].replace(archive_df)

    def import_files(self, folder: str) -> None:
        """Overwrite the snapshot for each dated file in ``folder``, even a file with no records.

        Other dates and the source files are unchanged. The import is atomic per register and
        idempotent: reimporting the same files produces the same rows and ids.
        """
        files = list_dated_files(self._spark, folder)
        import_tasks = [
            partial(self._import, table, feed_files)
            for feed, table in self._tables.items()
            if (feed_files := [file for file in files if file.feed == feed])
        ]
        with scratch_scope(self._spark):
            run_concurrently(self._spark, import_tasks)

    def _import(self, table: VersionedTable, files: list[DatedFile]) -> None:
        dates = [file.day for file in files]
        records_df = read_records(self._spark, files).select(
            *SPLIT_KEY, *RECORD_COLUMNS
        )
        numbered_df = number_rows(records_df, SPLIT_KEY, in_runs=True)
        retained_df = table.read().filter(~F.col("snapshot_date").isin(dates))
        record_id = (
            F.col("row_no") - 1 + _first_free_id(retained_df, numbered_df.count())
        )
        replaced_dates_df = self._spark.range(1).select(
            F.explode(F.lit(dates)).alias("snapshot_date")
        )
        table.merge(
            numbered_df.withColumn("record_id", record_id), deleted=replaced_dates_df
        )


def _first_free_id(records_df: DataFrame, id_count: int) -> int:
    """Return the first of ``id_count`` consecutive unused ids.

    The range starts after the maximum id or, if that would overflow, in the highest free block
    below a used one.
    """
    max_used_id = records_df.agg(F.max("record_id")).first()[0] or 0
    if max_used_id + id_count < _MAX_ID:
        return max_used_id + 1
    block_bits = max(id_count.bit_length(), 1)
    used_blocks_df = records_df.select(
        F.shiftright("record_id", block_bits).alias("block")
    ).distinct()
    free_blocks_df = (
        used_blocks_df.select(F.col("block") - 1).subtract(used_blocks_df).toDF("block")
    )
    return free_blocks_df.agg(F.max("block")).first()[0] << block_bits
