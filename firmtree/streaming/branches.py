"""Streaming implementation of the branch master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.jobs.master import MASTER_SCHEMA, latest_per_code
from firmtree.sources.versioned_table import VersionedTable
from firmtree.streaming.job import StreamJob


class BranchState(StreamJob):
    """Maintains the latest record per branch code from snapshot rows arriving in any order.

    The state for each code is one record and the set of its snapshot dates.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{MASTER_SCHEMA}, snapshots_seen BIGINT"
        self._codes = VersionedTable(spark, f"{folder}/codes", schema, ["code"])

    def transform(self, stream: DataFrame) -> DataFrame:
        snapshot_count = F.size(F.collect_set("snapshot_date")).cast("long")
        return latest_per_code(stream, snapshots_seen=snapshot_count)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._codes.merge(batch, version=batch_id)

    def result(self) -> DataFrame:
        return self._codes.read()
