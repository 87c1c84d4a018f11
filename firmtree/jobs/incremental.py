"""Maintain a stored copy of the chain incrementally, writing only the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.functions.columns import total
from firmtree.operators.ranking import explode_copies
from firmtree.operators.stack import union_by_name
from firmtree.plans.chain import CHAIN_COLUMNS, COUNTED_CHAIN_SCHEMA
from firmtree.scratch import materialize
from firmtree.sources.versioned_table import VersionedTable


class ChainTable:
    """The chain stored as distinct rows with a ``copies`` count, as in ``count_copies``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, COUNTED_CHAIN_SCHEMA, CHAIN_COLUMNS)

    def read(self) -> DataFrame:
        """Return the stored chain, with each row repeated ``copies`` times."""
        return explode_copies(self._table.read()).select(*CHAIN_COLUMNS)

    def seed(self, counts_df: DataFrame) -> None:
        """Write the initial chain if the table has no version yet."""
        if self._table.next_version() == 0:
            self._table.replace(counts_df)

    def update(self, counts_df: DataFrame) -> DataFrame:
        """Atomically upsert and delete rows so that the table matches ``counts_df``.

        Returns the change set: each distinct row whose ``old_count`` and ``new_count`` differ.
        """
        versions = {"old_count": self._table.read(), "new_count": counts_df}
        changes_df = materialize(
            union_by_name(
                df.withColumnRenamed("copies", name) for name, df in versions.items()
            )
            .groupBy(*CHAIN_COLUMNS)
            .agg(*(total(name).alias(name) for name in versions))
            .filter(F.col("old_count") != F.col("new_count"))
        )
        if not changes_df.isEmpty():
            updates_df = changes_df.withColumnRenamed("new_count", "copies")
            is_upsert = F.col("copies") > 0
            self._table.merge(
                updates_df.filter(is_upsert), deleted=updates_df.filter(~is_upsert)
            )
        return changes_df
