"""Upserts on plain Parquet, for jobs that read and update the same table.

An interrupted in-place overwrite would lose the table. Instead, every write goes to a new numbered
folder that becomes visible to readers only once it is complete:

    <folder>/000000000-full/    all rows
    <folder>/000000001-delta/   rows for the changed keys

A merge writes a delta, with periodic compaction into a full version to keep reads cheap. Folders
older than the second most recent full version are no longer read and may be expired.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmtree.filesystem import is_complete, version_path, list_versions
from firmtree.operators.joins import skew_join

MAX_DELTAS = 16


class VersionedTable:
    """A table with the DDL ``schema``, upserted on ``keys`` using null-safe equality.

    Set ``few_keys`` when key cardinality does not grow with the row count, as with calendar days.
    The changed keys are then broadcast, so reads never shuffle the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        *,
        few_keys: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._few_keys = few_keys

    def next_version(self) -> int:
        """Return the latest complete version number plus one, or 0 for a new table."""
        return max(self._live_versions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        paths = sorted(self._live_versions(before).values())
        base_df = self._spark.read.schema(self._schema).parquet(*paths[:1])
        if len(paths) <= 1:
            return base_df
        reader = self._spark.read.schema(
            f"{self._schema}, _version BIGINT, _deleted BOOLEAN"
        )
        return self._apply(base_df, reader.parquet(*paths[1:]))

    def read_keys(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only the rows whose keys occur in ``keys_df``."""
        keys = keys_df.select(*self._keys).distinct()
        return skew_join(
            self.read(before), keys, self._keys, "left_semi", nulls_equal=True
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows.select(*self._columns), self.next_version(), "full")

    def merge(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows for their keys, and drop the ``deleted`` keys.

        Merging an already complete ``version`` is a no-op, so batch replays are idempotent.
        """
        live_versions = self._live_versions()
        next_version = max(live_versions, default=-1) + 1
        version = next_version if version is None else version
        if version < next_version:
            return
        if not live_versions:
            self._write(rows.select(*self._columns), version, "full")
            return
        changes = rows.select(*self._columns, F.lit(False).alias("_deleted"))
        if deleted is not None:
            tombstones = deleted.select(*self._keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", F.lit(version).cast("long"))
        if len(live_versions) > MAX_DELTAS:
            self._write(self._apply(self.read(), changes), version, "full")
        else:
            self._write(changes, version, "delta")

    def _apply(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        latest = changes.groupBy(*self._keys).agg(F.max("_version").alias("_version"))
        latest = F.broadcast(latest) if self._few_keys else latest
        unchanged = skew_join(rows, latest, self._keys, "left_anti", nulls_equal=True)
        current = skew_join(
            changes, latest, [*self._keys, "_version"], "left_semi", nulls_equal=True
        )
        return unchanged.unionByName(
            current.filter(~F.col("_deleted")).select(*self._columns)
        )

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        rows.write.mode("overwrite").parquet(version_path(self._folder, version, kind))

    def _live_versions(self, before: int | None = None) -> dict[int, str]:
        """Map version numbers to paths for the latest complete full version and later deltas."""
        paths = {}
        for version, path in list_versions(self._spark, self._folder):
            if (before is None or version < before) and is_complete(self._spark, path):
                paths[version] = path
                if path.endswith("full"):
                    break
        return paths
