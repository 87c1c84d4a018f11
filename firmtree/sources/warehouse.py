"""The published layer: Parquet tables in one folder, and the chain as a catalog view over them.

    <folder>/branches/000000007-1c9e52f0/part-*.parquet

A table is replaced by writing a new version. Searches keep reading the latest complete version
while a build runs or after it fails. Older versions are no longer read and may be expired.

Readers access the files directly. Only publishers use the catalog, and they never drop catalog
objects, so the view remains available during publishing.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmtree.errors import NotPublishedError
from firmtree.filesystem import latest_version_path, get_fs_and_path, next_version_path
from firmtree.plans.chain import LINKS_SCHEMA, build_chain, count_links

HEADS = "heads"
BRANCHES = "branches"
MAPPING = "firm_to_group"
REJECTED_MAPPING_LINES = "rejected_mapping_lines"
CHAIN_VIEW = "v_chain"

# Also joining on the hash lets Spark split a skewed head office; see ``operators.joins.skew_join``.
_CHAIN_VIEW_SQL = """
    SELECT branch.code AS branch_code, branch.name AS branch_name, branch.head_name,
           mapping.group_name, branch.address
    FROM {branches} AS branch
    LEFT JOIN {mapping} AS mapping
      ON xxhash64(mapping.firm) = xxhash64(branch.head_name) AND mapping.firm = branch.head_name
"""
_CHAIN_SOURCE_SCHEMAS = {
    BRANCHES: "code STRING, name STRING, head_name STRING, address STRING",
    MAPPING: "firm STRING, group_name STRING",
}


@dataclass(frozen=True)
class ChainVersion:
    """Pinned versions of the chain's two source tables, unaffected by later builds."""

    spark: SparkSession
    folder: str
    paths: dict[str, str]

    @property
    def name(self) -> str:
        """An identifier that changes whenever either source table is replaced."""
        return "_".join(path.rpartition("/")[2] for path in self.paths.values())

    def table(self, table_name: str) -> DataFrame:
        """Read the columns that the chain needs from the branches or mapping table."""
        return self.spark.read.schema(_CHAIN_SOURCE_SCHEMAS[table_name]).parquet(
            self.paths[table_name]
        )

    def links(self) -> DataFrame:
        """Read the precomputed ``count_links`` result, or compute it if none is stored."""
        if path := latest_version_path(self.spark, self._links_folder):
            return self.spark.read.schema(LINKS_SCHEMA).parquet(path)
        return count_links(self.table(BRANCHES), self.table(MAPPING))

    def store_links(self) -> None:
        """Materialize the link counts so that searches do not have to recompute them."""
        sorted_links = self.links().sortWithinPartitions("group_name")
        sorted_links.write.parquet(next_version_path(self.spark, self._links_folder))

    @property
    def _links_folder(self) -> str:
        return f"{self.folder}/links/{self.name}"


class Warehouse:
    """The tables under ``folder``, registered on publish in a database named by the path's hash."""

    def __init__(self, spark: SparkSession, folder: str):
        fs, path = get_fs_and_path(spark, folder)
        self.spark = spark
        self.folder = fs.makeQualified(path).toString()
        self.database = (
            f"firmtree_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )

    @property
    def view_name(self) -> str:
        """The qualified name of the chain view, queryable from SQL once published."""
        return f"{self.database}.{CHAIN_VIEW}"

    def has(self, table_name: str) -> bool:
        """Return whether ``table_name`` has been published."""
        return (
            latest_version_path(self.spark, f"{self.folder}/{table_name}") is not None
        )

    def table(self, table_name: str) -> DataFrame:
        """Read a published table."""
        return self.spark.read.parquet(self._path(table_name))

    def edition(self) -> ChainVersion:
        """Return the current versions of the chain's source tables."""
        paths = {
            table_name: self._path(table_name) for table_name in _CHAIN_SOURCE_SCHEMAS
        }
        return ChainVersion(self.spark, self.folder, paths)

    def chain(self) -> DataFrame:
        """Read the chain from the files: one row per branch and mapping row of its head office."""
        version = self.edition()
        return build_chain(version.table(BRANCHES), version.table(MAPPING))

    def view(self) -> DataFrame:
        """Read the chain through the published catalog view, as a SQL client would."""
        return self.spark.table(self.view_name)

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Replace the contents of ``table_name`` with ``df``."""
        df.write.parquet(next_version_path(self.spark, f"{self.folder}/{table_name}"))
        self._register(table_name, df.schema)

    def publish_view(self) -> None:
        """Create the chain view in the catalog, and a temporary ``v_chain`` view for this session.

        The view references the tables by name, so it picks up their new versions.
        """
        tables = {
            "branches": self._register(BRANCHES),
            "mapping": self._register(MAPPING),
        }
        view_sql = _CHAIN_VIEW_SQL.format(**tables)
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.view_name} AS {view_sql}")
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {CHAIN_VIEW} AS {view_sql}")

    def _path(self, table_name: str) -> str:
        if path := latest_version_path(self.spark, f"{self.folder}/{table_name}"):
            return path
        raise NotPublishedError(
            f"The table '{table_name}' has not been published in {self.folder}. Run a build first."
        )

    def _register(self, table_name: str, schema: StructType | None = None) -> str:
        """Point the catalog's external table at the latest version, and return its full name."""
        spark = self.spark
        path = self._path(table_name)
        full_name = f"{self.database}.{table_name}"
        if not spark.catalog.tableExists(full_name):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION ?",
                [self.folder],
            )
            spark.catalog.createTable(full_name, path, "parquet", schema)
            return full_name
        spark.sql(f"ALTER TABLE {full_name} SET LOCATION ?", [path])
        existing_columns = spark.table(full_name).columns
        if new_fields := [
            field for field in schema or () if field.name not in existing_columns
        ]:
            columns_ddl = StructType(new_fields).toNullable().toDDL()
            spark.sql(f"ALTER TABLE {full_name} ADD COLUMNS ({columns_ddl})")
        return full_name
