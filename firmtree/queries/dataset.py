"""Access to the input tables and the intermediate results shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from firmtree.functions.text import strip_text_columns
from firmtree.jobs.build import publish_chain
from firmtree.jobs.ingest import ingest
from firmtree.plans.chain import build_chain, count_chain, count_copies
from firmtree.plans.futures import resolve_links
from firmtree.plans.resolution import HeadResolver, resolve_history
from firmtree.scratch import new_folder
from firmtree.sources.commented_csv import parse_csv, write_lines
from firmtree.sources.registers import get_latest_snapshot
from firmtree.sources.snapshot_store import SnapshotStore
from firmtree.sources.tables import read_table, stream_table
from firmtree.sources.warehouse import Warehouse


class Dataset:
    """Exposes the tables in ``data_dir`` by name and lazily derives shared results.

    Query output is written under ``folder``, or under a new scratch folder if none is given.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, table)

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(self._spark, self._data_dir, table)

    def output(self, name: str) -> str:
        """Return the output path for ``name``."""
        self._folder = self._folder or new_folder(self._spark, "query")
        return f"{self._folder}/{name}"

    @cached_property
    def heads(self) -> DataFrame:
        """The latest snapshot of the head register."""
        return get_latest_snapshot(self["head_snapshots"])

    @cached_property
    def branches(self) -> DataFrame:
        """The latest snapshot of the branch register."""
        return get_latest_snapshot(self["branch_snapshots"])

    @cached_property
    def mapping(self) -> DataFrame:
        """The published firm-to-group mapping, with surrounding whitespace stripped."""
        return strip_text_columns(self["firm_to_group"])

    @cached_property
    def edited_mapping(self) -> DataFrame:
        """The pending version of the mapping, parsed from its CSV lines."""
        return parse_csv(self["mapping_lines"]).rows

    @cached_property
    def resolver(self) -> HeadResolver:
        """A name resolver built from the current heads and the aliases."""
        return HeadResolver(self.heads, self["head_aliases"])

    @cached_property
    def resolved(self) -> DataFrame:
        """The current branches with their head offices."""
        return self.resolver.resolve_branches(self.branches)

    @cached_property
    def chain(self) -> DataFrame:
        """The current branches with their head offices and groups."""
        return build_chain(self.resolved, self.mapping)

    @cached_property
    def counted_chain(self) -> DataFrame:
        """The distinct rows of the chain, with a ``copies`` count."""
        return count_copies(self.resolved, self.mapping)

    @cached_property
    def counted_names(self) -> DataFrame:
        """The distinct branch, head and group name combinations, with a ``copies`` count."""
        return count_copies(self.resolved, self.mapping, ["name"])

    @cached_property
    def chain_counts(self) -> DataFrame:
        """The number of chain rows per group and head office."""
        return count_chain(self.resolved, self.mapping)

    @cached_property
    def history(self) -> DataFrame:
        """Every archived branch with its head office as of the snapshot date."""
        archives = self["branch_snapshots"], self["head_snapshots"]
        return resolve_history(*archives, self["head_aliases"])

    @cached_property
    def broker_links(self) -> DataFrame:
        """The links from futures firms to introducing brokers, each resolved to its head office."""
        return resolve_links(self["futures_ib"], self.resolver)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse that tables are published to."""
        return Warehouse(self._spark, self.output("warehouse"))

    def publish(self) -> Warehouse:
        """Publish the current chain."""
        publish_chain(self.warehouse, self.resolved, self.mapping)
        return self.warehouse

    def store_snapshots(self) -> SnapshotStore:
        """Ingest the landed responses."""
        ingest(self["feed_responses"], self.output("snapshots"))
        return SnapshotStore(self._spark, self.output("snapshots"))

    def export_mapping_files(self) -> str:
        """Write the edited mapping as CSV files to a scratch folder and return its path."""
        folder = new_folder(self._spark, "mapping")
        write_lines(self["mapping_lines"], folder)
        return folder
