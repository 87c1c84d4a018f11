"""The branch master table: one row for every branch code ever seen."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.sources.registers import RECORD_FIELDS
from firmtree.sources.responses import flatten_records
from firmtree.sources.snapshot_store import SnapshotStore
from firmtree.sources.versioned_table import VersionedTable

MASTER_SCHEMA = "code STRING, name STRING, address STRING, phone STRING, first_seen DATE, last_seen DATE"


def latest_per_code(archive_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each code's latest record, first and last seen dates, and any ``extra_aggs``.

    This is a single order-independent aggregation, so it also works on a streaming DataFrame.
    """
    recency = F.struct(
        "snapshot_date", (-F.col("record_id")).alias("earliness"), *RECORD_FIELDS
    )
    latest_fields = [f"latest.{name}" for name in RECORD_FIELDS]
    return (
        archive_df.dropna(subset="code")
        .groupBy("code")
        .agg(
            F.max(recency).alias("latest"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            *(column.alias(name) for name, column in extra_aggs.items()),
        )
        .select("code", *latest_fields, "first_seen", "last_seen", *extra_aggs)
    )


class BranchMaster:
    """The stored master table. ``action`` records how the last merge affected each row."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark, folder, f"{MASTER_SCHEMA}, action STRING", ["code"]
        )

    def read(self) -> DataFrame:
        """Return the current version of the master table."""
        return self._table.read()

    def seed(self, archive_df: DataFrame) -> None:
        """Initialize the master table from the branch archive if it has no version yet."""
        if self._table.next_version() == 0:
            self._table.replace(latest_per_code(archive_df, action=F.lit("inserted")))

    def merge_latest(self, store: SnapshotStore) -> None:
        """Upsert the latest branch snapshot, retaining codes that are missing from it.

        Nearly every row gets a new ``last_seen``, so the result is written as a full version.
        """
        pages_df = store.latest_pages(["branches"]).select(
            "feed", "snapshot_date", "page_no", "body"
        )
        record = F.struct(*RECORD_FIELDS)
        first_record = F.min(
            F.struct("page_no", "row_no", "snapshot_date", record.alias("fields"))
        )
        records_df = flatten_records(pages_df).dropna(subset="code")
        incoming_df = records_df.groupBy("code").agg(first_record.alias("new"))
        new_record = F.col("new.fields")
        snapshot_date = F.col("new.snapshot_date")
        action = (
            F.when(F.col("new").isNull(), "absent")
            .when(F.col("first_seen").isNull(), "inserted")
            .when(record == new_record, "unchanged")
            .otherwise("updated")
        )
        merged_df = self.read().join(incoming_df, "code", "full")
        self._table.replace(
            merged_df.select(
                "code",
                *(
                    F.coalesce(new_record, record)[name].alias(name)
                    for name in RECORD_FIELDS
                ),
                F.least("first_seen", snapshot_date).alias("first_seen"),
                F.greatest("last_seen", snapshot_date).alias("last_seen"),
                action.alias("action"),
            )
        )
