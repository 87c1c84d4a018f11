"""The raw layer: uncleaned responses as JSON Lines, partitioned by verdict, feed, date and version.

    <folder>/responses/verdict=ok/feed=heads/snapshot_date=2025-04-01/version=000000003-merged/
    <folder>/responses/verdict=bad_json/feed=heads/snapshot_date=2025-04-01/version=000000004-added/
    <folder>/receipts/000000003-merged/

The store is append-only. Each write adds new version partitions, which are committed only once its
receipt, a table of the ingested response ids, is complete. A snapshot consists of its latest
merged version and any versions appended after it. Older versions may be expired.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmtree.errors import SnapshotError
from firmtree.filesystem import (
    list_child_names,
    is_complete,
    get_fs_and_path,
    version_path,
    list_versions,
)
from firmtree.functions.dates import parse_day, utc_day
from firmtree.sources.responses import (
    FAILURE_VERDICTS,
    FEED_KEYS,
    OK,
    PAGE_KEY,
    is_usable,
    get_latest_responses,
    validate_and_rewrite,
)

_SCHEMA = (
    "verdict STRING, feed STRING, snapshot_date DATE, page_no BIGINT, response_id BIGINT, "
    "fetched_at TIMESTAMP, status INT, record_count BIGINT, body STRING"
)
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_MERGED, _ADDED = "merged", "added"

# The partition value that Spark writes for an empty string and reads back as null.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Snapshot = tuple[str, date]


class SnapshotStore:
    """Versioned storage for daily feed snapshots and rejected responses."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = f"{folder}/responses"
        self._receipts = f"{folder}/receipts"
        self.folder = folder

    def pages(self, snapshots: Iterable[Snapshot] | None = None) -> DataFrame:
        """Return the stored pages of the given snapshots, or of all snapshots by default."""
        return self._read_once(self._live_versions([OK], snapshots))

    def latest_pages(self, feeds: Iterable[str] | None = None) -> DataFrame:
        """Return the pages of each feed's latest snapshot, without listing older snapshots' files.

        ``feeds`` defaults to heads, branches and any other stored feeds. Raises
        ``SnapshotError`` if one of them has no snapshot.
        """
        latest_paths = {}
        for (feed, _), folder in sorted(self._folders(OK).items(), reverse=True):
            if feed not in latest_paths and (paths := self._live_paths([folder])[0]):
                latest_paths[feed] = paths
        requested_feeds = list(feeds or dict.fromkeys([*FEED_KEYS, *latest_paths]))
        for feed in requested_feeds:
            if feed not in latest_paths:
                raise SnapshotError(
                    f"The feed '{feed}' has no snapshot in {self.folder}."
                )
        return self._read_once([latest_paths[feed] for feed in requested_feeds])

    def rejected(self) -> DataFrame:
        """Return the responses that failed validation, each with its verdict."""
        return self._read_once(self._live_versions(FAILURE_VERDICTS))

    def received_ids(self) -> DataFrame:
        """Return every ingested ``response_id``, whether stored, superseded or rejected."""
        paths = (path for _, path in list_versions(self._spark, self._receipts))
        committed_paths = (path for path in paths if is_complete(self._spark, path))
        return self._spark.read.schema("response_id BIGINT").parquet(*committed_paths)

    def merge(self, responses: DataFrame, snapshots: Sequence[Snapshot]) -> None:
        """Validate the ``responses`` for ``snapshots`` and upsert them into a new merged version.

        A stored page is kept unless there is a newer valid copy of it.
        """
        snapshot_keys = self._spark.createDataFrame(
            pa.table(list(zip(*snapshots)), ["feed", "day"])
        )
        dated_responses = responses.withColumn("day", utc_day("fetched_at"))
        incoming = dated_responses.join(
            F.broadcast(snapshot_keys), snapshot_keys.columns, "left_semi"
        )
        existing = self._read(self._live_versions([OK, *FAILURE_VERDICTS], snapshots))
        validated = validate_and_rewrite(incoming).select(*existing.columns)
        self._commit(existing.union(validated), incoming, _MERGED)

    def append(self, responses: DataFrame) -> None:
        """Append validated ``responses`` without rewriting snapshots, which suits micro-batches.

        Readers see only the latest copy of a page, so duplicate or late appends are safe.
        """
        self._commit(responses, responses, _ADDED)

    def _commit(
        self, responses: DataFrame, received: DataFrame, commit_type: str
    ) -> None:
        last_version = max(
            (number for number, _ in list_versions(self._spark, self._receipts)),
            default=-1,
        )
        receipt_path = version_path(self._receipts, last_version + 1, commit_type)
        # Reserve the version with an empty folder so a later run cannot commit a failed run's files.
        fs, hadoop_path = get_fs_and_path(self._spark, receipt_path)
        fs.mkdirs(hadoop_path)
        self._write(responses, version=receipt_path.rpartition("/")[2])
        received.select("response_id").write.mode("append").parquet(receipt_path)

    def _write(self, responses: DataFrame, version: str) -> None:
        deduplicated = _deduplicate_responses(
            responses.select(*StructType.fromDDL(_SCHEMA).names)
        )
        writer = deduplicated.withColumn("version", F.lit(version)).write.options(
            **_JSON_OPTIONS
        )
        writer = writer.partitionBy("verdict", "feed", "snapshot_date", "version")
        # All these partitions are new. Dynamic overwrite is used only to give the job its own
        # staging folder, whereas append mode would also commit the task output of a killed job.
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").json(
            self._table
        )

    def _read_once(self, snapshot_paths: list[list[str]]) -> DataFrame:
        """Read snapshots, deduplicating only if one has multiple versions.

        Pages are unique within a version, so the shuffle can otherwise be skipped.
        """
        responses = self._read(snapshot_paths)
        return (
            _deduplicate_responses(responses)
            if any(len(paths) > 1 for paths in snapshot_paths)
            else responses
        )

    def _read(self, snapshot_paths: list[list[str]]) -> DataFrame:
        paths = [path for paths in snapshot_paths for path in paths]
        reader = self._spark.read.schema(f"{_SCHEMA}, version STRING")
        reader = reader.options(mode="FAILFAST", **_JSON_OPTIONS)
        if paths:
            reader = reader.option("basePath", self._table)
        return reader.json(paths).drop("version").fillna({"feed": ""})

    def _live_versions(
        self, verdicts: Sequence[str], snapshots: Iterable[Snapshot] | None = None
    ) -> list[list[str]]:
        requested_snapshots = None if snapshots is None else set(snapshots)
        return self._live_paths(
            folder
            for verdict in verdicts
            for snapshot, folder in self._folders(verdict).items()
            if requested_snapshots is None or snapshot in requested_snapshots
        )

    def _live_paths(self, snapshot_folders: Iterable[str]) -> list[list[str]]:
        """List each snapshot's committed version paths, from the latest back to the last merge."""
        is_committed = cache(
            lambda version: is_complete(self._spark, f"{self._receipts}/{version}")
        )
        snapshot_paths = []
        for folder in snapshot_folders:
            snapshot_paths.append([])
            for version, path in reversed(self._partitions(folder, "version")):
                if is_committed(version):
                    snapshot_paths[-1].append(path)
                    if version.endswith(_MERGED):
                        break
        return snapshot_paths

    def _folders(self, verdict: str) -> dict[Snapshot, str]:
        """Map each feed and date to its partition folder, ignoring names without a valid date."""
        snapshot_folders = {}
        for feed, feed_folder in self._partitions(
            f"{self._table}/verdict={verdict}", "feed"
        ):
            for date_str, snapshot_folder in self._partitions(
                feed_folder, "snapshot_date"
            ):
                if day := parse_day(date_str):
                    snapshot_folders["" if feed == _EMPTY_PARTITION else feed, day] = (
                        snapshot_folder
                    )
        return snapshot_folders

    def _partitions(self, folder: str, column: str) -> list[tuple[str, str]]:
        names = [
            name
            for name in list_child_names(self._spark, folder)
            if name.startswith(f"{column}=")
        ]
        return [(unquote(name.partition("=")[2]), f"{folder}/{name}") for name in names]


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep the latest valid response per page and one copy of each rejected response."""
    keyed_responses = responses.withColumn(
        "rejected_id", F.when(~is_usable(), F.col("response_id"))
    )
    return get_latest_responses(keyed_responses, [*PAGE_KEY, "rejected_id"]).drop(
        "rejected_id"
    )
