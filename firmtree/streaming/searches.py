"""Streaming jobs that process the search log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmtree.functions.columns import ColumnOrName
from firmtree.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    time_slot,
    utc_hour,
)
from firmtree.operators.ranking import top_k
from firmtree.plans.batch_search import BatchSearch
from firmtree.plans.search_log import with_stripped_keyword
from firmtree.sources.versioned_table import VersionedTable
from firmtree.streaming.job import AppendTable, StreamJob, deduplicate_stream


class SearchAnswers(StreamJob):
    """Runs incoming searches against a precomputed chain."""

    def __init__(self, spark: SparkSession, folder: str, searcher: BatchSearch):
        super().__init__(spark, folder)
        self._searcher = searcher
        self._answers = AppendTable(
            spark,
            f"{folder}/answers",
            "search_id BIGINT, hit_count BIGINT, group_count BIGINT, footprint_branches BIGINT, "
            "first_group STRING",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.select("search_id", "keyword"), "search_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._answers.append(self._searcher.summaries(batch), batch_id)

    def result(self) -> DataFrame:
        return self._answers.read()


class SearchTrends(StreamJob):
    """Maintains the top-k search keywords per hour.

    Counts only increase, so an hour's new top-k can be computed from its previous top-k and the
    keywords updated in the batch. All other counts stay in the state store and are not read.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, listed: int = 10):
        super().__init__(spark, folder)
        self._listed = listed
        schema = (
            "window_start TIMESTAMP, row_no BIGINT, keyword STRING, searches BIGINT"
        )
        self._leaders = VersionedTable(
            spark, f"{folder}/leaders", schema, ["window_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(
                with_stripped_keyword(stream.drop("visitor_id")), "search_id"
            )
            .groupBy(utc_hour("searched_at").alias("window_start"), "keyword")
            .agg(F.count("*").alias("searches"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        existing = self._leaders.read_keys(batch, before=batch_id)
        candidates = (
            batch.unionByName(existing.drop("row_no"))
            .groupBy("window_start", "keyword")
            .agg(F.max("searches").alias("searches"))
        )
        top_keywords = top_k(
            candidates, ["window_start"], [F.desc("searches"), "keyword"], self._listed
        )
        self._leaders.merge(top_keywords, version=batch_id)

    def result(self) -> DataFrame:
        return self._leaders.read()


class SearchSessions(StreamJob):
    """Sessionizes searches per visitor; a late search may merge two sessions.

    Searches in the same ``gap_seconds`` time bucket always share a session and are pre-aggregated.
    Window functions then see at most one new row per visitor and bucket, even for bot traffic.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 30 * 60):
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self._sessions = VersionedTable(
            spark,
            f"{folder}/sessions",
            "visitor_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, searches BIGINT, "
            "last_search_id BIGINT, last_keyword STRING",
            ["visitor_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.dropna(subset="visitor_id"), "search_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.select(
            "visitor_id",
            F.col("searched_at").alias("session_start"),
            F.col("searched_at").alias("session_end"),
            F.lit(1).alias("searches"),
            F.col("search_id").alias("last_search_id"),
            F.col("keyword").alias("last_keyword"),
        )
        new_sessions = _merge_sessions(
            events, time_slot("session_start", self._gap_seconds)
        )
        existing = self._sessions.read_keys(batch, before=batch_id)
        self._sessions.merge(
            self._close_gaps(new_sessions.unionByName(existing)), version=batch_id
        )

    def result(self) -> DataFrame:
        return self._sessions.read().drop("last_search_id")

    def _close_gaps(self, partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("visitor_id").orderBy(
            "session_start", "last_search_id"
        )
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = micros_between(previous_end, "session_start")
        flagged = partial_sessions.withColumn(
            "opens", gap_micros > self._gap_seconds * MICROS_PER_SECOND
        )
        return _merge_sessions(
            flagged.withColumn("session", F.count_if("opens").over(window)), "session"
        )


def _merge_sessions(
    partial_sessions: DataFrame, session_key: ColumnOrName
) -> DataFrame:
    """Aggregate partial sessions into one session per visitor and ``session_key``."""
    return (
        partial_sessions.groupBy("visitor_id", session_key)
        .agg(
            F.min("session_start").alias("session_start"),
            F.sum("searches").alias("searches"),
            F.max(F.struct("session_end", "last_search_id", "last_keyword")).alias(
                "last"
            ),
        )
        .select("visitor_id", "session_start", "searches", "last.*")
    )
