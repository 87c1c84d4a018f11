"""Whole registers saved as dated JSON files, such as ``heads_2025-04-01.json``.

A file is one JSON array. Those written here have the brackets on lines of their own and whole
elements on every line between, so that many tasks can read one file. Any other layout is read too,
but by one task per file.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.errors import InputError
from firmtree.filesystem import list_child_names
from firmtree.functions.dates import SECONDS_PER_DAY, parse_day, snapshot_name
from firmtree.functions.payloads import count_records
from firmtree.operators.stack import union_by_name
from firmtree.scratch import materialize
from firmtree.sources.responses import flatten_records
from firmtree.sources.text_files import (
    get_current_version_path,
    scan_lines,
    write_version,
)

_FILE_NAME_PATTERN = r"\A(.+)_(\d{4}-\d{2}-\d{2})\.json\z"
_IDS_PER_MILLISECOND = 1 << 20

SPLIT_KEY = ("snapshot_date", "part", "split")


class DatedFile(NamedTuple):
    """A snapshot file for one ``feed`` and ``day``."""

    feed: str
    day: date
    path: str


def write_dated_files(pages: DataFrame, folder: str) -> None:
    """Concatenate JSON array pages into one file per feed and day in a new ``folder`` version."""
    file_name = snapshot_name("feed", "snapshot_date").alias("file_name")
    is_non_empty_array = F.col("body").startswith("[") & (F.col("record_count") > 0)
    last_page = F.max(F.when(is_non_empty_array, F.col("page_no"))).alias("last_page")
    files = materialize(pages.groupBy(file_name).agg(last_page))
    elements = F.col("body").substr(F.lit(2), F.length("body") - 2)
    comma = F.when(F.col("page_no") < F.col("last_page"), ",").otherwise("")
    # Safe to broadcast: there is only one file per feed and calendar day.
    non_empty_pages = (
        pages.filter(is_non_empty_array)
        .select(file_name, "*")
        .join(F.broadcast(files), "file_name")
    )
    sections = [
        files.select("file_name", F.lit("[").alias("line_text")),
        non_empty_pages.select(
            "file_name", "page_no", F.concat(elements, comma).alias("line_text")
        ),
        files.select("file_name", F.lit("]").alias("line_text")),
    ]
    lines = union_by_name(
        df.withColumn("section", F.lit(i)) for i, df in enumerate(sections)
    )
    write_version(lines, ["section", "page_no"], folder)


def list_dated_files(spark: SparkSession, folder: str) -> list[DatedFile]:
    """List the files in ``folder`` or its latest version, ignoring names without a valid date."""
    folder = get_current_version_path(spark, folder)
    files = []
    for name in list_child_names(spark, folder):
        feed, _, suffix = name.rpartition("_")
        if (
            feed
            and suffix.endswith(".json")
            and (day := parse_day(suffix.removesuffix(".json")))
        ):
            files.append(DatedFile(feed, day, f"{folder}/{name}"))
    return files


def read_records(spark: SparkSession, files: Sequence[DatedFile]) -> DataFrame:
    """Read the files' records, with the ``SPLIT_KEY`` columns that order a feed's file splits.

    The records of each split are contiguous within one partition, in file order.
    Raises ``InputError`` if a file is not a single JSON array or object.
    """
    paths = {file.path.rpartition("/")[2]: file.path for file in files}
    file_name = F.substring_index("file_name", "/", -1).alias("file_name")
    text = F.col("line_text")
    has_comma = text.endswith(",")
    elements = F.left(text, F.length(text) - has_comma.cast("int"))
    lines = scan_lines(spark, list(paths.values())).select(
        file_name,
        *("part", "split", "place"),
        has_comma.alias("has_comma"),
        F.concat(F.lit("["), elements, F.lit("]")).alias("body"),
    )
    splittable_files = _find_line_delimited_files(lines)
    pages = [lines.filter(F.col("file_name").isin(splittable_files))]
    if unsplittable_files := sorted(paths.keys() - set(splittable_files)):
        file_contents = spark.read.text(
            [paths[name] for name in unsplittable_files], wholetext=True
        )
        whole_file_pages = _with_record_count(
            file_contents.select("_metadata.file_name", F.col("value").alias("body"))
        )
        valid_files = (
            whole_file_pages.dropna(subset="count")
            .agg(F.collect_set("file_name"))
            .first()[0]
        )
        if malformed_files := set(unsplittable_files) - set(valid_files):
            raise InputError(
                f"The file {paths[min(malformed_files)]} is not a JSON array or object."
            )
        pages.append(whole_file_pages)
    feed, day = _parse_feed_and_date(F.col("file_name"))
    dated_pages = union_by_name(pages).withColumns({"feed": feed, "snapshot_date": day})
    return flatten_records(dated_pages.select("feed", *SPLIT_KEY, "body"))


def read_dated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` as responses for the ingest job, one page per file.

    Names without a valid date are ignored. ``response_id`` increases with the file's modification
    time, so rewriting a day's file replaces the previously ingested data.
    """
    files = spark.read.text(
        get_current_version_path(spark, folder), wholetext=True, pathGlobFilter="*.json"
    )
    file_name = F.col("_metadata.file_name")
    feed, day = _parse_feed_and_date(file_name)
    base_id = F.unix_millis("_metadata.file_modification_time") * _IDS_PER_MILLISECOND
    return files.select(
        (base_id + F.pmod(F.xxhash64(file_name), F.lit(_IDS_PER_MILLISECOND))).alias(
            "response_id"
        ),
        feed.alias("feed"),
        F.lit(1).cast("long").alias("page_no"),
        F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY).alias(
            "fetched_at"
        ),
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
    ).dropna(subset="fetched_at")


def _parse_feed_and_date(file_name: Column) -> tuple[Column, Column]:
    feed, day = (
        F.regexp_extract(file_name, _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return feed, day.try_cast("date")


def _with_record_count(pages: DataFrame) -> DataFrame:
    return materialize(pages.withColumn("count", count_records("body")))


def _find_line_delimited_files(lines: DataFrame) -> list[str]:
    """Find files with a ``[`` line, comma-separated lines of complete elements and a ``]`` line."""
    line_stats = lines.select(
        "file_name",
        "has_comma",
        F.struct("part", "split", "place").alias("at"),
        (F.col("body") == "[[]").alias("opens"),
        (F.col("body") == "[]]").alias("closes"),
        count_records("body").alias("count"),
    )
    position = F.col("at")
    line_count = F.count("*")
    has_records = F.col("count") > 0
    no_comma = ~F.col("has_comma")
    is_line_delimited = (
        (F.min(F.when(no_comma & F.col("opens"), position)) == F.min(position))
        & (F.max(F.when(no_comma & F.col("closes"), position)) == F.max(position))
        & (F.count_if(has_records) == line_count - 2)
        & (
            (line_count == 2)
            | (
                F.min(F.when(has_records & no_comma, position))
                == F.max(F.when(has_records, position))
            )
        )
    )
    layout_checks = line_stats.groupBy("file_name").agg(is_line_delimited.alias("fits"))
    return [row.file_name for row in layout_checks.filter("fits").collect()]
