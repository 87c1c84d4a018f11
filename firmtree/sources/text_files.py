"""Read and write explicitly named text files for users and downstream programs.

    <folder>/000000002-7d41c0aa/heads_2025-04-01.json

Files are replaced together as a new version, so an interrupted write never mixes old and new files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.errors import InputError
from firmtree.filesystem import (
    list_child_names,
    latest_version_path,
    get_fs_and_path,
    next_version_path,
    require_path,
    list_versions,
)
from firmtree.operators.ranking import number_within_groups


def write_version(lines: DataFrame, order_by: Sequence[str], folder: str) -> None:
    """Write a new version with one file per ``file_name``, sorting ``line_text`` by ``order_by``.

    A file can only have one writer, so each is written by a single task. File names must not
    contain characters that Spark escapes in partition paths.
    """
    spark = lines.sparkSession
    version_dir = next_version_path(spark, folder)
    staging_dir = f"{version_dir}/_staging"
    sorted_df = lines.repartition("file_name").sortWithinPartitions(
        "file_name", *order_by
    )
    writer = sorted_df.select("file_name", "line_text").write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy("file_name").text(staging_dir, compression="none")

    fs, staging_path = get_fs_and_path(spark, staging_dir)
    for partition in list_child_names(spark, staging_dir):
        if file_name := partition.partition("=")[2]:
            (part_file,) = list_child_names(spark, f"{staging_dir}/{partition}")
            move_paths = (
                f"{staging_dir}/{partition}/{part_file}",
                f"{version_dir}/{file_name}",
            )
            if not fs.rename(*(get_fs_and_path(spark, path)[1] for path in move_paths)):
                raise OSError(f"Could not move {move_paths[0]} to {move_paths[1]}.")
    fs.delete(staging_path, True)
    fs.create(get_fs_and_path(spark, f"{version_dir}/_SUCCESS")[1]).close()


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the latest complete version under ``path``, or ``path`` itself if unversioned."""
    if not list_versions(spark, require_path(spark, path)):
        return path
    if version_dir := latest_version_path(spark, path):
        return version_dir
    raise InputError(f"No edition in {path} was written to its end.")


def number_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``paths`` recursively as ``file_name``, ``line_id`` (1-based) and ``line_text``.

    Large files are read in parallel. A folder of Spark part files is treated as one file.
    """
    numbered_df = number_within_groups(
        scan_lines(spark, paths), ["file_name"], ["part", "split", "place"]
    )
    return numbered_df.select(
        "file_name", F.col("row_no").alias("line_id"), "line_text"
    )


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``file_name`` and ``line_text`` with line-order keys ``part``, ``split``, ``place``."""
    file_path = F.col("_metadata.file_path")
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        F.regexp_replace(file_path, r"/part-\d+-[^/]*\.txt\z", "").alias("file_name"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
        F.regexp_extract(file_path, r"/part-(\d+)-[^/]*\z", 1)
        .try_cast("long")
        .alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
