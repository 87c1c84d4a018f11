"""Manually maintained CSV files with a header, ``#`` comments and missing-value tokens.

Spark's CSV reader supports neither trailing comments nor multiple missing-value tokens, so each
line is parsed with a single regular expression instead.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.functions.text import strip
from firmtree.operators.joins import skew_join
from firmtree.operators.ranking import number_rows
from firmtree.sources.text_files import (
    get_current_version_path,
    number_lines,
    write_version,
)

# The mapping's second column is renamed because "group" is a reserved word in SQL.
MAPPING_HEADER = "firm,group"
MAPPING_COLUMNS = ("firm", "group_name")
ROWS_PER_FILE = 100_000

# Field values that are parsed as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "NULL", "null", "NaN", "nan", "None")

# Two capture groups: quoted text at the very start of the field, and the unquoted text after it.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|(?!"))([^,#]*+)'
_BLANK_OR_COMMENT_PATTERN = r"\A[ \t]*+(?:#|\z)"
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class ParsedCsv:
    """The parsed fields of valid lines (``rows``) and the text of malformed ones (``rejected``).

    Both identify the source line by ``file_name`` and ``line_id``.
    """

    rows: DataFrame
    rejected: DataFrame


def parse_csv(lines: DataFrame, columns: Sequence[str] = MAPPING_COLUMNS) -> ParsedCsv:
    """Parse ``file_name``, ``line_id``, ``line_text`` rows into trimmed string ``columns``.

    Each file's first non-blank, non-comment line is its header and is skipped. A line with an
    unclosed quote or too many fields is rejected; missing fields are null.
    """
    text = F.col("line_text")
    line_pattern = (
        rf"(?s)\A{_FIELD_PATTERN}"
        + f"(?:,{_FIELD_PATTERN})?+" * (len(columns) - 1)
        + r"(?:#.*)?\z"
    )
    content_lines = lines.filter(~text.rlike(_BLANK_OR_COMMENT_PATTERN))
    headers = content_lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    data_lines = skew_join(
        content_lines, headers, ["file_name", "line_id"], "left_anti"
    )
    fields = [
        _extract_field(line_pattern, position).alias(name)
        for position, name in enumerate(columns)
    ]
    return ParsedCsv(
        rows=data_lines.filter(text.rlike(line_pattern)).select(
            "line_id", "file_name", *fields
        ),
        rejected=data_lines.filter(~text.rlike(line_pattern)).select(
            "line_id", "file_name", "line_text"
        ),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a file, all files under a folder, or a folder's latest version."""
    return number_lines(spark, [get_current_version_path(spark, path)])


def write_lines(lines: DataFrame, folder: str) -> None:
    """Export a table of lines to a new ``folder`` as files readable by ``read_lines``.

    File names are sanitized for portability, with a hash suffix to avoid collisions. Readers skip
    one byte order mark (BOM) at the start of a file, so a first line's own BOM is doubled.
    """

    def mark_file_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_file = None
        for batch in batches:
            files = batch["file"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "is_first", pa.array(files != np.append(previous_file, files[:-1]))
            )
            previous_file = files[-1]

    sanitized_name = F.left(F.regexp_replace("file_name", r"[^\w.-]", "_"), F.lit(100))
    file_name = F.concat_ws("-", sanitized_name, F.hex(F.xxhash64("file_name")))
    ordered = lines.select(file_name.alias("file"), "line_id", "line_text").orderBy(
        "file", "line_id"
    )
    flagged = ordered.mapInArrow(
        mark_file_starts, f"{ordered.schema.toDDL()}, is_first BOOLEAN"
    )
    needs_extra_bom = F.col("is_first") & F.col("line_text").startswith(
        _BYTE_ORDER_MARK
    )
    text = F.concat(
        F.when(needs_extra_bom, _BYTE_ORDER_MARK).otherwise(""), "line_text"
    )
    writer = (
        flagged.sortWithinPartitions("file", "line_id")
        .select("file", text.alias("text"))
        .write
    )
    writer.option("maxRecordsPerFile", 0).partitionBy("file").text(
        folder, lineSep="\r\n"
    )


def write_mapping(mapping: DataFrame, folder: str) -> None:
    """Write trimmed, single-line values as a new version of ``folder``, readable by ``read_lines``.

    Values round-trip exactly. A value that matches a missing-value token gets a trailing space.
    """
    numbered = number_rows(mapping.select(*MAPPING_COLUMNS), MAPPING_COLUMNS)
    file_no = F.floor((F.col("row_no") - 1) / ROWS_PER_FILE)
    text = F.concat_ws(",", *map(_escape_field, MAPPING_COLUMNS))
    rows = numbered.select(file_no.alias("id"), "row_no", text.alias("line_text"))
    file_ids = mapping.sparkSession.range(max(-(-numbered.count() // ROWS_PER_FILE), 1))
    lines = rows.union(file_ids.select("id", F.lit(0), F.lit(MAPPING_HEADER)))
    file_name = F.format_string("firm_to_group_%05d.csv", "id").alias("file_name")
    write_version(lines.select(file_name, "row_no", "line_text"), ["row_no"], folder)


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Read ``prefix,head_name`` files as aliases, numbered in file and line order."""
    columns = ["prefix", "head_name"]
    rows = parse_csv(read_lines(spark, path), columns).rows.dropna(subset=columns)
    numbered = number_rows(rows, ["file_name", "line_id"])
    return numbered.select(F.col("row_no").alias("alias_id"), *columns)


def _escape_field(column: str) -> Column:
    value = F.col(column)
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(value.isin(*MISSING_TOKENS), F.concat(value, F.lit(" ")))
        .when(value.rlike('[",#]'), quoted)
        .otherwise(value)
    )


def _extract_field(line_pattern: str, position: int) -> Column:
    quoted, unquoted = (
        F.regexp_extract("line_text", line_pattern, 2 * position + group)
        for group in (1, 2)
    )
    value = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted)
    return F.when(~value.isin(*MISSING_TOKENS), strip(value))
