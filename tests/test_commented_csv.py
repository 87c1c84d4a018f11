"""Tests for reading and writing manually maintained CSV files. Malformed lines are synthetic."""

from collections import Counter

import pytest

from firmtree.errors import InputError
from firmtree.sources import commented_csv
from firmtree.sources.commented_csv import parse_csv, read_aliases, read_lines
from tests.support import make_input_df, settings, collect_multiset


def test_parses_comments_quotes_and_missing_values(spark, tmp_path):
    lines = [
        "﻿# note",
        "a,b,c",
        "x ,007,z # note",
        '"c#d","1,""2""",NA',
        "",
        "y",
        '"open',
        ",,,",
    ]
    (tmp_path / "list.csv").write_text("\r\n".join(lines), encoding="utf-8")
    parsed = parse_csv(read_lines(spark, str(tmp_path)), ["a", "b", "c"])
    assert collect_multiset(parsed.rows.drop("file_name")).keys() == {
        (3, "x", "007", "z"),
        (4, "c#d", '1,"2"', None),
        (6, "y", None, None),
    }
    assert collect_multiset(parsed.rejected.drop("file_name")).keys() == {
        (7, '"open'),
        (8, ",,,"),
    }


@pytest.mark.usefixtures("as_if_large")
def test_preserves_line_numbers_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 2001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path)).drop("file_name")
    assert collect_multiset(lines_df) == Counter(
        (line_no, f"line {line_no}") for line_no in range(1, 2001)
    )


@pytest.mark.usefixtures("either_size")
def test_export_preserves_byte_order_marks_across_file_splits(spark, tmp_path):
    lines = [
        (line_no, "list.csv", "\ufeff" * (line_no % 2 + 1) + "#")
        for line_no in range(1, 31)
    ]
    commented_csv.write_lines(
        make_input_df(spark, "mapping_lines", lines), str(tmp_path / "export")
    )
    reloaded_df = read_lines(spark, str(tmp_path / "export")).drop("file_name")
    assert collect_multiset(reloaded_df) == Counter(
        (line_no, text) for line_no, _, text in lines
    )


def test_write_mapping_replaces_previous_version_and_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commented_csv, "ROWS_PER_FILE", 2)
    rows = [
        ("NA", "a,b"),
        ('"', "#"),
        ("firm", "group"),
        ("firm", "group"),
        ("\ufeff", "null"),
    ]
    for version_rows in ([("Old", "Gone")], [], rows):
        commented_csv.write_mapping(
            make_input_df(spark, "firm_to_group", version_rows), str(tmp_path)
        )
        parsed_df = parse_csv(read_lines(spark, str(tmp_path))).rows
        assert collect_multiset(parsed_df.select("firm", "group_name")) == Counter(
            version_rows
        )
    files = max(tmp_path.iterdir()).glob("*.csv")
    assert [file.read_text("utf-8").split("\n")[0] for file in files] == [
        "firm,group"
    ] * 3


def test_aliases_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "aliases.csv").write_text(
        "prefix,head_name\nZ,Last\n# note\nno head\nA,First\n"
    )
    aliases_df = read_aliases(spark, str(tmp_path / "aliases.csv"))
    assert collect_multiset(aliases_df).keys() == {(1, "Z", "Last"), (2, "A", "First")}


def test_missing_file_error_includes_file_name(spark, tmp_path):
    with pytest.raises(InputError, match="absent.csv"):
        read_lines(spark, str(tmp_path / "absent.csv"))


def test_rejects_partially_written_version(spark, tmp_path):
    (tmp_path / "000000000-stopped").mkdir()
    (tmp_path / "000000000-stopped" / "half.csv").write_text("firm,group\nA,G\n")
    with pytest.raises(InputError, match="No edition"):
        read_lines(spark, str(tmp_path))
