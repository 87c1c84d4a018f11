"""Tests for the matching rules that resolve a branch to its head office."""

from datetime import date
from random import Random

import pytest

from firmtree.plans.resolution import HeadResolver, resolve_history
from tests.brute_force.basics import Tables, pick
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, make_input_df, random_texts, collect_dicts

HEADS = ["甲", "甲乙", "ABCD", "A B C", "臺丙", "台丙", "&#90;", " ", None]
ALIASES = [
    (2, "XY", "Later"),
    (1, "X", "Earlier"),
    (3, "甲乙丙丁", "Loses"),
    (4, " ", "Blank"),
]

CASES = {
    "the longer name wins": ("甲乙-一", "甲乙", "head"),
    "no hyphen is needed": ("甲一", "甲", "head"),
    "a name may equal its head's": ("甲乙", "甲乙", "head"),
    "length counts as written": ("ABCD-1", "A B C", "head"),
    "the first listed wins a tie": ("台丙-一", "臺丙", "head"),
    "a head keeps its entities": ("Z-1", "&#90;", "head"),
    "a branch is decoded twice": ("&amp;#90;-1", "&#90;", "head"),
    "any head beats any alias": ("甲乙丙丁-一", "甲乙", "head"),
    "the first declared alias wins": ("XY-1", "Earlier", "alias"),
    "case matters": ("abcd-1", None, "none"),
    "a name in the middle does not count": ("大甲-一", None, "none"),
    "a blank name matches nothing": (" ", None, "none"),
    "a missing name matches nothing": (None, None, "none"),
}


@pytest.mark.usefixtures("either_size")
def test_branch_names_resolve_to_expected_heads(spark):
    heads_df = spark.createDataFrame(
        list(enumerate(HEADS)), "record_id BIGINT, name STRING"
    )
    resolver = HeadResolver(heads_df, make_input_df(spark, "head_aliases", ALIASES))
    names_df = spark.createDataFrame([(rule, case[0]) for rule, case in CASES.items()])
    resolved_rows = resolver.resolve_names(
        names_df.toDF("rule", "name"), "name"
    ).collect()
    assert {
        row.rule: (row.name, row.head_name, row.matched_by) for row in resolved_rows
    } == CASES


@pytest.mark.usefixtures("either_size")
def test_resolve_history_handles_added_removed_and_reordered_heads(spark, tmp_path):
    rng = Random(8)

    def make_snapshot_rows(count, days, lengths):
        return [
            (record_id, date(2025, 1, rng.choice(days)), None, name, None, None)
            for record_id, name in enumerate(
                random_texts(rng, count, "ab臺台 ", lengths)
            )
        ]

    tables = {
        "branch_snapshots": make_snapshot_rows(1500, range(1, 16), range(6)),
        "head_snapshots": make_snapshot_rows(120, (3, 4, 7, 10, 11), range(2, 5)),
        "head_aliases": [(1, "ab", "First"), (2, "a", "Second"), (3, "bbb", "Third")],
    }
    history_df = resolve_history(
        *(make_input_df(spark, name, rows) for name, rows in tables.items())
    )
    columns = ("record_id", "head_name", "matched_by", "alias_id")
    expected = Tables(write_tables(tmp_path, tables)).history
    assert_same_rows(
        collect_dicts(history_df.select(*columns)),
        (pick(row, *columns) for row in expected),
    )
