"""Tests for row numbering and top-k on multi-partition data skewed towards one group."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from firmtree.operators import ranking
from firmtree.operators.ranking import (
    number_copies,
    number_rows,
    number_within_groups,
    top_k,
)
from firmtree.scratch import BROADCAST_LIMIT_SETTING
from tests.support import final_plan, settings, collect_multiset

pytestmark = pytest.mark.usefixtures("either_size")

_rng = Random(5)
KINDS = ["hot"] * 4 + ["a", "z", None]
ROWS = [(_rng.choice(KINDS), _rng.randrange(40)) for _ in range(900)]


@pytest.fixture
def frame(spark):
    return spark.createDataFrame(ROWS, "kind STRING, size INT")


def expected_row_numbers_by_size():
    sorted_rows = sorted(ROWS, key=lambda row: (-row[1], row[0] or ""))
    return Counter((*row, row_no) for row_no, row in enumerate(sorted_rows, 1))


def expected_row_numbers_by_kind():
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] or "", -row[1]))
    groups = groupby(sorted_rows, key=lambda row: row[0])
    return [
        (*row, row_no) for _, group in groups for row_no, row in enumerate(group, 1)
    ]


def test_global_row_numbers_are_consecutive(frame):
    assert (
        collect_multiset(number_rows(frame, [F.desc("size"), "kind"]))
        == expected_row_numbers_by_size()
    )


def test_number_copies_matches_numbering_of_expanded_rows(spark, frame, monkeypatch):
    monkeypatch.setattr(ranking, "COPIES_PER_TASK", 4)
    counts_df = frame.groupBy("kind", "size").agg(F.count("*").alias("copies"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        numbered_df = number_copies(counts_df, [F.desc("size"), "kind"])
    assert collect_multiset(numbered_df) == expected_row_numbers_by_size()


def test_each_group_is_numbered_from_one(frame):
    assert collect_multiset(
        number_within_groups(frame, ["kind"], [F.desc("size")])
    ) == Counter(expected_row_numbers_by_kind())


def test_numbering_stored_rows_handles_null_and_extreme_ids(spark):
    rows = [
        *ROWS,
        *(("a", size) for size in (None, None, -(2**63), 2**63 - 2, 2**63 - 1)),
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] or "", row[1] is not None, row[1])
    )
    groups = groupby(sorted_rows, key=lambda row: row[0])
    expected = Counter(
        (*row, row_no) for _, group in groups for row_no, row in enumerate(group, 1)
    )
    stored_df = spark.createDataFrame(rows, "kind STRING, size BIGINT")
    assert (
        collect_multiset(
            number_within_groups(stored_df, ["kind"], ["size"], stored=True)
        )
        == expected
    )
    assert not collect_multiset(
        number_within_groups(stored_df.limit(0), ["kind"], ["size"], stored=True)
    )


def test_numbering_sorts_runs_and_preserves_order_within_each_run(spark):
    df = spark.range(60, numPartitions=2).withColumn("run", F.expr("-(id div 10)"))
    expected_ids = sorted(range(60), key=lambda n: -(n // 10))
    numbered_df = number_rows(df, ["run"], in_runs=True)
    assert collect_multiset(numbered_df.select("row_no", "id")) == Counter(
        enumerate(expected_ids, 1)
    )


def test_numbering_does_not_reshuffle_sorted_rows(spark, frame):
    spark_conf = {
        BROADCAST_LIMIT_SETTING: "1000000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, spark_conf):
        assert "hashpartitioning" not in final_plan(
            number_within_groups(frame, ["kind"], ["size"])
        )


@pytest.mark.parametrize("k", [1, 200])
def test_top_k_returns_first_k_rows_per_group(frame, k):
    expected = Counter(row for row in expected_row_numbers_by_kind() if row[2] <= k)
    assert collect_multiset(top_k(frame, ["kind"], [F.desc("size")], k)) == expected
