"""Tests that every exact query matches its pure-Python reference implementation."""

import pytest

from firmtree.errors import SnapshotError
from firmtree.queries.catalog import all_queries
from tests.brute_force import (
    archive,
    curation,
    feeds,
    hierarchy,
    names,
    networks,
    search,
    streams,
)
from tests.support import assert_same_rows, run_queries_concurrently

QUERIES = all_queries()

EXPECTED = {
    name: getattr(module, name)
    for module in (
        archive,
        curation,
        feeds,
        hierarchy,
        names,
        networks,
        search,
        streams,
    )
    for name in QUERIES
    if hasattr(module, name)
}

# Checked against error bounds and held-out accuracy in test_estimates and test_learning.
APPROXIMATE_QUERIES = {
    "approx_branch_counts",
    "approx_size_quantiles",
    "approx_top_keywords",
    "near_duplicate_branches",
    "match_classifier",
    "learned_head_assignment",
    "group_suggestions",
    "footprint_segments",
}

SNAPSHOT_DEPENDENT_QUERIES = {
    "snapshot_latest",
    "conform_columns",
    "build_hierarchy",
    "full_refresh",
    "incremental_rebuild",
    "branch_upsert",
}


def assert_queries_match_reference(spark, tables, subtests):
    for name, future in run_queries_concurrently(
        spark, tables.folder, EXPECTED
    ).items():
        with subtests.test(name):
            assert_same_rows(future.result(), EXPECTED[name](tables))


def test_every_query_is_covered():
    assert QUERIES.keys() == EXPECTED.keys() | APPROXIMATE_QUERIES


def test_reference_results_are_non_empty_on_edge_cases(odd):
    assert [
        name for name, reference_fn in EXPECTED.items() if not list(reference_fn(odd))
    ] == []


def test_edge_case_tables(spark, odd, subtests):
    assert_queries_match_reference(spark, odd, subtests)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_tables_with_large_table_plans(spark, odd, subtests):
    assert_queries_match_reference(spark, odd, subtests)


def test_generated_tables(spark, sample, subtests):
    assert_queries_match_reference(spark, sample, subtests)


def test_empty_tables(spark, empty, subtests):
    for name, future in run_queries_concurrently(spark, empty.folder, QUERIES).items():
        with subtests.test(name):
            if name in SNAPSHOT_DEPENDENT_QUERIES:
                assert isinstance(future.exception(), SnapshotError)
            else:
                expected = EXPECTED[name](empty) if name in EXPECTED else []
                assert_same_rows(future.result(), expected)
