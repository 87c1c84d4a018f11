"""Tests that very long strings and heavy duplication cause neither truncation nor job failures.

All strings are synthetic.
"""

from collections import Counter
from datetime import date
from random import Random

from tests.brute_force import curation, names, search
from tests.brute_force.basics import Tables
from tests.odd_tables import april_timestamp, write_tables
from tests.support import assert_same_rows, run_queries_concurrently

DAY = date(2025, 1, 1)


def make_snapshot_rows(record_names):
    return [
        (row_id, DAY, "code", name, "螢洲市", None)
        for row_id, name in enumerate(record_names)
    ]


def test_very_long_names_are_not_truncated(spark, tmp_path, subtests):
    prefix = "".join(map(chr, Random(10).choices(range(0x4E00, 0x5000), k=50_000)))
    keywords = ["丙", prefix + "_-霧", prefix + "丁"]
    rows = {
        "head_snapshots": make_snapshot_rows([prefix + "甲", prefix + "乙"]),
        "branch_snapshots": make_snapshot_rows(
            [prefix + "乙-霧汀", prefix + "丙-金控"]
        ),
        "firm_to_group": [(prefix + "乙", prefix + "集團")],
        "search_log": [
            (n, april_timestamp(1), 1, keyword) for n, keyword in enumerate(keywords)
        ],
    }
    tables = Tables(write_tables(tmp_path, rows))
    reference_queries = [
        names.resolve_parent,
        curation.fuzzy_head_suggestions,
        search.batch_search_hits,
        search.indexed_search,
    ]
    query_names = [reference.__name__ for reference in reference_queries] + [
        "near_duplicate_branches"
    ]
    futures = run_queries_concurrently(spark, tables.folder, query_names)
    for reference in reference_queries:
        with subtests.test(reference.__name__):
            assert futures[reference.__name__].result()
            assert_same_rows(futures[reference.__name__].result(), reference(tables))
    (pair,) = futures["near_duplicate_branches"].result()
    assert 0.999 < pair["similarity"] < 1


def test_searches_ten_billion_duplicate_chain_rows_without_materializing_them(
    spark, tmp_path
):
    num_duplicates = 100_000
    rows = {
        "head_snapshots": make_snapshot_rows(["嵐嶼"]),
        "branch_snapshots": make_snapshot_rows(["嵐嶼-霧汀"] * num_duplicates),
        "firm_to_group": [("嵐嶼", "嵐嶼金控")] * num_duplicates,
        "search_log": [(1, april_timestamp(1), 1, "嵐嶼-霧汀")] * num_duplicates,
    }
    count_columns = {
        "search_match_counts": "match_count",
        "batch_search_footprint": "branch_count",
        "branch_group_lookup": "branch_count",
        "group_footprint": "branch_count",
        "footprint_sort": "branch_count",
        "group_coverage": "linked",
        "link_coverage": "chain_rows",
        "stream_search_answers": "footprint_branches",
    }
    top_k_queries = ["batch_search_hits", "search_top_k"]
    report_queries = ["search_hierarchy", "indexed_search"]
    futures = run_queries_concurrently(
        spark,
        write_tables(tmp_path, rows),
        [*count_columns, *top_k_queries, *report_queries],
    )
    for name, column in count_columns.items():
        assert [row[column] for row in futures[name].result()] == [
            num_duplicates**2
        ], name
    for name in top_k_queries:
        assert sorted(row["row_no"] for row in futures[name].result()) == list(
            range(1, 501)
        ), name
    for name in report_queries:
        counts = Counter(row["branch_count"] for row in futures[name].result())
        assert counts == {None: 3 * 500, num_duplicates**2: 3}, name
