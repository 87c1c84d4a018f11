"""Tests for the search job, with and without the search index."""

import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from firmtree.errors import InputError, NotPublishedError
from firmtree.jobs import search_index
from firmtree.jobs.build import publish_chain, replace_mapping
from firmtree.jobs.search import search
from firmtree.jobs.search_index import SearchIndex
from firmtree.plans.batch_search import BatchSearch
from firmtree.plans.search_log import count_keywords
from firmtree.queries.dataset import Dataset
from firmtree.sources.warehouse import MAPPING, Warehouse
from tests.brute_force import search as expected
from tests.brute_force.basics import distinct, footprint, pick
from tests.brute_force.streams import stream_search_answers
from tests.odd_tables import KEYWORDS
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    final_plan,
    make_input_df,
    random_texts,
    collect_dicts,
    settings,
    collect_multiset,
)


@pytest.fixture
def warehouse(spark, odd, tmp_path):
    return Dataset(spark, odd.folder, str(tmp_path)).publish()


def assert_search_result(result, tables, limit):
    hits = tables.matches(result.keyword)[:limit]
    group_rows = [
        row for row in tables.chain if row["group_name"] in distinct(hits, "group_name")
    ]
    branch_counts = [
        pick(row, "group_name", "head_name", "branch_count")
        for row in footprint(group_rows)
    ]
    assert (collect_dicts(result.hits), result.hit_count) == (
        hits,
        len(hits),
    ), result.keyword
    assert collect_dicts(result.footprint) == branch_counts, result.keyword


def test_search_derives_groups_from_limited_hits_and_is_read_only(
    warehouse, odd, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    for keyword, limit in [
        ("霧汀", 1),
        ("霧汀", None),
        (" ", 9),
        ("", 9),
        (None, 9),
        ("' OR ''='", 9),
    ]:
        assert_search_result(search(warehouse, keyword, limit), odd, limit)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.usefixtures("either_size")
def test_search_falls_back_to_join_when_hits_or_firms_exceed_page_size(
    warehouse, odd, monkeypatch
):
    monkeypatch.setattr("firmtree.plans.search.LONGEST_PAGE", 1)
    for keyword, limit in [("金控", 1), ("金控", 5), ("霧", 4), ("Zed", None), ("", 9)]:
        assert_search_result(search(warehouse, keyword, limit), odd, limit)


def test_search_leaves_no_intermediate_tables(spark, warehouse, odd, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "scratch")}):
            for limit in (0, 3, 10**6, None):
                assert_search_result(search(warehouse, "金控", limit), odd, limit)
    assert not (tmp_path / "scratch").exists()


def test_concurrent_first_searches_do_not_modify_catalog(
    spark, warehouse, odd, tmp_path
):
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy"))
    )
    catalog_before = spark.catalog.listDatabases(), spark.table("v_chain").inputFiles()
    with ThreadPoolExecutor(8) as pool:
        for result in pool.map(
            lambda keyword: search(warehouse_copy, keyword), KEYWORDS[:8]
        ):
            assert_search_result(result, odd, 500)
    assert (
        spark.catalog.listDatabases(),
        spark.table("v_chain").inputFiles(),
    ) == catalog_before


def test_index_search_matches_full_scan(warehouse, odd, monkeypatch):
    monkeypatch.setattr(search_index, "ROWS_PER_SHARD", 8)
    index = SearchIndex.refresh(warehouse)
    for i, keyword in enumerate(KEYWORDS):
        limit = (500, 2)[i % 2]
        assert_search_result(index.search(keyword, limit), odd, limit)
    groups = [row.group_name for row in index.groups("霧_").collect()]
    assert sorted(groups) == sorted(distinct(odd.matches("霧_"), "group_name"))
    with settings(warehouse.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(index.candidates("霧_"))
    assert re.search(r"PartitionFilters: [^\]]*\(shard#\w+ = \d+\)", plan)
    assert "StringStartsWith(term,霧)" in plan


def test_index_lookup_reads_only_long_names_containing_keyword(spark, tmp_path):
    names = random_texts(Random(5), 40, "abcdefgh", range(300, 400))
    records = [(f"{i:02}", name, "head", "") for i, name in enumerate(names)]
    branches_df = spark.createDataFrame(
        records, ["code", "name", "head_name", "address"]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    publish_chain(warehouse, branches_df, make_input_df(spark, "firm_to_group", []))
    index = SearchIndex.refresh(warehouse)
    assert collect_multiset(index.candidates(names[7][-20:])) == {(8,): 1}
    assert index.search(names[7][-20:]).hits.first().branch_name == names[7]
    assert index.search(names[7][-20:] + "x").hit_count == 0


def test_index_reflects_new_mapping_and_is_ignored_when_stale(spark, warehouse):
    SearchIndex.refresh(warehouse)
    replace_mapping(
        warehouse, spark.createDataFrame([("霧汀", "Second")], ["firm", "group_name"])
    )
    assert SearchIndex.open(warehouse).search("Second").hit_count == 2
    warehouse.replace(
        MAPPING, spark.createDataFrame([("霧汀", "Third")], ["firm", "group_name"])
    )
    assert SearchIndex.open(warehouse) is None
    assert search(warehouse, "Third").hit_count == 2


def test_hit_limit_can_fall_between_duplicate_rows(spark, odd, monkeypatch):
    monkeypatch.setattr(odd, "hits", lambda keyword: odd.matches(keyword)[:3])
    dataset = Dataset(spark, odd.folder)
    searcher = BatchSearch(dataset.counted_chain, cap=3)
    log_df = dataset["search_log"]
    results_by_reference = {
        expected.batch_search_hits: searcher.hits(log_df),
        expected.batch_search_footprint: searcher.footprints(log_df),
        expected.search_match_counts: searcher.match_counts(count_keywords(log_df)),
        stream_search_answers: searcher.summaries(log_df.distinct()).drop(
            *log_df.columns[1:]
        ),
    }
    for reference_fn, result_df in results_by_reference.items():
        assert_same_rows(collect_dicts(result_df), reference_fn(odd))


def test_search_before_build_raises_not_published_error(spark, tmp_path):
    with pytest.raises(NotPublishedError, match="Run a build first"):
        search(Warehouse(spark, str(tmp_path / "nothing")), "x")
    assert not (tmp_path / "nothing").exists()


def test_negative_hit_limit_is_rejected(spark, tmp_path):
    with pytest.raises(InputError, match="cap"):
        search(Warehouse(spark, str(tmp_path)), "x", -1)
