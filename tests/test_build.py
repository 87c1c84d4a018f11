"""Tests for building and publishing the warehouse, including failure recovery."""

import logging
import shutil

import pytest
from pyspark.sql import functions as F

from firmtree.errors import SnapshotError
from firmtree.jobs.build import build, replace_mapping
from firmtree.queries.dataset import Dataset
from firmtree.queries.hierarchy import build_hierarchy, full_refresh
from firmtree.sources.snapshot_store import SnapshotStore
from firmtree.sources.warehouse import BRANCHES, Warehouse
from tests.brute_force import hierarchy as expected
from tests.odd_tables import april_timestamp, build_edge_case_tables, write_tables
from tests.support import assert_same_rows, get_file_mtimes, collect_dicts, stop_after


def test_refresh_recovers_from_failure_at_any_stage_and_is_idempotent(
    spark, odd, tmp_path
):
    def refresh():
        return full_refresh(spark, odd.folder, str(tmp_path))

    for failure_point in [
        (SnapshotStore, "merge"),
        (Warehouse, "replace"),
        (Warehouse, "publish_view"),
    ]:
        with stop_after(*failure_point):
            refresh()
    for _ in range(2):
        assert_same_rows(collect_dicts(refresh()), expected.full_refresh(odd))
    chain_df = Warehouse(spark, str(tmp_path / "warehouse")).chain()
    assert_same_rows(collect_dicts(chain_df), expected.build_hierarchy(odd))


@pytest.fixture(scope="module")
def built(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("built")
    full_refresh(spark, odd.folder, str(folder))
    return folder


def test_rebuilds_missing_tables_without_modifying_snapshots(
    spark, odd, built, tmp_path
):
    dataset = Dataset(spark, odd.folder)
    warehouse = Warehouse(spark, str(tmp_path))
    mtimes_before = get_file_mtimes(built / "snapshots")
    build(
        str(built / "snapshots"),
        dataset.export_mapping_files(),
        dataset["head_aliases"],
        warehouse,
    )
    assert_same_rows(collect_dicts(warehouse.chain()), expected.build_hierarchy(odd))
    assert get_file_mtimes(built / "snapshots") == mtimes_before


def test_preserves_unknown_source_fields(spark, built):
    branches_df = Warehouse(spark, str(built / "warehouse")).table(BRANCHES)
    assert branches_df.filter(F.col("code") == "17").first().other_fields["￥"] == "x"


def test_empty_snapshot_fails_build_before_any_table_is_written(spark, built, tmp_path):
    tables = build_edge_case_tables() | {
        "feed_responses": [(99, "heads", 1, april_timestamp(1), 200, "[]")]
    }
    tables["feed_responses"].append(
        (98, "branches", 1, april_timestamp(1), 200, "[{}]")
    )
    dataset = Dataset(spark, write_tables(tmp_path, tables))
    mtimes_before = get_file_mtimes(built / "warehouse")
    with pytest.raises(SnapshotError, match="'heads' holds no records"):
        build(
            dataset.store_snapshots().folder,
            dataset.export_mapping_files(),
            dataset["head_aliases"],
            Warehouse(spark, str(built / "warehouse")),
        )
    assert get_file_mtimes(built / "warehouse") == mtimes_before


def test_build_logs_counts(spark, odd, caplog):
    with caplog.at_level(logging.INFO, "firmtree"):
        build_hierarchy(spark, odd.folder)
    (counts,) = expected.full_refresh(odd)
    assert all(f"{name}={value}" in caplog.text for name, value in counts.items())


def test_replace_mapping_updates_view_without_rewriting_branches(spark, odd, tmp_path):
    dataset = Dataset(spark, odd.folder, str(tmp_path))
    warehouse = dataset.publish()
    assert_same_rows(collect_dicts(spark.table(warehouse.view_name)), odd.chain)
    mtimes_before = get_file_mtimes(tmp_path / "warehouse" / BRANCHES)
    for _ in range(2):
        replace_mapping(warehouse, dataset.edited_mapping)
        assert_same_rows(
            collect_dicts(spark.table(warehouse.view_name)),
            expected.mapping_replace(odd),
        )
    assert_same_rows(
        collect_dicts(spark.table("v_chain")), expected.mapping_replace(odd)
    )
    assert get_file_mtimes(tmp_path / "warehouse" / BRANCHES) == mtimes_before


def test_view_stays_readable_during_mapping_replacement(
    spark, odd, tmp_path, monkeypatch
):
    dataset = Dataset(spark, odd.folder, str(tmp_path))
    warehouse = dataset.publish()
    original_sql = spark.sql
    row_counts = []

    def run_sql_and_count_view(*args):
        result = original_sql(*args)
        row_counts.append(warehouse.view().count())
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_count_view)
    replace_mapping(warehouse, dataset.edited_mapping)
    assert row_counts == [len(expected.mapping_replace(odd))]


def test_replacing_table_updates_catalog_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("notes", spark.range(1))
    warehouse.replace("notes", spark.range(2, 3).withColumn("note", F.lit("new")))
    assert collect_dicts(spark.table(f"{warehouse.database}.notes")) == [
        {"id": 2, "note": "new"}
    ]


def test_failed_write_leaves_published_chain_unchanged(spark, odd, tmp_path):
    dataset = Dataset(spark, odd.folder, str(tmp_path))
    failing_df = dataset.mapping.withColumn(
        "firm", F.raise_error("stopped by the test").cast("string")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        replace_mapping(dataset.publish(), failing_df)
    assert_same_rows(collect_dicts(dataset.warehouse.chain()), odd.chain)


def test_copied_warehouse_is_self_contained(spark, odd, built, tmp_path):
    copy_path = shutil.copytree(built / "warehouse", tmp_path / "a copy")
    assert_same_rows(
        collect_dicts(Warehouse(spark, str(copy_path)).chain()),
        expected.build_hierarchy(odd),
    )
