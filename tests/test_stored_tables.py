"""Idempotency tests for table jobs: reruns must yield the same rows, even after an interruption."""

from datetime import date

import pytest

from firmtree.jobs.archive import backfill, deduplicate
from firmtree.jobs.incremental import ChainTable
from firmtree.queries.archive import branch_upsert, branch_versions
from firmtree.queries.dataset import Dataset
from firmtree.queries.hierarchy import incremental_rebuild
from firmtree.sources import versioned_table
from firmtree.sources.versioned_table import VersionedTable
from tests.brute_force import archive, hierarchy
from tests.brute_force.basics import FIELDS, group_by, pick
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_dicts,
    stop_after,
    collect_multiset,
)

SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])


def test_merge_upserts_and_deletes_by_key_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(versioned_table, "MAX_DELTAS", 2)
    steps = [
        ([("a", 1), ("a", 2), (None, 3)], [], {("a", 1), ("a", 2), (None, 3)}),
        ([("a", 4), ("b", 5)], ["b"], {("a", 4), ("b", 5), (None, 3)}),
        ([], [None, "b"], {("a", 4)}),
        ([("b", 6)], [], {("a", 4), ("b", 6)}),
        ([(None, 7)], ["a"], {("b", 6), (None, 7)}),
    ]
    for rows, deleted_keys, _ in steps:
        deleted_keys_df = spark.createDataFrame(deleted_keys, "STRING").toDF("key")
        table.merge(spark.createDataFrame(rows, SCHEMA), deleted=deleted_keys_df)
    for version, (_, _, expected) in enumerate(steps):
        assert collect_multiset(table.read(before=version + 1)) == dict.fromkeys(
            expected, 1
        )


def test_merge_skips_replayed_version_and_overwrites_partial_write(
    spark, table, tmp_path
):
    for value in (1, 2):
        table.merge(spark.createDataFrame([("a", value)], SCHEMA), version=0)
    # Simulate the partial output of an interrupted write.
    (tmp_path / "000000001-delta").mkdir()
    (tmp_path / "000000001-delta" / "part-00000.parquet").write_text("cut off")
    assert collect_multiset(table.read()) == {("a", 1): 1}
    table.merge(spark.createDataFrame([("a", 3)], SCHEMA), version=1)
    assert collect_multiset(table.read()) == {("a", 3): 1}


def test_incremental_chain_update_matches_full_rebuild(spark, odd, tmp_path):
    with stop_after(ChainTable, "seed"):
        incremental_rebuild(spark, odd.folder, str(tmp_path))
    changes_df = incremental_rebuild(spark, odd.folder, str(tmp_path))
    assert_same_rows(collect_dicts(changes_df), hierarchy.incremental_rebuild(odd))
    assert incremental_rebuild(spark, odd.folder, str(tmp_path)).isEmpty()
    stored_df = ChainTable(spark, str(tmp_path / "chain")).read()
    assert_same_rows(collect_dicts(stored_df), hierarchy.build_hierarchy(odd))


def test_snapshot_upsert_is_idempotent(spark, odd, tmp_path):
    with stop_after(VersionedTable, "replace", calls=2):
        branch_upsert(spark, odd.folder, str(tmp_path))
    expected = [
        row | {"action": "absent" if row["action"] == "absent" else "unchanged"}
        for row in archive.branch_upsert(odd)
    ]
    assert_same_rows(
        collect_dicts(branch_upsert(spark, odd.folder, str(tmp_path))), expected
    )


def test_backfill_overwrites_only_the_requested_partition(spark, odd, tmp_path):
    data = Dataset(spark, odd.folder)
    args = (
        data["branch_snapshots"],
        data["head_snapshots"],
        data["head_aliases"],
        str(tmp_path),
    )
    backfill(*args)
    mtimes_before = get_file_mtimes(tmp_path)
    history_df = backfill(*args, days=[date(2025, 1, 13)])
    changed_paths = {
        path for path, _ in mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    }
    changed_partitions = {
        path.parent.name for path in changed_paths if path.suffix == ".parquet"
    }
    assert changed_partitions == {"snapshot_date=2025-01-13"}
    assert_same_rows(collect_dicts(history_df), archive.resolve_as_of(odd))


def test_deduplicate_is_idempotent(spark, odd, tmp_path):
    raw_df = Dataset(spark, odd.folder)["branch_snapshots"]
    deduped_df, quarantine_df = deduplicate(raw_df, str(tmp_path / "first"))
    assert collect_multiset(quarantine_df.select("fate")).keys() == {
        ("repeat",),
        ("conflict",),
        ("no_code",),
    }
    rerun_df, quarantine_df = deduplicate(
        deduped_df.select(*raw_df.columns), str(tmp_path / "second")
    )
    assert collect_multiset(rerun_df) == collect_multiset(deduped_df)
    assert quarantine_df.isEmpty()


def test_version_history_reconstructs_every_snapshot(spark, odd):
    versions = collect_dicts(branch_versions(spark, odd.folder))
    columns = ("code", *FIELDS)
    for snapshot_date, rows in group_by(
        odd["branch_snapshots"], "snapshot_date"
    ).items():
        rows_by_code = group_by(
            [pick(row, *columns) for row in rows if row["code"] is not None], "code"
        )
        active_versions = [
            pick(version, *columns)
            for version in versions
            if version["valid_from"]
            <= snapshot_date
            < (version["valid_to"] or date.max)
        ]
        assert_same_rows(active_versions, (group[0] for group in rows_by_code.values()))
