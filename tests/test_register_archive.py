"""Tests for dated register files and their import. All records, valid or malformed, are synthetic."""

import json
from datetime import date

import pytest

from firmtree import scratch
from firmtree.errors import InputError
from firmtree.jobs.register_archive import RegisterArchives
from firmtree.queries.archive import archive_import
from tests.brute_force import archive as expected
from tests.brute_force.basics import group_by
from tests.odd_tables import make_page_body
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    final_plan,
    make_input_df,
    collect_dicts,
    settings,
)


@pytest.fixture
def imported(spark, tmp_path):
    """Return a function that imports files and lists the archived (day, code) pairs.

    The archive is seeded with one head record on each of three days.
    """

    def run_import(files, ids=(1, 2, 3)):
        seed_rows = [
            (n, date(2025, 4, day), "old", None, None, None)
            for day, n in enumerate(ids, 1)
        ]
        archives = RegisterArchives(spark, str(tmp_path / "archives"))
        archives.seed("heads", make_input_df(spark, "head_snapshots", seed_rows))
        for name, body in files.items():
            (tmp_path / name).write_text(body, encoding="utf-8")
        archives.import_files(str(tmp_path))
        stored_rows = (
            archives.read("heads").orderBy("snapshot_date", "record_id").collect()
        )
        assert len({row.record_id for row in stored_rows}) == len(stored_rows)
        return [(row.snapshot_date.day, row.code) for row in stored_rows]

    return run_import


def test_each_snapshot_is_one_unescaped_json_array_and_import_is_idempotent(
    spark, odd, tmp_path
):
    for _ in range(2):
        result_df = archive_import(spark, odd.folder, str(tmp_path))
        assert_same_rows(collect_dicts(result_df), expected.archive_import(odd))
    register_pages = [page for page in odd.pages if page["feed"] in odd.registers]
    pages_by_snapshot = group_by(
        sorted(register_pages, key=lambda page: page["page_no"]), "snapshot_name"
    )
    latest_version_dir = max((tmp_path / "dated_files").iterdir())
    assert {
        file.name for file in latest_version_dir.glob("*.json")
    } == pages_by_snapshot.keys()
    for name, pages in pages_by_snapshot.items():
        text = (latest_version_dir / name).read_text(encoding="utf-8")
        arrays = [
            page["payload"] for page in pages if isinstance(page["payload"], list)
        ]
        assert json.loads(text) == sum(arrays, [])
        assert "\\u" not in text


def test_import_overwrites_snapshot_even_with_no_records_and_ignores_invalid_filenames(
    imported, tmp_path
):
    new_body = make_page_body("heads", [("new",)])
    files = {"heads_2025-04-01.json": "[]", "heads_2025-04-02.json": new_body}
    files |= dict.fromkeys(
        ["heads_old.json", "heads_2025-02-30.json", "x_2025-04-03.json"], new_body
    )
    assert imported(files) == [(2, "new"), (3, "old")]
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.suffix == ".json"
    }
    assert imported({}) == [(2, "new"), (3, "old")]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_record_order_is_preserved_for_any_json_layout(imported):
    layouts = [
        '[\n{"Code":"c"},7,\n{"Code":"b"},{"Code":"a"}\n]\n',
        '[\n{"Code":"c"}\n,{"Code":"b"}, \n{"Code":"a"}\n]',
        '[\n{"Code":"c","x":[\n{"Code":"inner"},\n0]},{"Code":"b"},\n{"Code":"a"}\n]',
        make_page_body("heads", ["c", "b", "a"], indent=2),
    ]
    files = {f"heads_2025-04-0{day}.json": text for day, text in enumerate(layouts, 1)}
    assert imported(files) == [(day, code) for day in (1, 2, 3, 4) for code in "cba"]


def test_record_order_is_preserved_across_input_splits(spark, imported):
    codes = [str(n * 37 % 101) for n in range(60)]
    lines = ",\n".join(f'{{"Code":"{code}"}},7,{{"Code":"{code}b"}}' for code in codes)
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, spark_conf):
        stored_rows = imported(
            {f"heads_2025-04-0{day}.json": f"[\n{lines}\n]" for day in (1, 2, 3)}
        )
    assert stored_rows == [
        (day, code + suffix)
        for day in (1, 2, 3)
        for code in codes
        for suffix in ("", "b")
    ]


def test_import_avoids_shuffle_joins_and_materializes_only_new_records(
    spark, odd, monkeypatch
):
    materialized_cols = []
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df: materialized_cols.extend(df.columns) or original_store(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(archive_import(spark, odd.folder))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert not {"line_text", "body"} & set(materialized_cols)
    assert materialized_cols.count("address") == len(odd.registers)


def test_malformed_file_is_named_in_error_and_overwrites_nothing(imported, tmp_path):
    with pytest.raises(InputError, match="heads_2025-04-01.json"):
        imported({"heads_2025-04-01.json": '[\n{"Code":"a"},\n]'})
    (tmp_path / "heads_2025-04-01.json").unlink()
    assert imported({}) == [(1, "old"), (2, "old"), (3, "old")]


def test_unique_ids_are_allocated_when_max_bigint_is_in_use(imported):
    files = {"heads_2025-04-04.json": make_page_body("heads", ["a", "b", "c"])}
    stored_rows = imported(files, ids=(2**63 - 1, 2**63 - 6, -(2**63)))
    assert stored_rows[3:] == [(4, "a"), (4, "b"), (4, "c")]
