"""Tests for the ingest job and the snapshot store. All pages, valid or malformed, are synthetic."""

import json
import os
from datetime import date

import pytest

from firmtree.errors import RejectedResponseError, SnapshotError
from firmtree.functions.payloads import count_records, rewrite_payload
from firmtree.jobs.ingest import ingest
from firmtree.sources.dated_files import read_dated_files
from firmtree.sources.responses import validate_and_rewrite
from firmtree.sources.snapshot_store import SnapshotStore
from tests.odd_tables import april_timestamp
from tests.support import (
    get_file_mtimes,
    final_plan,
    make_input_df,
    peak_python_bytes,
    stop_after,
    collect_multiset,
)

HEAD_PAGES = "snapshots/responses/verdict=ok/feed=heads"
FIRST_DAY_PARTITION = "snapshot_date=2025-04-01"

LANDED_RESPONSES = [
    (1, "heads", 1, april_timestamp(1), 200, '[{"Name": "\\u81fa &amp;"}]'),
    (2, "heads", 1, april_timestamp(2, 9), 200, '["morning"]'),
    (3, "heads", 2, april_timestamp(2, 9), 200, '["second page"]'),
    (4, "branches", 1, april_timestamp(1), 200, "[]"),
    (5, "branches", 1, april_timestamp(2), 503, "[]"),
    (6, "branches", 1, april_timestamp(2), 200, "<html>"),
]


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "snapshots"))


@pytest.fixture
def land(spark, store):
    def run_ingest(rows, **options):
        return ingest(
            make_input_df(spark, "feed_responses", rows), store.folder, **options
        )

    return run_ingest


def test_pages_are_stored_unescaped_and_uncleaned_by_feed_and_date(land, tmp_path):
    report_df = land(LANDED_RESPONSES).select(
        "snapshot_name", "pages", "records", "characters"
    )
    assert collect_multiset(report_df).keys() == {
        ("heads_2025-04-01.json", 1, 1, 20),
        ("heads_2025-04-02.json", 2, 2, 26),
        ("branches_2025-04-01.json", 1, 0, 2),
    }
    (file,) = tmp_path.glob(
        f"{HEAD_PAGES}/snapshot_date=2025-04-01/version=*/part-*.json"
    )
    assert "臺 &amp;" in file.read_text(encoding="utf-8")


def test_rejected_responses_are_quarantined_without_duplicates(land, store):
    land(LANDED_RESPONSES + LANDED_RESPONSES)
    land(LANDED_RESPONSES)
    assert collect_multiset(
        store.rejected().select("response_id", "verdict", "body")
    ) == {
        (5, "http_error", "[]"): 1,
        (6, "bad_json", "<html>"): 1,
    }
    assert collect_multiset(store.pages().select("response_id")) == {
        (n,): 1 for n in (1, 2, 3, 4)
    }


@pytest.mark.parametrize("judge", [count_records, rewrite_payload])
def test_validation_uses_bounded_python_memory(spark, judge):
    body = json.dumps([{"Name": "name " * 500}])
    small_peak, large_peak = (
        peak_python_bytes(judge, [body] * count) for count in (200, 1600)
    )
    assert large_peak < 1.5 * small_peak


def test_strict_ingest_stores_nothing_if_any_response_is_rejected(land, store):
    with pytest.raises(RejectedResponseError, match="Response 5 .* http_error"):
        land(LANDED_RESPONSES, strict=True)
    assert store.pages().isEmpty()
    assert land(LANDED_RESPONSES[:4], strict=True).count() == 3


def test_rerun_upserts_only_newer_pages(land, store, tmp_path):
    land(LANDED_RESPONSES)
    first_day_path = tmp_path / HEAD_PAGES / FIRST_DAY_PARTITION
    mtimes_before = get_file_mtimes(first_day_path)
    land(
        [
            (7, "heads", 1, april_timestamp(2, 18), 200, '["evening"]'),
            (8, "heads", 2, april_timestamp(2, 18), 500, "[]"),
        ]
    )
    land([(9, "heads", 1, april_timestamp(2, 12), 200, '["late"]')])
    assert collect_multiset(store.latest_pages(["heads"]).select("body")) == {
        ('["evening"]',): 1,
        ('["second page"]',): 1,
    }
    assert get_file_mtimes(first_day_path) == mtimes_before


def test_only_partitions_with_new_responses_are_rewritten(land, tmp_path):
    superseded = (7, "heads", 1, april_timestamp(2, 1), 200, "[]")
    land([*LANDED_RESPONSES, superseded])
    mtimes_before = get_file_mtimes(tmp_path)
    assert land([*LANDED_RESPONSES, superseded]).count() == 3
    assert get_file_mtimes(tmp_path) == mtimes_before
    land(
        [*LANDED_RESPONSES, superseded, (8, "heads", 2, april_timestamp(1), 200, "[]")]
    )
    new_files = [
        path
        for path in get_file_mtimes(tmp_path).keys() - mtimes_before
        if path.suffix == ".json"
    ]
    assert {path.parents[1] for path in new_files} == {
        tmp_path / HEAD_PAGES / FIRST_DAY_PARTITION
    }


def test_interrupted_commit_preserves_existing_pages(land, store, tmp_path):
    land(LANDED_RESPONSES)
    pages = collect_multiset(store.pages())
    mtimes_before = get_file_mtimes(tmp_path / HEAD_PAGES)
    latest_pages = collect_multiset(store.latest_pages())
    new_responses = [
        (7, "heads", 1, april_timestamp(2, 18), 200, "[7]"),
        (8, "heads", 1, april_timestamp(3), 200, "[8]"),
    ]
    with stop_after(SnapshotStore, "_write"):
        land(new_responses)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / HEAD_PAGES).items()
    # Simulate the truncated files that an interrupted commit could leave behind.
    for path in get_file_mtimes(tmp_path / HEAD_PAGES).keys() - mtimes_before:
        path.write_text("cut off")
    assert (
        collect_multiset(store.pages()),
        collect_multiset(store.latest_pages()),
    ) == (pages, latest_pages)
    land(new_responses)
    assert collect_multiset(store.pages().select("response_id")) == {
        (n,): 1 for n in (1, 3, 4, 7, 8)
    }


def test_read_shuffles_bodies_only_with_unmerged_appends(spark, land, store):
    land(LANDED_RESPONSES)
    assert "Exchange" not in final_plan(store.latest_pages())
    appended_df = make_input_df(
        spark, "feed_responses", [(7, "heads", 1, april_timestamp(2, 18), 200, "[7]")]
    )
    store.append(validate_and_rewrite(appended_df))
    assert collect_multiset(store.latest_pages(["heads"]).select("response_id")) == {
        (3,): 1,
        (7,): 1,
    }
    land([(8, "heads", 2, april_timestamp(2, 19), 200, "[8]")])
    assert collect_multiset(store.latest_pages(["heads"]).select("response_id")) == {
        (7,): 1,
        (8,): 1,
    }
    assert "Exchange" not in final_plan(store.latest_pages())


def test_latest_date_is_per_feed_and_ignores_invalid_partition_names(
    land, store, tmp_path
):
    land(LANDED_RESPONSES)
    for invalid_date in ("old", "2025-13-01", "20250501"):
        (tmp_path / HEAD_PAGES / f"snapshot_date={invalid_date}").mkdir()
    latest_df = store.latest_pages()
    assert collect_multiset(latest_df.select("feed", "snapshot_date")) == {
        ("heads", date(2025, 4, 2)): 2,
        ("branches", date(2025, 4, 1)): 1,
    }
    assert not any(
        "heads/snapshot_date=2025-04-01" in file for file in latest_df.inputFiles()
    )


def test_error_names_feed_with_no_valid_responses(land, store):
    land(LANDED_RESPONSES[:3] + LANDED_RESPONSES[4:])
    with pytest.raises(SnapshotError, match="'branches'"):
        store.latest_pages()


def test_dated_files_can_be_reingested_after_overwrite(spark, store, tmp_path):
    files = {
        "heads_2025-04-01.json": '[\n  "old"\n]',
        "heads_old.json": "[]",
        "heads_2025-02-30.json": "[]",
        "branches_2025-04-02.json": "[1, 2]",
        "branches_2025-04-03.json": "[1, ",
    }
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for name, body in files.items():
        (raw_dir / name).write_text(body)
        os.utime(raw_dir / name, (1, 1))
    ingest(read_dated_files(spark, str(raw_dir)), store.folder)
    (raw_dir / "heads_2025-04-01.json").write_text('["new"]')
    ingest(read_dated_files(spark, str(raw_dir)), store.folder)
    assert collect_multiset(store.pages().select("feed", "snapshot_date", "body")) == {
        ("heads", date(2025, 4, 1), '["new"]'): 1,
        ("branches", date(2025, 4, 2), "[1,2]"): 1,
    }
    assert collect_multiset(store.rejected().select("body")) == {("[1, ",): 1}
