"""Streaming output must be independent of arrival order, batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmtree.queries import streams
from firmtree.sources.snapshot_store import SnapshotStore
from firmtree.sources.tables import stream_table
from firmtree.streaming.feeds import FeedHealth
from firmtree.streaming.job import StreamJob
from tests.brute_force import streams as expected
from tests.odd_tables import build_edge_case_tables, to_arrow
from tests.support import assert_same_rows, collect_dicts, settings, collect_multiset

STREAMED_TABLE = {
    "stream_snapshot_ingest": "feed_responses",
    "stream_resolve_branches": "feed_responses",
    "stream_group_footprint": "feed_responses",
    "stream_feed_health": "feed_responses",
    "stream_branch_state": "branch_snapshots",
    "stream_search_answers": "search_log",
    "stream_search_trends": "search_log",
    "stream_search_sessions": "search_log",
}
NUM_INPUT_BATCHES = 4
STOPPED_BATCH = 1

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def write_input_batch(data_dir, streamed_table: str, batch_index: int) -> None:
    """Write one batch of the streamed table's shuffled rows, plus all static tables in batch 0."""
    for name, rows in build_edge_case_tables().items():
        if name == streamed_table:
            rows = Random(9).sample(rows, len(rows))[batch_index::NUM_INPUT_BATCHES]
        elif batch_index:
            continue
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow(name, rows),
            data_dir / f"{name}.parquet" / f"{batch_index}.parquet",
        )


def test_streams_handle_out_of_order_input_and_failure_between_write_and_commit(
    spark, odd, tmp_path, subtests, monkeypatch
):
    original_store_batch = StreamJob.store_batch
    failed_job_dirs = set()

    def store_batch_and_fail_once(job, batch_df, batch_id):
        original_store_batch(job, batch_df, batch_id)
        if batch_id == STOPPED_BATCH and job.folder not in failed_job_dirs:
            failed_job_dirs.add(job.folder)
            raise RuntimeError("stopped by the test")

    def run_query_per_batch(name):
        query = getattr(streams, name)
        args = (str(tmp_path / name), str(tmp_path / "state"))
        for batch_index in range(NUM_INPUT_BATCHES):
            write_input_batch(tmp_path / name, STREAMED_TABLE[name], batch_index)
            if batch_index == STOPPED_BATCH:
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    query(spark, *args)
            else:
                result_df = query(spark, *args)
        return collect_dicts(result_df)

    monkeypatch.setattr(StreamJob, "store_batch", store_batch_and_fail_once)
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(run_query_per_batch, name) for name in STREAMED_TABLE
        }
    for name, future in futures.items():
        with subtests.test(name):
            assert_same_rows(future.result(), getattr(expected, name)(odd))
    rejected_df = SnapshotStore(spark, str(tmp_path / "state" / "snapshots")).rejected()
    assert collect_multiset(rejected_df.select("response_id", "verdict")) == {
        (row["response_id"], row["verdict"]): 1
        for row in odd.responses
        if row["verdict"] != "ok"
    }


@pytest.mark.parametrize(
    "chosen", [{}, {STATE_STORE_PROVIDER_KEY: HDFS_STATE_STORE_PROVIDER}]
)
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, odd, tmp_path, chosen
):
    with settings(spark, chosen):
        responses_df = stream_table(spark, odd.folder, "feed_responses")
        query = FeedHealth(spark, str(tmp_path)).start(responses_df, availableNow=True)
        query.awaitTermination()
        assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) == chosen.get(
            STATE_STORE_PROVIDER_KEY
        )
    metrics = query.lastProgress.stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics) == (not chosen)
