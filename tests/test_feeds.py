"""Tests for feeds that span multiple Arrow batches. All pages are synthetic."""

import json
from collections import Counter

import pyarrow as pa

from firmtree.functions import payloads
from firmtree.functions.columns import in_batches
from firmtree.queries.feeds import conform_columns
from tests.odd_tables import april_timestamp, write_tables
from tests.support import collect_multiset


def test_pages_are_parsed_in_bounded_batches_without_losing_records(
    spark, tmp_path, monkeypatch
):
    def in_batches_with_size_check(function, return_type, body):
        def process_batch(bodies: pa.Array) -> pa.Array:
            if bodies.nbytes > 5 << 20:
                raise MemoryError(f"A batch of {bodies.nbytes} bytes.")
            return function(bodies)

        return in_batches(process_batch, return_type, body)

    texts = [
        json.dumps([n, {"Code": str(n), "Note": "x" * 100_000}]) for n in range(100)
    ]
    responses = [
        (n, "heads", n, april_timestamp(1), 200 if n % 7 else 503, text)
        for n, text in enumerate(texts)
    ]
    responses.append((100, "branches", 1, april_timestamp(1), 200, "[]"))
    folder = write_tables(tmp_path, {"feed_responses": responses})
    monkeypatch.setattr(payloads, "in_batches", in_batches_with_size_check)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    records_df = conform_columns(spark, str(folder))
    note_json = f'{{"Note":"{"x" * 100_000}"}}'
    actual_df = records_df.select(
        "page_no", "row_no", "code", records_df.other_fields == note_json
    )
    assert collect_multiset(actual_df) == Counter(
        (n, 2, str(n), True) for n in range(100) if n % 7
    )
