"""Helpers shared by the tests."""

import tracemalloc
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
import pytest

from firmtree.functions import payloads
from firmtree.queries.catalog import all_queries
from firmtree.sources.tables import SCHEMAS
from tests.odd_tables import to_arrow


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def with_utc_timestamps(row: dict) -> dict:
    """Return a copy of the row with its naive timestamps marked as UTC."""
    return {
        name: value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
        for name, value in row.items()
    }


def run_queries_concurrently(
    spark, data_dir: str, names, **parameters
) -> dict[str, Future]:
    """Run and collect queries concurrently, since each is mostly idle on small tables."""
    queries = all_queries()

    def run_query(name):
        return collect_dicts(queries[name](spark, data_dir, **parameters))

    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def collect_multiset(df) -> Counter:
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of row dicts are equal, including column names and column order."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def make_input_df(spark, name: str, rows):
    """Create a DataFrame from tuples with the schema of the input table ``name``."""
    return spark.createDataFrame(to_arrow(name, rows), SCHEMAS[name])


def final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, chosen: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in chosen}
    try:
        for name, value in chosen.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_after(owner, method: str, calls: int = 1):
    """Inject a failure after ``method`` completes ``calls`` times and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, failing_wrapper)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def peak_python_bytes(payload_function, bodies: list[str]) -> int:
    """Return peak Python memory usage, in bytes, while a payload function processes one batch."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(payloads, "in_batches", lambda function, *_: function)
        process_batch = payload_function("body")
        batch = pa.array(bodies)
    process_batch(batch[:1])
    tracemalloc.start()
    try:
        assert len(process_batch(batch)) == len(bodies)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_file_mtimes(folder) -> dict:
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def random_texts(rng, num_texts: int, alphabet: str, lengths: range) -> list[str]:
    """Generate random strings; a small alphabet makes prefix, substring and fuzzy matches likely."""
    sizes = (rng.choice(lengths) for _ in range(num_texts))
    return ["".join(rng.choices(alphabet, k=size)) for size in sizes]


def _to_multiset(rows) -> Counter:
    return Counter(
        tuple((name, _to_hashable(value)) for name, value in row.items())
        for row in rows
    )


def _to_hashable(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 9) if isinstance(value, float) else value
