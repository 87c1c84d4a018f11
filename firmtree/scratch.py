"""Intermediate tables materialized on the cluster's shared storage.

A result that is read more than once, or that feeds the next loop iteration, is written as Parquet
under ``spark.checkpoint.dir``. This protects it from executor loss, truncates its lineage, and
lets the optimizer use its actual size instead of an estimate.

Each application creates its own subfolder and cleans up only that subfolder.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from firmtree.errors import ConfigurationError
from firmtree.filesystem import get_folder_size, get_fs_and_path

BROADCAST_LIMIT_SETTING = "spark.firmtree.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_HEAP_TO_BROADCAST_RATIO = 48

# Per-row and per-field overhead in a join's hash table, on top of the values' string size.
_ROW_OVERHEAD_BYTES = 48
_FIELD_OVERHEAD_BYTES = 16

_run_folders: dict[tuple[str, str | None], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up with the active scope or the application."""
    return f"{_scope_folder.get() or _run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits."""
    folder = new_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and read it back in ``reader``, or by default its own session."""
    return (
        (reader or frame.sparkSession).read.schema(frame.schema).parquet(_store(frame))
    )


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table, its row count, and whether it is small enough to broadcast."""

    frame: DataFrame
    rows: int
    is_small: bool
    metrics: Mapping[str, Any] = field(default_factory=dict)

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small, else a sort-merge join hint."""
        return self.frame.hint("broadcast" if self.is_small else "merge")


def measure(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``frame``, then compute its size and the ``metrics`` aggregates in one scan.

    Compressed file size can understate a table's size, so its in-memory size is estimated too.
    If the files already exceed the broadcast limit, only the metrics' columns are read.
    """
    spark, folder = frame.sparkSession, _store(frame)
    materialized = spark.read.schema(frame.schema).parquet(folder)
    limit = broadcast_limit(spark)
    files_within_limit = get_folder_size(spark, folder) <= limit
    is_small_expr = F.expr(
        f"{_total_bytes_expr(materialized.schema)} <= {limit}"
        if files_within_limit
        else "false"
    )
    row_count, is_small, *metric_values = materialized.agg(
        F.count("*"), is_small_expr, *metrics.values()
    ).first()
    return MaterializedTable(
        materialized, row_count, is_small, dict(zip(metrics, metric_values))
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes.

    A plan may build several broadcasts at once, so the default is lower if the heap is small.
    """
    if configured_limit := spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return int(configured_limit)
    max_heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_BYTES, max_heap_bytes // _HEAP_TO_BROADCAST_RATIO)


def _total_bytes_expr(schema: StructType) -> str:
    """Build a SQL aggregate estimating in-memory size, measuring non-numeric values as strings."""
    size_exprs = [
        f"coalesce(octet_length(string(`{column.name}`)), 0)"
        for column in schema
        if not isinstance(column.dataType, NumericType)
    ]
    overhead = _ROW_OVERHEAD_BYTES + _FIELD_OVERHEAD_BYTES * len(schema)
    return f"coalesce(sum({' + '.join([f'{overhead}L', *size_exprs])}), 0)"


def _store(frame: DataFrame) -> str:
    folder = new_folder(frame.sparkSession, "table")
    frame.write.parquet(folder)
    return folder


def _run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    run_key = (sc.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        if checkpoint_dir:
            folder = f"{checkpoint_dir.rstrip('/')}/firmtree-{uuid.uuid4().hex}"
        elif sc.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="firmtree-")
        else:
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        fs, hadoop_path = get_fs_and_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _run_folders[run_key] = folder
    return _run_folders[run_key]
