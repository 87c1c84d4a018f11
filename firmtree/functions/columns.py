"""Helpers for writing column functions."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str

_BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def total(column: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 instead of null."""
    values = (
        as_column(column) if condition is None else F.when(condition, as_column(column))
    )
    return F.coalesce(F.sum(values), F.lit(0))


def isin_bulk(column: str, values: Iterable[int | str]) -> Column:
    """Build a large ``isin`` predicate as one SQL expression to avoid a JVM call per value.

    Strings are encoded as hex literals to prevent SQL injection.
    """
    sql_literals = ", ".join(
        (
            f"string(X'{value.encode().hex()}')"
            if isinstance(value, str)
            else str(int(value))
        )
        for value in values
    )
    return F.expr(f"{column} IN ({sql_literals})") if sql_literals else F.lit(False)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    The JVM and the Python worker both retain off-heap buffers sized for their largest batch. The
    setting is not restored, because Spark reads it only at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def in_batches(
    func: Callable[..., pa.Array], return_type: DataType, *columns: ColumnOrName
) -> Column:
    """Apply ``func`` to ``columns`` as a vectorized Arrow UDF, evaluating each row once.

    The UDF is marked non-deterministic only because Catalyst would otherwise duplicate it in every
    filter on its result. Spark allows non-deterministic expressions in projections and filters but
    not in join conditions or aggregate functions, so project it to a named column first.
    """
    return F.arrow_udf(func, return_type).asNondeterministic()(*columns)
