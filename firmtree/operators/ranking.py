"""Row numbering and top-k operators that avoid moving a whole table or group into one task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from firmtree.functions.columns import ColumnOrName, as_column
from firmtree.operators.joins import skew_join, repartition_for_fanout
from firmtree.scratch import materialize, measure

COPIES_PER_TASK = 50_000

# monotonically_increasing_id uses these low bits for the row position, the rest for the partition.
_POSITION_BITS = 33

_MAX_UNSALTED_K = 100
_NUM_SALTS = 256

# Ranges are hash-partitioned, so the load is balanced only if each partition gets several.
_RANGES_PER_PARTITION = 8


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], *, in_runs: bool = False
) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` ordered by ``order``.

    The rows are range-partitioned and sorted, and only one count per partition is collected.

    Set ``in_runs`` if ``order`` names columns whose equal values are contiguous within a single
    partition, as with rows of a file split. Those rows keep their input order and are not sorted.
    """
    if in_runs:
        positioned_df = materialize(
            rows.withColumn("_place", F.monotonically_increasing_id())
        )
        return _apply_block_offsets(
            positioned_df,
            _compute_block_offsets(positioned_df, [], order, F.max("_place")),
            rows.columns,
        )
    positioned_df = _place(rows, order)
    return positioned_df.select(*rows.columns, _row_no(positioned_df, F.count("*")))


def number_copies(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Repeat distinct rows ``copies`` times and number the result, sorting each row only once."""

    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            copies = batch["copies"].to_numpy()
            yield batch.append_column(
                "_place", pa.array(offset + copies.cumsum() - copies)
            )
            offset += copies.sum()

    sorted_df = rows.orderBy(*order).withColumn("_block", F.spark_partition_id())
    schema = StructType(list(sorted_df.schema)).add("_place", LongType())
    positioned_df = materialize(sorted_df.mapInArrow(add_positions, schema))
    exploded_df = explode_copies(
        positioned_df.select(*rows.columns, _row_no(positioned_df, F.sum("copies")))
    )
    return exploded_df.withColumn("row_no", F.col("row_no") + F.col("copy_no")).drop(
        "copy_no"
    )


def explode_copies(rows: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, replacing that column with a 0-based ``copy_no``.

    Rows with a large fan-out are exploded across multiple tasks; other rows are not shuffled.
    """
    copies = F.col("copies")
    chunk_start = F.col("_first")
    chunk_starts = F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_TASK))
    low_fanout_df = rows.filter(copies.between(1, COPIES_PER_TASK)).withColumn(
        "_first", F.lit(0)
    )
    high_fanout_df = rows.filter(copies > COPIES_PER_TASK).withColumn(
        "_first", F.explode(chunk_starts)
    )
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + COPIES_PER_TASK, copies) - 1
    )
    chunks_df = low_fanout_df.union(
        repartition_for_fanout(high_fanout_df, high_fanout_df.columns)
    )
    return chunks_df.withColumn("copy_no", F.explode(copy_numbers)).drop(
        "copies", "_first"
    )


def number_within_groups(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    stored: bool = False,
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group. A large group spans many range partitions.

    Set ``stored`` if every read returns the same rows and ``order`` starts with an ascending,
    high-cardinality numeric column, such as an id. This avoids materializing a sorted copy.
    """
    if stored:
        bucketed_df = _with_range_blocks(rows, order[0])
        position = F.row_number().over(
            Window.partitionBy(*groups, "_block").orderBy(*order)
        )
        positioned_df = bucketed_df.withColumn("_place", position)
        offsets_df = _compute_block_offsets(
            bucketed_df, groups, ["_block"], F.count("*")
        )
    else:
        positioned_df = _place(rows, [*groups, *order])
        offsets_df = _compute_block_offsets(
            positioned_df, groups, ["_block"], F.max("_place")
        )
    return _apply_block_offsets(positioned_df, offsets_df, rows.columns)


def top_k(
    rows: DataFrame, groups: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered by ``row_no``.

    Spark limits each group to ``k`` rows per input partition before the shuffle. For a large ``k``
    that can still overload the task handling a hot key, so a salted top-k pass runs first.
    """

    def limit_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("_rank", rank).filter(F.col("_rank") <= k)

    candidates_df = rows
    if k > _MAX_UNSALTED_K:
        salted_df = rows.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
        candidates_df = limit_per_group(salted_df, [*groups, "_salt"]).select(
            *rows.columns
        )
    top_k_df = limit_per_group(candidates_df, groups)
    return top_k_df.select(*rows.columns, F.col("_rank").cast("long").alias("row_no"))


def _place(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and materialize rows with their partition (``_block``) and position in it (``_place``).

    The input partition id breaks ties, which spreads heavily duplicated rows over many blocks and,
    unlike a random salt, is deterministic across task retries.
    """
    return materialize(
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .select(
            *rows.columns,
            F.spark_partition_id().alias("_block"),
            (F.monotonically_increasing_id() % (1 << _POSITION_BITS)).alias("_place"),
        )
    )


def _with_range_blocks(rows: DataFrame, range_col: ColumnOrName) -> DataFrame:
    """Add ``_block``, the ascending quantile bucket of ``range_col``, stable across reads."""
    num_ranges = _RANGES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    values_df = rows.withColumn("_value", as_column(range_col).cast("double"))
    quantiles = F.percentile_approx(
        "_value", F.lit(np.arange(1, num_ranges) / num_ranges), 4 * num_ranges
    )
    boundaries = values_df.agg(quantiles).first()[0] or [0.0]
    splits = sorted({-np.inf, *boundaries, np.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_block"
    ).transform(values_df)
    return bucketed_df.select(*rows.columns, F.col("_block").cast("int"))


def _compute_block_offsets(
    rows: DataFrame, groups: Sequence[str], blocks: Sequence[str], last_position: Column
) -> DataFrame:
    """Compute the offset (``_shift``) from position to row number for each group and block."""
    cumulative_window = Window.partitionBy(*groups).orderBy(*blocks)
    return (
        rows.groupBy(*groups, *blocks)
        .agg(F.count("*").alias("_size"), last_position.alias("_last"))
        .select(
            *groups,
            *blocks,
            (F.sum("_size").over(cumulative_window) - F.col("_last")).alias("_shift"),
        )
    )


def _apply_block_offsets(
    positioned_df: DataFrame, offsets_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join the rows to their block offsets and return ``columns`` plus ``row_no``.

    The offsets are measured first. Otherwise Spark would estimate their size from the input and
    shuffle an entire large table to join it with a few rows.
    """
    join_keys = offsets_df.drop("_shift").columns
    joined_df = skew_join(
        positioned_df, measure(offsets_df).for_join(), join_keys, nulls_equal=True
    )
    return joined_df.select(
        *columns, (F.col("_place") + F.col("_shift")).alias("row_no")
    )


def _row_no(positioned_df: DataFrame, block_size: Column) -> Column:
    """Build a 1-based ``row_no`` from ``_place`` and the total ``block_size`` of earlier blocks."""
    block_sizes = dict(positioned_df.groupBy("_block").agg(block_size).collect())
    preceding_sizes = [
        block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))
    ]
    block_starts = F.lit(np.cumsum([1, *preceding_sizes], dtype=np.int64))
    return (F.get(block_starts, F.col("_block")) + F.col("_place")).alias("row_no")
