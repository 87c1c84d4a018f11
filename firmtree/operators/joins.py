"""Equi-joins that handle skewed join keys."""

import operator
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.scratch import MaterializedTable, broadcast_limit, measure

ROWS_PER_TILE = 512

# The Bloom filter is stored as blocks of 64-bit words. Each key sets three bits in one word.
_KEYS_PER_WORD = 4
_WORDS_PER_BLOCK = 16
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 80


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on ``keys``, letting Spark split skewed partitions of ``rows``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Aggregating by the join key
    just before or after the join silently disables that optimization. Adding a hash of the keys to
    the join condition gives the join its own partitioning, so the optimization always applies.
    The hash comes first so that a sort-merge join can sort by one integer instead of by strings.
    """
    for key in keys:
        if rows.schema[key].simpleString() != lookup.schema[key].simpleString():
            raise TypeError(
                f"The join key '{key}' must have the same type on both sides."
            )
    lookup_keys = [f"_lookup_{key}" for key in keys]
    equal = F.equal_null if nulls_equal else operator.eq
    # Vary the seed so that consecutive joins on the same keys do not share a partitioning.
    seed = F.lit(zlib.crc32(" ".join(rows.columns + lookup.columns).encode()))
    condition = [F.xxhash64(seed, *keys) == F.xxhash64(seed, *lookup_keys)]
    condition += [
        equal(F.col(key), F.col(other)) for key, other in zip(keys, lookup_keys)
    ]
    renamed_lookup = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return rows.join(renamed_lookup, condition, how).drop(*lookup_keys)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. A window would put a whole group in one task."""
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return skew_join(rows, rows.groupBy(*keys).agg(*agg_exprs), keys, nulls_equal=True)


def join_by_digest(probes: DataFrame, table: MaterializedTable) -> DataFrame:
    """Inner join on the 64-bit hash ``digest``, optimized for many ``probes`` and few matches.

    A small table is broadcast. For a large table, a Bloom filter drops most non-matching probes
    before the shuffle. The caller must filter out hash collisions.
    """
    if table.is_small:
        return probes.join(table.for_join(), "digest").drop("digest")
    block = F.pmod(
        "digest", F.lit(bloom_filter_blocks(table.rows, probes.sparkSession))
    )
    # Skip the high bits, which are identical across digests selected for their low values.
    word = F.expr(f"int(digest >> 24 & {_WORDS_PER_BLOCK - 1})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(digest >> {shift} & 63))" for shift in (28, 34, 40)
        )
    )
    words = F.array(
        *(F.bit_or(F.when(word == i, mask)) for i in range(_WORDS_PER_BLOCK))
    )
    bloom_filter = table.frame.groupBy(block.alias("_block")).agg(words.alias("_words"))
    might_contain = (block == F.col("_block")) & (
        mask.bitwiseAND(F.get("_words", word)) == mask
    )
    candidates = probes.join(F.broadcast(bloom_filter), might_contain).select(
        *probes.columns
    )
    return skew_join(candidates, table.for_join(), ["digest"], "inner").drop("digest")


def bloom_filter_blocks(keys: int, spark: SparkSession) -> int:
    """Return the block count for about 1% false positives, capped by the broadcast limit."""
    target_blocks = keys // (_KEYS_PER_WORD * _WORDS_PER_BLOCK) + 1
    return max(1, min(target_blocks, broadcast_limit(spark) // _BLOCK_BYTES))


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized, deduplicated tables whose output is much larger than either.

    AQE detects skew from a join's input size, so it misses keys with high fan-out. Such keys are
    salted into tiles of about ``ROWS_PER_TILE`` rows on each side, and the pairs of tiles are
    hash-partitioned across tasks.
    """
    is_left = F.col("_is_left")
    tile_counts = measure(
        left.select(*keys, F.lit(True).alias("_is_left"))
        .union(right.select(*keys, F.lit(False)))
        .groupBy(*keys)
        .agg(
            F.ceil(F.count_if(is_left) / ROWS_PER_TILE).alias("_left"),
            F.ceil(F.count_if(~is_left) / ROWS_PER_TILE).alias("_right"),
        )
        .filter(F.greatest("_left", "_right") > 1)
    )
    salted_keys = [*keys, "_left", "_right"]

    def add_salts(side: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted = (
            skew_join(side, tile_counts.for_join(), keys)
            .fillna(1, [salt_col, other_salt_col])
            .filter(F.col(other_salt_col) > 0)
            .withColumn(salt_col, F.pmod(F.xxhash64(*side.columns), F.col(salt_col)))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
        )
        return repartition_for_fanout(salted, salted_keys)

    salted_right = add_salts(right, "_right", "_left").hint("merge")
    return (
        add_salts(left, "_left", "_right")
        .join(salted_right, salted_keys)
        .drop("_left", "_right")
    )


def repartition_for_fanout(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition before a fan-out, with an explicit count so AQE cannot coalesce partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
