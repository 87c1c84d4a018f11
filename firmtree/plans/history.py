"""Track changes in the registers and the hierarchy across snapshots.

``history`` refers to the output of ``resolve_history``. Windows here run over one row per code and
snapshot, so partition size is bounded by the number of snapshots rather than the data volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmtree.functions.columns import total
from firmtree.operators.joins import skew_join, with_group_aggregates
from firmtree.plans.chain import count_chain, filter_mapped
from firmtree.scratch import materialize
from firmtree.sources.registers import (
    RECORD_FIELDS,
    build_snapshot_calendar,
    deduplicate_by_code,
)

# 2**14 HLL registers give a standard error below 1%; low cardinalities are nearly exact.
_SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def diff_snapshots(archive: DataFrame) -> DataFrame:
    """Return the codes that opened, closed or changed between consecutive snapshots."""
    records = _with_adjacent_snapshots(archive)
    field_diffs = [
        F.when(~F.col(field).eqNullSafe(F.col(f"before.{field}")), field)
        for field in RECORD_FIELDS
    ]
    empty_fields = F.array().cast("array<string>")
    null_name = F.lit(None).cast("string")

    def build_event(date_col, change_type, changed_fields, old_name, new_name):
        return F.struct(
            F.col(date_col).alias("snapshot_date"),
            "code",
            F.lit(change_type).alias("change"),
            changed_fields.alias("changed_fields"),
            old_name.alias("old_name"),
            new_name.alias("new_name"),
        )

    name = F.col("name")
    previous = F.col("before")
    changed = F.array_compact(F.array(*field_diffs))
    open_or_change_event = F.when(
        previous.isNull() & F.col("previous_date").isNotNull(),
        build_event("snapshot_date", "opened", empty_fields, null_name, name),
    ).when(
        previous != F.struct(*RECORD_FIELDS),
        build_event("snapshot_date", "changed", changed, previous["name"], name),
    )
    close_event = F.when(
        F.col("next_date").isNotNull() & ~F.col("stays"),
        build_event("next_date", "closed", empty_fields, name, null_name),
    )
    return records.select(
        F.inline(F.array_compact(F.array(open_or_change_event, close_event)))
    )


def compact_versions(archive: DataFrame) -> DataFrame:
    """Collapse each code's consecutive unchanged snapshots into one SCD Type 2 version row.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    """
    is_new_version = ~F.col("before").eqNullSafe(F.struct(*RECORD_FIELDS))
    return (
        _with_adjacent_snapshots(archive)
        .withColumn("version_no", F.count_if(is_new_version).over(_by_code()))
        .groupBy("code", "version_no", *RECORD_FIELDS)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
        )
    )


def count_transfers(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the codes that changed head between consecutive snapshots in ``calendar``.

    ``share`` is their fraction of the old head's codes; near 1 indicates a merger, not a sale.
    """
    in_next_snapshot = F.lead("snapshot_date").over(_by_code()) == F.col("next_date")
    transitions = materialize(
        deduplicate_by_code(history, ["head_name"])
        .join(calendar, "snapshot_date")
        .withColumn(
            "to_head", F.when(in_next_snapshot, F.lead("head_name").over(_by_code()))
        )
        .dropna(subset=["next_date", "head_name"])
        .groupBy("next_date", "head_name", "to_head")
        .count()
        .toDF("snapshot_date", "from_head", "to_head", "branch_count")
    )
    return (
        with_group_aggregates(
            transitions, ["snapshot_date", "from_head"], held=F.sum("branch_count")
        )
        .filter(F.col("from_head") != F.col("to_head"))
        .select(
            *transitions.columns, (F.col("branch_count") / F.col("held")).alias("share")
        )
    )


def track_coverage(history: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count the branches matched to a head office and to a parent group in each snapshot."""
    branch_counts = history.groupBy("snapshot_date", "head_name", "matched_by").count()
    link_counts = mapping.groupBy(F.col("firm").alias("head_name")).agg(
        F.count("*").alias("links"), F.count("group_name").alias("groups")
    )
    count = F.col("count")
    matched_by = F.col("matched_by")
    return (
        skew_join(branch_counts, link_counts, ["head_name"])
        .groupBy("snapshot_date")
        .agg(
            total(count).alias("branch_rows"),
            total(count, matched_by == "head").alias("by_head"),
            total(count, matched_by == "alias").alias("by_alias"),
            total(count, matched_by == "none").alias("unmatched"),
            total(count * F.coalesce("links", F.lit(1))).alias("chain_rows"),
            total(count * F.col("groups")).alias("grouped_rows"),
            (total(count, matched_by != "none") / total(count)).alias("match_rate"),
        )
    )


def track_footprints(
    history: DataFrame, mapping: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Count each group's branches and heads on each of ``dates``, filling gaps with zeros."""
    branch_count, head_count = (
        F.coalesce(f"size.{field}", F.lit(0)) for field in ("branches", "heads")
    )
    group_window = Window.partitionBy("group_name").orderBy("snapshot_date")
    size = F.struct(
        F.sum("branch_count").alias("branches"), F.count("*").alias("heads")
    )
    return (
        filter_mapped(count_chain(history, mapping, by=["snapshot_date"]))
        .groupBy("group_name", "snapshot_date")
        .agg(size.alias("size"))
        .groupBy("group_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("snapshot_date", "size"))).alias(
                "sizes"
            )
        )
        .withColumn("snapshot_date", F.explode(F.lit(list(dates)).cast("array<date>")))
        .withColumn("size", F.try_element_at("sizes", "snapshot_date"))
        .select(
            "group_name",
            "snapshot_date",
            branch_count.alias("branch_count"),
            head_count.alias("head_count"),
            (branch_count - F.lag(branch_count).over(group_window)).alias(
                "branch_change"
            ),
        )
    )


def estimate_branch_counts(history: DataFrame) -> DataFrame:
    """Estimate each head's distinct codes per month, and overall by merging the HLL sketches."""
    # Hash the codes first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("code"), _SKETCH_PRECISION)
    return (
        history.dropna(subset=["head_name", "code"])
        .groupBy("head_name", F.date_format("snapshot_date", "yyyy-MM").alias("month"))
        .agg(sketch.alias("codes"))
        .withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy("head_name", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("branch_estimate"))
    )


def estimate_size_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate ``percentiles`` of the number of branches per head in every snapshot."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        history.dropna(subset="head_name")
        .groupBy("snapshot_date", "head_name")
        .count()
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("head_count"),
            F.percentile_approx("count", fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode("estimates").alias("place", "size_estimate"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), F.col("place")))
        .select("snapshot_date", "percentile", "head_count", "size_estimate")
    )


def _by_code() -> WindowSpec:
    return Window.partitionBy("code").orderBy("snapshot_date")


def _with_adjacent_snapshots(archive: DataFrame) -> DataFrame:
    """Deduplicate, then add ``before`` (prior snapshot's fields) and ``stays`` (is in the next)."""
    in_previous_snapshot = F.lag("snapshot_date").over(_by_code()) == F.col(
        "previous_date"
    )
    adjacent_cols = {
        "before": F.when(
            in_previous_snapshot, F.lag(F.struct(*RECORD_FIELDS)).over(_by_code())
        ),
        "stays": F.lead("snapshot_date")
        .over(_by_code())
        .eqNullSafe(F.col("next_date")),
    }
    return (
        deduplicate_by_code(archive)
        .join(build_snapshot_calendar(archive), "snapshot_date")
        .withColumns(adjacent_cols)
    )
