"""Data quality checks on the source data, to review before relying on a build."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmtree.functions.columns import total
from firmtree.functions.payloads import array_objects
from firmtree.functions.text import decode_entities
from firmtree.operators.joins import skew_join
from firmtree.scratch import materialize, measure
from firmtree.sources.registers import (
    RECORD_FIELDS,
    build_snapshot_calendar,
    deduplicate_by_code,
)
from firmtree.sources.responses import is_expected_key, is_usable, validate


def profile_register(archive: DataFrame, name_key: Column) -> DataFrame:
    """Count missing values, encoded names, duplicates and conflicting codes per snapshot.

    ``name_key`` is the register's match key for ``name``. Rows are aggregated by distinct record,
    then code, then snapshot, so partial aggregation reduces duplicates before the first shuffle.
    """
    record_counts = (
        archive.groupBy("snapshot_date", "code", *RECORD_FIELDS)
        .count()
        .withColumns({"key": name_key, "decoded": decode_entities("name")})
    )
    code_stats = record_counts.groupBy("snapshot_date", "code").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("variants"),
        total("count", F.coalesce("key", F.lit("")) == "").alias("blank"),
        total("count", F.col("decoded") != F.col("name")).alias("encoded"),
    )
    return code_stats.groupBy("snapshot_date").agg(
        F.sum("rows").alias("row_count"),
        total("rows", F.col("code").isNull()).alias("null_codes"),
        F.sum("blank").alias("blank_names"),
        F.sum("encoded").alias("encoded_names"),
        F.sum(F.col("rows") - F.col("variants")).alias("repeated_rows"),
        F.count_if(F.col("code").isNotNull() & (F.col("variants") > 1)).alias(
            "clashing_codes"
        ),
    )


def classify_duplicates(archive: DataFrame) -> DataFrame:
    """Add the deduplication status ``fate`` (kept, repeat, conflict, no_code) and ``kept_record_id``.

    Only codes with multiple records are joined back, which usually avoids shuffling the archive.
    """
    first_record = F.struct(
        "record_id", F.struct(*RECORD_FIELDS).alias("fields")
    ).alias("first")
    duplicate_codes = measure(
        deduplicate_by_code(archive)
        .filter(F.col("records") > 1)
        .select("code", "snapshot_date", first_record)
    )
    kept_record_id = F.when(
        F.col("code").isNotNull(), F.coalesce("first.record_id", "record_id")
    )
    dedup_status = (
        F.when(F.col("code").isNull(), "no_code")
        .when(F.col("record_id") == kept_record_id, "kept")
        .when(F.struct(*RECORD_FIELDS) == F.col("first.fields"), "repeat")
        .otherwise("conflict")
    )
    return skew_join(
        archive, duplicate_codes.for_join(), ["code", "snapshot_date"]
    ).select(
        *archive.columns,
        dedup_status.alias("fate"),
        kept_record_id.alias("kept_record_id"),
    )


def check_completeness(archive: DataFrame, min_retention: float = 0.9) -> DataFrame:
    """Flag snapshots that retain less than ``min_retention`` of the previous snapshot's codes."""
    calendar = build_snapshot_calendar(archive)
    last_seen_date = F.lag("snapshot_date").over(
        Window.partitionBy("code").orderBy("snapshot_date")
    )
    is_retained = F.col("code").isNotNull() & (
        F.col("seen_before") == F.col("previous_date")
    )
    counts = materialize(
        archive.select("snapshot_date", "code")
        .distinct()
        .withColumn("seen_before", last_seen_date)
        .join(calendar, "snapshot_date")
        .groupBy("snapshot_date", "previous_date")
        .agg(F.count("code").alias("code_count"), F.count_if(is_retained).alias("kept"))
    )
    # Safe to broadcast: one row per snapshot date, regardless of archive size.
    previous_counts = counts.select("snapshot_date", "code_count").toDF(
        "previous_date", "previous_count"
    )
    retention_rate = F.try_divide("kept", "previous_count")
    return counts.join(F.broadcast(previous_counts), "previous_date", "left").select(
        "snapshot_date",
        "code_count",
        "previous_date",
        retention_rate.alias("kept_share"),
        F.coalesce(retention_rate < min_retention, F.lit(False)).alias("suspect"),
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count present, absent, null and non-string values per feed, snapshot date and JSON key."""
    snapshot_keys = ["feed", "snapshot_date"]
    fields = F.arrays_zip(
        F.map_keys("fields").alias("field_name"),
        F.map_values("fields").alias("value"),
        "is_text",
    )
    counts = materialize(
        pages.select(*snapshot_keys, array_objects("body").alias("objects"))
        .select(*snapshot_keys, F.inline("objects"))
        # Append a null sentinel field to each object so the same aggregation counts the objects.
        .select(*snapshot_keys, F.inline(F.array_append(fields, None)))
        .groupBy(*snapshot_keys, "field_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(~F.col("is_text")).alias("non_text_values"),
        )
    )
    is_field = F.col("field_name").isNotNull()
    object_counts = counts.filter(~is_field).select(
        *snapshot_keys, F.col("present").alias("objects")
    )
    return skew_join(
        counts.filter(is_field), object_counts, snapshot_keys, "inner"
    ).select(
        *snapshot_keys,
        "field_name",
        "present",
        (F.col("objects") - F.col("present")).alias("absent"),
        "null_values",
        "non_text_values",
        is_expected_key(F.col("field_name")).alias("expected"),
    )


def list_missing_pages(responses: DataFrame) -> DataFrame:
    """List requested pages with no usable response that day, and their latest usable fallback."""
    attempt = F.struct("fetched_at", "response_id", "verdict", "snapshot_date")
    daily_attempts = (
        validate(responses)
        .select(
            "feed", "page_no", "snapshot_date", "fetched_at", "response_id", "verdict"
        )
        .distinct()
        .groupBy("feed", "page_no", "snapshot_date")
        .agg(
            F.count("*").alias("attempts"),
            F.max(attempt).alias("last"),
            F.max(F.when(is_usable(), attempt)).alias("good"),
        )
    )
    running_window = Window.partitionBy("feed", "page_no").orderBy("snapshot_date")
    return (
        daily_attempts.withColumn("fallback", F.max("good").over(running_window))
        .filter(F.col("good").isNull())
        .select(
            "feed",
            F.col("snapshot_date").alias("fetch_date"),
            "page_no",
            "attempts",
            F.col("last.verdict").alias("last_verdict"),
            F.col("fallback.response_id").alias("fallback_response_id"),
            F.datediff("snapshot_date", "fallback.snapshot_date")
            .cast("long")
            .alias("fallback_age_days"),
        )
    )
