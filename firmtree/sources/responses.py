"""Validation, deduplication and flattening of raw responses from the register service."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.functions.dates import utc_day
from firmtree.functions.payloads import array_objects, count_records, rewrite_payload
from firmtree.operators.ranking import top_k

# Per-feed mapping from column name to source JSON key.
FEED_KEYS = {
    "heads": {
        "code": "Code",
        "name": "Name",
        "address": "Address",
        "phone": "Telephone",
    },
    "branches": {
        "code": "證券商代號",
        "name": "證券商名稱",
        "address": "地址",
        "phone": "電話",
    },
}
RECORD_COLUMNS = ("code", "name", "address", "phone")

PAGE_KEY = ("feed", "snapshot_date", "page_no")

OK = "ok"
HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
FAILURE_VERDICTS = (HTTP_ERROR, BAD_JSON)


def validate(responses: DataFrame) -> DataFrame:
    """Add ``snapshot_date``, ``record_count`` and a ``verdict``: ok, http_error or bad_json."""
    return _with_verdict(
        responses.withColumn("record_count", count_records(_body_if_http_ok()))
    )


def validate_and_rewrite(responses: DataFrame) -> DataFrame:
    """Like ``validate``, but also rewrite each valid ``body`` as readable JSON in one parse."""
    return _with_verdict(
        responses.withColumn("payload", rewrite_payload(_body_if_http_ok()))
        .withColumn("record_count", F.col("payload.record_count"))
        .withColumn("body", F.coalesce("payload.json_text", "body"))
        .drop("payload")
    )


def is_usable() -> Column:
    """Return a predicate matching the responses that passed validation."""
    return F.col("verdict") == OK


def get_latest_responses(
    responses: DataFrame, keys: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Keep the most recently fetched response per page, breaking ties by highest id."""
    return top_k(
        responses, keys, [F.desc("fetched_at"), F.desc("response_id")], 1
    ).drop("row_no")


def drop_http_failures(responses: DataFrame) -> DataFrame:
    """Filter out responses that timed out or have an HTTP error status."""
    return responses.filter(~_is_http_failure())


def flatten_records(pages: DataFrame) -> DataFrame:
    """Explode each page's ``body`` into one row per JSON object, with standardized column names.

    Adds ``row_no``, the ``RECORD_COLUMNS`` and ``other_fields``, a map of the remaining source
    fields. A body that is not a JSON array produces no rows.
    """
    passthrough_columns = [column for column in pages.columns if column != "body"]
    parsed = pages.select(*passthrough_columns, array_objects("body").alias("objects"))
    fields = F.col("fields")
    return parsed.select(*passthrough_columns, F.inline("objects")).select(
        *passthrough_columns,
        "row_no",
        *(
            F.try_element_at(fields, _source_key(column)).alias(column)
            for column in RECORD_COLUMNS
        ),
        F.map_filter(fields, lambda key, _: ~is_expected_key(key)).alias(
            "other_fields"
        ),
    )


def is_expected_key(key: Column) -> Column:
    """Return whether ``key`` maps to a record column for the row's ``feed``."""
    checks = [
        F.when(F.col("feed") == feed, key.isin(*keys.values()))
        for feed, keys in FEED_KEYS.items()
    ]
    return F.coalesce(*checks, F.lit(False))


def _source_key(column: str) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("feed") == feed, keys[column])
            for feed, keys in FEED_KEYS.items()
        )
    )


def _is_http_failure() -> Column:
    """Return a predicate matching timeouts (null status) and 4xx or 5xx errors."""
    return F.col("status").isNull() | F.col("status").between(400, 599)


def _body_if_http_ok() -> Column:
    return F.when(~_is_http_failure(), F.col("body"))


def _with_verdict(parsed: DataFrame) -> DataFrame:
    verdict = (
        F.when(_is_http_failure(), HTTP_ERROR)
        .when(F.col("record_count").isNull(), BAD_JSON)
        .otherwise(OK)
    )
    return parsed.withColumns(
        {"snapshot_date": utc_day("fetched_at"), "verdict": verdict}
    )
