"""Ingest job: validate landed responses and store them as dated raw snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.errors import RejectedResponseError
from firmtree.functions.dates import snapshot_name, utc_day
from firmtree.operators.joins import skew_join
from firmtree.sources.responses import is_usable, validate
from firmtree.sources.snapshot_store import SnapshotStore


def ingest(
    responses: DataFrame, snapshot_folder: str, *, strict: bool = False
) -> DataFrame:
    """Store the latest usable response per feed, day and page, and quarantine rejected ones.

    With ``strict``, a single rejected response fails the job before anything is stored.
    Only days with a response that is new to the store are parsed and rewritten.
    Returns the page, record and character counts of each snapshot that the responses belong to.
    """
    if strict:
        _raise_on_rejected_responses(responses)
    store = SnapshotStore(responses.sparkSession, snapshot_folder)
    known_ids_df = store.received_ids().distinct().withColumn("is_known", F.lit(True))
    snapshot_key = F.struct("feed", utc_day("fetched_at"))
    snapshot_keys, changed_keys = (
        skew_join(responses, known_ids_df, ["response_id"])
        .agg(
            F.collect_set(snapshot_key),
            F.collect_set(F.when(F.isnull("is_known"), snapshot_key)),
        )
        .first()
    )
    if changed_keys:
        store.merge(responses, changed_keys)
    return (
        store.pages(snapshot_keys)
        .groupBy("feed", "snapshot_date")
        .agg(
            snapshot_name("feed", "snapshot_date").alias("snapshot_name"),
            F.count("*").alias("pages"),
            F.sum("record_count").alias("records"),
            F.sum(F.length("body")).alias("characters"),
        )
    )


def _raise_on_rejected_responses(responses: DataFrame) -> None:
    rejected_df = (
        validate(responses)
        .filter(~is_usable())
        .select("response_id", "feed", "verdict")
    )
    if first_rejected := rejected_df.orderBy("response_id").first():
        raise RejectedResponseError(
            f"Response {first_rejected.response_id} of the feed '{first_rejected.feed}' was rejected as "
            f"{first_rejected.verdict}; nothing was stored."
        )
