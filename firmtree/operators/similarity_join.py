"""Self-join of texts on the Jaccard similarity of their character bigrams.

1. Deduplicate identical texts.
2. Bucket similar texts using MinHash LSH bands (Broder, 1997). This is the only step that can
   produce false negatives, and it never misses identical bigram sets.
3. Generate candidates: all pairs in a small bucket. Large buckets, such as those caused by a shared
   address, are split losslessly by prefix filtering: similar texts must share one of their rarest
   bigrams (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
4. Verify candidates by exact similarity, and expand the matching pairs back to the original rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmtree.functions.bigrams import bigrams, jaccard, minhash_bands
from firmtree.operators.joins import skew_join, with_group_aggregates, join_many_to_many
from firmtree.scratch import materialize, measure

HASHES_PER_BAND = 8
MAX_SMALL_BUCKET_SIZE = 16

# Guards against floating-point error pushing a product such as 0.8 * 35 just above an integer.
_TOLERANCE = 1e-9


def find_similar_pairs(
    rows: DataFrame, threshold: float, miss_rate: float = 0.005
) -> DataFrame:
    """Find pairs of rows (unique ``id``, ``text``) whose similarity is at least ``threshold``.

    Returns ``left_id`` < ``right_id`` and the exact ``similarity``. ``miss_rate`` is the false
    negative rate for pairs exactly at the threshold; it is much lower for more similar pairs.
    Texts shorter than two characters are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    rows = materialize(rows.select("id", "text").filter(F.length("text") >= 2))
    num_bands = _band_count(threshold, miss_rate)
    texts = materialize(
        rows.groupBy("text")
        .agg(F.min("id").alias("text_id"), F.count("*").alias("copies"))
        .withColumn("buckets", minhash_bands("text", num_bands, HASHES_PER_BAND))
    )
    near_duplicates = _verify_candidates(
        _candidates(texts, threshold), texts, threshold
    )
    exact_duplicates = texts.filter(F.col("copies") > 1).select(
        "text", "text", F.lit(1.0)
    )
    return _expand_to_row_pairs(near_duplicates.union(exact_duplicates), rows)


def _candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Generate distinct candidate pairs of ``left`` and ``right`` text IDs."""
    bucketed = texts.select("text_id", F.explode("buckets").alias("bucket"))
    shared_buckets = measure(
        bucketed.groupBy("bucket").count().filter(F.col("count") > 1),
        largest=F.max("count"),
    )
    members = materialize(
        skew_join(bucketed, shared_buckets.for_join(), ["bucket"], "inner")
    )
    small = members.filter(F.col("count") <= MAX_SMALL_BUCKET_SIZE).select(
        "bucket", "text_id"
    )
    pairs = small.toDF("bucket", "left").join(small.toDF("bucket", "right"), "bucket")
    pairs = pairs.filter(F.col("left") < F.col("right")).select("left", "right")
    if (shared_buckets.metrics["largest"] or 0) > MAX_SMALL_BUCKET_SIZE:
        large = members.filter(F.col("count") > MAX_SMALL_BUCKET_SIZE).select(
            "bucket", "text_id"
        )
        pairs = pairs.unionByName(_prefix_filter(large, texts, threshold))
    return pairs.distinct()


def _prefix_filter(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs within each bucket that share a rare bigram.

    In a similar pair, the overlap covers at least ``threshold`` of the larger bigram set and
    ``2 * threshold / (1 + threshold)`` of the smaller, which bounds the prefix length to check.
    """
    member_texts = skew_join(texts, members.select("text_id"), ["text_id"], "left_semi")
    text_bigrams = member_texts.select(
        "text_id", bigrams("text").alias("grams")
    ).select("text_id", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    frequency_window = Window.partitionBy("text_id").orderBy("frequency", "gram")

    def is_in_prefix(overlap: float) -> Column:
        return (
            F.col("place")
            <= F.col("size") - F.ceil(F.col("size") * overlap - _TOLERANCE) + 1
        )

    prefix_bigrams = (
        with_group_aggregates(
            materialize(text_bigrams), ["gram"], frequency=F.count("*")
        )
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(is_in_prefix(threshold))
        .withColumn("as_smaller", is_in_prefix(2 * threshold / (1 + threshold)))
    )
    prefix_index = materialize(
        skew_join(members, prefix_bigrams, ["text_id"], "inner").select(
            F.xxhash64("bucket", "gram").alias("key"),
            F.struct("size", "text_id").alias("text"),
            "as_smaller",
        )
    )
    smaller_texts = prefix_index.filter("as_smaller").select(
        "key", F.col("text").alias("other")
    )
    ids = F.col("text.text_id"), F.col("other.text_id")
    return (
        join_many_to_many(prefix_index.drop("as_smaller"), smaller_texts, ["key"])
        .filter(F.col("other") < F.col("text"))
        .filter(F.col("other.size") >= F.col("text.size") * threshold - _TOLERANCE)
        .select(F.least(*ids).alias("left"), F.greatest(*ids).alias("right"))
    )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return ``left_text``, ``right_text`` and ``similarity`` for pairs that meet the threshold."""
    for side in ("left", "right"):
        pairs = skew_join(
            pairs, texts.select("text_id", "text").toDF(side, f"{side}_text"), [side]
        )
    scored = pairs.withColumn("similarity", jaccard("left_text", "right_text"))
    return scored.filter(F.col("similarity") >= threshold).drop("left", "right")


def _expand_to_row_pairs(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Expand text pairs into the corresponding pairs of row IDs."""
    for side in ("left", "right"):
        side_rows = rows.toDF(f"{side}_id", f"{side}_text")
        pairs = join_many_to_many(materialize(pairs), side_rows, [f"{side}_text"])
    is_canonical = (F.col("left_text") != F.col("right_text")) | (
        F.col("left_id") < F.col("right_id")
    )
    return pairs.filter(is_canonical).select(
        F.least("left_id", "right_id").alias("left_id"),
        F.greatest("left_id", "right_id").alias("right_id"),
        "similarity",
    )


def _band_count(threshold: float, miss_rate: float) -> int:
    match_prob = threshold**HASHES_PER_BAND
    return (
        1
        if match_prob == 1
        else math.ceil(math.log(miss_rate) / math.log(1 - match_prob))
    )
