"""Find benchmark items in documents by MinHash containment search, using built-in Spark functions.

A short item and a long document have a tiny Jaccard similarity, so equal-length sketches would miss
the match. Instead, an item's smallest hashes are looked up among all document hashes up to a
threshold, which estimates containment regardless of document length (Koslicki and Zabeti,
"Improving MinHash via the containment index", 2019).

Items are partitioned by size, and each partition is tuned to its bounds (as in Zhu, Nargesian, Pu
and Miller, "LSH Ensemble", 2016). The sketch size exceeds the number of shingles a match may be
missing, so there are no false negatives. A document's hash threshold (``ceiling``) is the maximum
sketch value across the partitions whose items it is long enough to contain. Candidate pairs are
then verified against the exact shingle text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmtree.errors import InputError
from firmtree.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    keep_documents,
    exclude_documents,
)
from firmtree.operators.joins import skew_join, with_group_aggregates, join_by_digest
from firmtree.scratch import MaterializedTable, materialize, measure

_WORD = r"[\p{L}\p{N}\p{M}]+"

# Minimum number of sketch values a candidate must match, unless the item has too few shingles.
_MIN_HITS = 3
_MIN_HASH_VALUE = -(1 << 63)


@dataclass(frozen=True)
class Containment:
    """A document contains an item if it has at least ``min_percent`` of its distinct shingles."""

    shingle_words: int = 5
    min_percent: int = 75

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise InputError(
                "Containment needs 1 to 100 percent, and shingles of a word or more."
            )

    def may_lack(self, n_shingles: Column) -> Column:
        """Return how many of an item's ``n_shingles`` may be missing from a matching document."""
        return F.floor(n_shingles * (100 - self.min_percent) / 100)


def find_contamination(
    docs: DataFrame, items: DataFrame, containment: Containment = Containment()
) -> DataFrame:
    """Pair each document with the benchmark ``items`` (``item_id``, ``text``) that it contains.

    Texts are tokenized into lowercase runs of letters and digits, so matching ignores case,
    punctuation and line breaks. An item shorter than one shingle must appear in full. A text that
    is null or has no words never matches.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their
    ratio, ``containment``. Null ids are preserved, and duplicate rows in either table add no extra
    pairs. Other columns are ignored. If either table is empty, so is the result.
    """
    benchmark = _prepare_benchmark_items(items, containment)
    matches = _matches(docs, benchmark, containment)
    matches_with_ids = skew_join(
        matches, benchmark.frame.select("item", "item_id").distinct(), ["item"], "inner"
    )
    n_shared = F.col("shared_shingles")
    n_shingles = F.col("item_shingles")
    ratio = (n_shared / n_shingles).alias("containment")
    return matches_with_ids.select(
        *DOCUMENT_KEY, "item_id", n_shared, n_shingles, ratio
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, containment: Containment = Containment()
) -> DataFrame:
    """Drop documents that contain a benchmark item. Other rows, including duplicates, are unchanged."""
    return exclude_documents(
        docs, _matches(docs, _prepare_benchmark_items(items, containment), containment)
    )


def _prepare_benchmark_items(
    items: DataFrame, containment: Containment
) -> MaterializedTable:
    """Compute each item's ``words``, shingle ``width``, and an ``item`` key shared by duplicates."""
    item_key = F.unhex(F.md5(F.array_join("words", " "))).alias("item")
    width = F.least(F.size("words"), F.lit(containment.shingle_words)).alias("width")
    tokenized_items = items.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    return measure(
        tokenized_items.select("*", item_key, width), widths=F.collect_set("width")
    )


def _matches(
    docs: DataFrame, benchmark: MaterializedTable, containment: Containment
) -> DataFrame:
    """Pair documents with the distinct items they contain, with shared and total shingle counts."""
    widths = sorted(benchmark.metrics["widths"])
    shingles = materialize(_item_shingles(benchmark.frame.dropDuplicates(["item"])))
    candidates = materialize(
        _candidates(_tokenize_documents(docs, widths), shingles, containment)
    )
    candidate_docs = _tokenize_documents(
        keep_documents(docs.select("doc_id", "text"), candidates), widths
    )
    counts = _count_shared(
        candidates, _explode_shingles(candidate_docs, DOCUMENT_KEY), shingles
    )
    n_shingles = F.col("item_shingles")
    return counts.filter(
        n_shingles - F.col("shared_shingles") <= containment.may_lack(n_shingles)
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)


def _explode_shingles(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``words`` into shingles of ``width`` words, each with its text and hash ``digest``."""
    last_start = F.size("words") - F.col("width") + 1
    starts = F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start))).alias(
        "start"
    )
    shingle = F.slice("words", F.col("start"), F.col("width"))
    # Emit the hash from a generator so that Spark does not recompute it for each filter on it.
    digest = F.explode(F.array(F.xxhash64(shingle))).alias("digest")
    exploded_df = rows.select(*keys, "words", "width", starts)
    return exploded_df.select(
        *keys, digest, F.array_join(shingle, " ").alias("shingle")
    )


def _tokenize_documents(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Tokenize documents into ``words``, with one row per document and shingle ``width``."""
    width = F.explode(F.lit(widths).cast("array<int>")).alias("width")
    return select_with_document_key(docs, _words().alias("words")).select("*", width)


def _item_shingles(items: DataFrame) -> DataFrame:
    """Return each item's distinct shingles, with their count and rank (``place``) in hash order.

    Shingles shared by several items rank last. This keeps question templates out of the sketches,
    where they would pair all those items with every document that uses the phrase.
    """
    distinct_shingles = _explode_shingles(items, ["item"]).distinct()
    item_window = Window.partitionBy("item")
    rank = F.row_number().over(item_window.orderBy("holders", "digest", "shingle"))
    shingles_with_counts = with_group_aggregates(
        distinct_shingles, ["digest"], holders=F.count("*")
    )
    return shingles_with_counts.withColumns(
        {"place": rank, "item_shingles": F.count("*").over(item_window)}
    )


def _candidates(
    worded: DataFrame, shingles: DataFrame, containment: Containment
) -> DataFrame:
    """Return candidate (document, item) pairs where the document matches enough sketch values."""
    n_shingles = F.col("item_shingles")
    upper_bound = F.pow(F.lit(2), F.ceil(F.log2(n_shingles)))
    sketch_size = F.least(n_shingles, containment.may_lack(upper_bound) + _MIN_HITS)
    sketches = shingles.filter(F.col("place") <= sketch_size)
    min_doc_size = F.min(n_shingles - containment.may_lack(n_shingles))
    partitions = (
        sketches.groupBy(upper_bound).agg(min_doc_size, F.max("digest")).collect()
    )

    thresholds = (
        F.when(F.size("words") >= min_size, max_hash)
        for _, min_size, max_hash in partitions
    )
    hash_threshold = F.coalesce(
        F.array_max(F.array(*thresholds)), F.lit(_MIN_HASH_VALUE)
    )
    docs_with_threshold = worded.withColumn("ceiling", hash_threshold)
    probes = _explode_shingles(docs_with_threshold, [*DOCUMENT_KEY, "ceiling"]).filter(
        "digest <= ceiling"
    )
    min_hits = (sketch_size - containment.may_lack(n_shingles)).alias("least_hits")
    return (
        join_by_digest(
            probes, measure(sketches.select("digest", "item", "place", min_hits))
        )
        .groupBy(*DOCUMENT_KEY, "item", "least_hits")
        .agg(F.count_distinct("place").alias("hits"))
        .filter(F.col("hits") >= F.col("least_hits"))
        .select(*DOCUMENT_KEY, "item")
    )


def _count_shared(
    candidates: DataFrame, probes: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Count the shingles shared by each candidate (document, item) pair, comparing exact text."""
    doc_shingles = join_by_digest(
        probes, measure(shingles.select("digest").distinct())
    ).distinct()
    item_shingles = shingles.select("item", "item_shingles", "shingle")
    candidate_shingles = skew_join(candidates, item_shingles, ["item"], "inner")
    matches = skew_join(
        candidate_shingles,
        doc_shingles,
        [*DOCUMENT_KEY, "shingle"],
        "left_semi",
        nulls_equal=True,
    )
    matches_by_pair = matches.groupBy(*DOCUMENT_KEY, "item", "item_shingles")
    return matches_by_pair.agg(F.count("*").alias("shared_shingles"))
