"""Group near-duplicate documents with bottom-k MinHash sketches.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further
   cost.
2. A node's sketch is the k smallest hashes of its set. An inverted index on those values finds
   overlapping nodes. Prefix filtering indexes only a node's rarest values (Xiao, Wang, Lin and Yu,
   "Efficient similarity joins for near duplicate detection", 2008), which excludes common phrases.
3. The members of a posting list are compared with its pivot (the most representative member), so n
   near-duplicates take about n comparisons. Each comparison first estimates the similarity from
   the k smallest values of the two sketches' union, and only then fetches the full sets for the
   exact Jaccard similarity.
4. Some posting lists still span several components, mostly texts that only share a passage.
   Sketches are too coarse to prune their pairs, so these nodes are reindexed by their full sets,
   where the bounds are exact. They are again compared with their pivots, and then only with those
   members of other components that satisfy the bounds.
"""

from dataclasses import dataclass, replace
from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmtree.errors import InputError
from firmtree.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_with_document_key,
    keep_documents,
    exclude_documents,
)
from firmtree.llm.shingles import (
    symmetric_difference_lower_bound,
    shingle_set,
    shingle_signature,
)
from firmtree.operators.graph import label_components
from firmtree.operators.joins import skew_join, join_by_digest, join_many_to_many
from firmtree.scratch import MaterializedTable, materialize, measure

_PAIRS_PER_MISS = 10**9
_SIZE_CLASS_RATIO = 1.1


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    ``sketch_size`` affects the cost of finding matches, not the definition of a match.
    """

    shingle_words: int = 5
    min_percent: int = 75
    sketch_size: int = 64

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise InputError(
                "A similarity needs 1 to 100 percent, and shingles of a word or more."
            )
        if self.least_sketch_overlap == 0:
            raise InputError(
                f"Sketches this small would miss links at {self.min_percent} percent."
            )

    @property
    def least_sketch_overlap(self) -> int:
        """Minimum union-sketch overlap, met by all but one in a billion pairs at the threshold."""
        k, p = self.sketch_size, self.min_percent
        tails = accumulate(comb(k, n) * p**n * (100 - p) ** (k - n) for n in range(k))
        return sum(tail * _PAIRS_PER_MISS <= 100**k for tail in tails)

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the
    component's minimum id) and ``kept``, which flags the document with that id. Null, empty and
    blank texts never match. Null ids sort last, and ties on id are broken by the smallest
    ``text_hash``. Rows with the same id and text get the same result. Other columns are ignored,
    and empty input produces empty output.
    """
    signature = shingle_signature(
        "text", similarity.shingle_words, similarity.sketch_size
    )
    signatures = select_with_document_key(docs, signature.alias("signature")).select(
        *DOCUMENT_KEY, "signature.*"
    )
    rank = F.struct(F.isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)
    rows = materialize(signatures).withColumn("rank", rank)
    nodes = materialize(
        rows.filter(F.col("size") > 0)
        .groupBy("set_digest", "size")
        .agg(
            F.min("rank").alias("rank"),
            F.first("sketch").alias("sketch"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    leaders = _leaders(nodes, _label_components(docs, nodes, similarity))
    leader = F.coalesce("leader", "rank")
    return skew_join(rows, leaders.for_join(), ["set_digest"]).select(
        *DOCUMENT_KEY,
        F.col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        (leader == F.col("rank")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, with all columns, even if that row is duplicated."""
    components = group_near_duplicates(docs, similarity)
    key_counts = components.groupBy(*DOCUMENT_KEY, "kept").count()
    duplicates = measure(
        key_counts.filter("NOT kept OR count > 1"), repeated=F.count_if("kept")
    )
    unique_docs = exclude_documents(docs, duplicates.frame)
    if not duplicates.metrics["repeated"]:
        return unique_docs
    return unique_docs.union(
        keep_documents(docs, duplicates.frame.filter("kept")).dropDuplicates(
            ["doc_id", "text"]
        )
    )


class _ConnectedComponents:
    """The components found so far among ``nodes``, each with one node's id as its ``label``."""

    def __init__(self, nodes: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        self.labels = measure(nodes.select("node", F.col("node").alias("label")))

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Add the component ``label`` of each row's ``node``."""
        return skew_join(rows, self.labels.for_join(), ["node"])

    def compare(self, pairs: DataFrame, shingle_sets: MaterializedTable) -> None:
        """Merge the components of each (``node``, ``other``) pair whose ``shingle_sets`` match."""
        endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        labelled_pairs = _join_pair_attributes(
            pairs.select(*endpoints).distinct(), self.labels, "label"
        )
        matches = self._linked(
            labelled_pairs.filter("node_label != other_label"), shingle_sets
        )
        edges = measure(
            matches.select("node_label", "other_label").toDF("node", "other")
        )
        if edges.rows:
            merged = measure(label_components(edges.frame).toDF("label", "merged"))
            relabelled = skew_join(self.labels.frame, merged.for_join(), ["label"])
            label = F.coalesce("merged", "label").alias("label")
            self.labels = replace(
                self.labels, frame=materialize(relabelled.select("node", label))
            )

    def _linked(self, pairs: DataFrame, shingle_sets: MaterializedTable) -> DataFrame:
        """Filter pairs by their union-sketch estimate, then by exact Jaccard similarity."""
        k = self._similarity.sketch_size
        sketch_cols = ("node_sketch", "other_sketch")
        union = F.slice(F.sort_array(F.array_union(*sketch_cols)), 1, k)
        estimate = F.size(
            F.array_intersect(F.array_intersect(*sketch_cols), union)
        ) / F.size(union)
        is_candidate = estimate >= self._similarity.least_sketch_overlap / k
        candidates = (
            _join_pair_attributes(pairs, shingle_sets, "sketch")
            .filter(is_candidate)
            .drop(*sketch_cols)
        )
        set_cols = "node_values", "other_values"
        sizes = (
            F.size(values).cast("long")
            for values in (F.array_intersect(*set_cols), *set_cols)
        )
        return _join_pair_attributes(candidates, shingle_sets, "values").filter(
            self._similarity.is_reached(*sizes)
        )


def _leaders(nodes: DataFrame, labels: MaterializedTable) -> MaterializedTable:
    """Map each possibly duplicated ``set_digest`` to its component's minimum rank (``leader``)."""
    labelled = skew_join(nodes, labels.for_join(), ["node"])
    members = materialize(
        labelled.filter((F.col("copies") > 1) | F.isnotnull("label")).select(
            "set_digest", "rank", F.coalesce("label", "node").alias("label")
        )
    )
    min_ranks = measure(members.groupBy("label").agg(F.min("rank").alias("leader")))
    return measure(
        skew_join(members, min_ranks.for_join(), ["label"]).select(
            "set_digest", "leader"
        )
    )


def _label_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> MaterializedTable:
    """Assign a connected-component ``label`` to each ``node`` that overlaps another."""
    sketches = nodes.select("node", "rank", "size", F.col("sketch").alias("values"))
    entries = _prefix_filter_entries(
        sketches, similarity.least_sketch_overlap, similarity.sketch_size
    )
    shingle_sets = _compute_shingle_sets(docs, entries, similarity)
    components = _ConnectedComponents(shingle_sets.frame, similarity)
    members = _with_pivots(entries).filter("node != other")
    components.compare(members, shingle_sets)

    is_split = (F.min("label") != F.max("label")).alias("is_split")
    split_lists = measure(
        components.labelled(members).groupBy("value").agg(is_split).filter("is_split")
    )
    if split_lists.rows:
        unresolved_entries = skew_join(
            members, split_lists.for_join(), ["value"], "left_semi"
        )
        unresolved_nodes = measure(
            unresolved_entries.select("node").distinct()
        ).for_join()
        _find_remaining_links(
            components,
            measure(
                skew_join(shingle_sets.frame, unresolved_nodes, ["node"], "left_semi")
            ),
            similarity,
        )
    return components.labels


def _find_remaining_links(
    components: _ConnectedComponents,
    shingle_sets: MaterializedTable,
    similarity: SimilarityConfig,
) -> None:
    """Find all remaining matches among the full ``shingle_sets`` and merge their components."""
    entries = _prefix_filter_entries(
        shingle_sets.frame.drop("sketch", "parity"), similarity.min_percent, 100
    )
    entries = _filter_matchable_entries(entries, similarity)
    components.compare(entries, shingle_sets)
    members = skew_join(
        components.labelled(entries),
        shingle_sets.for_join().select("node", "parity"),
        ["node"],
    )
    components.compare(
        _pairs_across_groups(members.drop("other"), similarity), shingle_sets
    )


def _prefix_filter_entries(
    sets: DataFrame, overlap_numerator: int, overlap_denominator: int
) -> DataFrame:
    """Build prefix-filtered inverted index entries.

    Any two sets that share at least ``overlap_numerator / overlap_denominator`` of their values
    appear together in some posting list.

    A set's ``n`` values are ranked by descending frequency. If a ``value`` is the rarest that two
    sets share, its rank (``reach``) is an upper bound on their overlap. A set's ``typicality`` is
    the mean number of other sets that contain each of its values.
    """
    sized_sets = sets.withColumn("n", F.size("values").cast("long"))
    values = sized_sets.withColumn("digest", F.explode("values")).drop("values")
    frequencies = (
        values.groupBy("digest")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    entries = join_by_digest(
        values.withColumn("value", F.col("digest")), measure(frequencies)
    )
    node_window = Window.partitionBy("node")
    max_overlap = (
        F.row_number()
        .over(node_window.orderBy(F.desc("holders"), "value"))
        .cast("long")
    )
    typicality = F.sum(F.col("holders") - 1).over(node_window) / F.col("n")
    ranked = entries.withColumns({"reach": max_overlap, "typicality": typicality}).drop(
        "holders"
    )
    return materialize(
        ranked.filter(
            F.col("reach") * overlap_denominator >= F.col("n") * overlap_numerator
        )
    )


def _compute_shingle_sets(
    docs: DataFrame, entries: DataFrame, similarity: SimilarityConfig
) -> MaterializedTable:
    """Recompute the indexed nodes' shingles, which is cheaper than storing every document's set."""
    node_keys = entries.select("rank.doc_id", "rank.text_hash", "node").distinct()
    joined, lookup_name = join_on_document_key(
        docs.select("doc_id", "text"), node_keys, "inner"
    )
    texts = joined.select(f"{lookup_name}.node", "text").dropDuplicates(["node"])
    shingled = texts.select(
        "node", shingle_set("text", similarity.shingle_words).alias("set")
    )
    shingle_sets = shingled.select("node", "set.*")
    size = F.size("values").cast("long")
    sketch = F.slice("values", 1, similarity.sketch_size)
    return measure(shingle_sets.withColumns({"size": size, "sketch": sketch}))


def _with_pivots(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Add each posting list's pivot as the ``other`` node, along with per-list ``aggregates``.

    The pivot is the member with the highest typicality. Among near-duplicates that is the one
    closest to the original; among texts sharing a passage it is the one with the least other
    content. A node has the same typicality in all its lists, so they mostly pick the same pivot.
    """
    pivot = F.max(F.struct("typicality", -F.col("size"), "node"))["node"].alias("other")
    pivots = entries.groupBy("value").agg(pivot, *aggregates)
    return skew_join(entries, measure(pivots).for_join(), ["value"], "inner")


def _filter_matchable_entries(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep full-set entries that could match another in their posting list, and add its pivot.

    An anchor is an entry that could match a set of its own size, which holds for the smaller set
    of any matching pair. Each list is bucketed by anchor size, and an entry goes to every bucket
    that its overlap bound allows. If it cannot match a bucket's smallest anchor, it cannot match
    any anchor in that bucket.
    """

    def to_size_bucket(size: Column) -> Column:
        return F.floor(F.log(_SIZE_CLASS_RATIO, size))

    max_overlap = F.col("reach")
    size = F.col("size")
    percent = similarity.min_percent
    size_bounds = size * percent / 100, F.least(
        size, max_overlap * (100 + percent) / percent - size
    )
    bucketed = entries.withColumn(
        "part", F.explode(F.sequence(*map(to_size_bucket, size_bounds)))
    )
    is_anchor = (F.col("part") == to_size_bucket(size)) & similarity.is_reached(
        max_overlap, size, size
    )
    min_anchor_size = F.min(F.when(is_anchor, size)).alias("anchor")
    postings = _with_pivots(
        bucketed.withColumn("value", F.xxhash64("value", "part")), min_anchor_size
    )
    matchable = postings.filter(
        similarity.is_reached(max_overlap, size, F.col("anchor"))
    )
    return materialize(matchable.select("value", "node", "size", "reach", "other"))


def _pairs_across_groups(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each posting list's cross-component pairs that pass the overlap and parity bounds.

    The left side excludes the list's largest component, so that component is never self-joined.
    """
    label_counts = entries.groupBy("value", "label").count().groupBy("value")
    largest = label_counts.agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"), F.count("*")
    )
    split_lists = measure(
        largest.toDF("value", "largest", "groups").filter("groups > 1")
    )
    entries = materialize(
        skew_join(entries, split_lists.for_join(), ["value"], "inner")
    )
    columns = ["node", "size", "reach", "parity", "label"]
    left = entries.filter("label != largest").select("value", *columns)
    right = entries.select(
        "value", *(F.col(name).alias(f"other_{name}") for name in columns)
    )
    sizes = F.col("size"), F.col("other_size")
    max_overlap = (
        sum(sizes)
        - symmetric_difference_lower_bound(F.col("parity"), F.col("other_parity"))
    ) / 2
    return (
        join_many_to_many(left, right, ["value"])
        .filter(F.col("label") != F.col("other_label"))
        .filter(similarity.is_reached(F.least("reach", "other_reach"), *sizes))
        .filter(similarity.is_reached(max_overlap, *sizes))
        .select("node", F.col("other_node").alias("other"))
    )


def _join_pair_attributes(
    pairs: DataFrame, nodes: MaterializedTable, column: str
) -> DataFrame:
    """Add ``column`` for both nodes of each pair, as ``node_<column>`` and ``other_<column>``."""
    for endpoint in ("node", "other"):
        lookup = (
            nodes.for_join()
            .select("node", column)
            .toDF(endpoint, f"{endpoint}_{column}")
        )
        pairs = skew_join(pairs, lookup, [endpoint], "inner")
    return pairs
