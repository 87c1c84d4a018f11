"""Tests that compare the join operators with nested-loop joins over random rows."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from firmtree.operators import joins, prefix_join, similarity_join
from firmtree.operators.edit_join import edit_join, gap_signatures, top_edit_matches
from firmtree.operators.joins import (
    skew_join,
    with_group_aggregates,
    join_by_digest,
    join_many_to_many,
)
from firmtree.operators.prefix_join import PrefixLookup, PrefixTable
from firmtree.operators.substring_join import substring_join
from firmtree.scratch import BROADCAST_LIMIT_SETTING, MaterializedTable
from tests.brute_force.basics import holds, similarity
from tests.brute_force.curation import one_edit_apart
from tests.support import random_texts, settings, collect_multiset


def make_single_column_df(spark, column_name, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} STRING"
    )


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = make_single_column_df(spark, "key", ["a", None, None])
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key STRING, value INT")
    assert collect_multiset(skew_join(df, lookup_df, ["key"])) == {
        ("a", 1): 1,
        (None, None): 2,
    }
    assert collect_multiset(skew_join(df, lookup_df, ["key"], nulls_equal=True)) == {
        ("a", 1): 1,
        (None, 2): 2,
    }
    assert collect_multiset(with_group_aggregates(df, ["key"], size=F.count("*"))) == {
        ("a", 1): 1,
        (None, 2): 2,
    }


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="'id'"):
        skew_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


@pytest.mark.usefixtures("either_size")
def test_many_to_many_join_returns_each_pair_once_and_distributes_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 4)
    left = list(
        enumerate(["hot"] * 40 + ["one", None] + ["wide"] * 9 + ["left only"] * 9)
    )
    right = list(enumerate(["hot"] * 30 + ["one", None, "wide"] + ["right only"] * 9))
    joined_df = join_many_to_many(
        spark.createDataFrame(left, "a INT, key STRING"),
        spark.createDataFrame(right, "b INT, key STRING"),
        ["key"],
    )
    expected = Counter(
        (key, a, b)
        for a, key in left
        for b, right_key in right
        if key and key == right_key
    )
    assert collect_multiset(joined_df) == expected
    assert (
        max(collect_multiset(joined_df.select(F.spark_partition_id())).values())
        < expected.total() / 2
    )


@pytest.mark.usefixtures("either_size")
def test_prefix_joins_return_all_matches_and_best_match(spark):
    rng = Random(1)
    entries = list(enumerate([None, "", *random_texts(rng, 60, "ab𠀋", range(2, 7))]))
    keys = [None, *random_texts(rng, 200, "ab𠀋c", range(8))]
    matches_by_key = {
        key: [
            entry
            for entry, prefix in entries
            if prefix and key and key.startswith(prefix)
        ]
        for key in keys
    }
    prefixes_df = spark.createDataFrame(entries, "entry INT, prefix STRING")
    keys_df = make_single_column_df(spark, "key", keys)
    all_matches_df = (
        PrefixTable(prefixes_df).all_matches(keys_df, "key").select("key", "entry")
    )
    assert collect_multiset(all_matches_df) == Counter(
        (key, entry) for key in keys for entry in matches_by_key[key]
    )
    best_match_df = PrefixLookup(prefixes_df).best_match(keys_df, "key")
    assert collect_multiset(best_match_df) == Counter(
        (key, min(matches_by_key[key], default=None)) for key in keys
    )


def test_prefix_lookup_supports_many_distinct_prefix_lengths(spark):
    lengths = range(1, 3 * prefix_join.MAX_CHAINED_PROBES)
    prefixes_df = spark.createDataFrame(
        [("a" * n, -n) for n in lengths], "prefix STRING, entry INT"
    )
    best_match_df = PrefixLookup(prefixes_df).best_match(
        make_single_column_df(spark, "key", ["a" * 70 + "b", "b"]), "key"
    )
    assert collect_multiset(best_match_df.select("entry")) == {(-70,): 1, (None,): 1}


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("wildcards", [True, False])
def test_substring_join_returns_each_row_pattern_match_once(spark, wildcards):
    rng = Random(2)
    texts = [None, "", "ab" * 100 + "𠀋", *random_texts(rng, 40, "aab𠀋_\n", range(14))]
    rows = [tuple(rng.choices(texts, k=3)) for _ in range(80)] + [(None, "", None)] * 2
    patterns = [None, "ab" * 90 + "𠀋", "ab" * 90 + "b", *texts[3:20]]
    patterns += random_texts(rng, 120, "aab𠀋%_\n", range(7))
    names_df = spark.createDataFrame(rows, "x STRING, y STRING, z STRING")
    patterns_df = make_single_column_df(spark, "pattern", patterns)
    contains = holds if wildcards else str.__contains__
    assert collect_multiset(
        substring_join(names_df, names_df.columns, patterns_df, wildcards=wildcards)
    ) == Counter(
        (pattern, *row)
        for pattern in set(patterns) - {None}
        for row in rows
        if any(text is not None and contains(text, pattern) for text in row)
    )


def test_edit_join_matches_exactly_the_texts_within_one_edit_at_any_length(spark):
    rng = Random(3)
    texts = set(random_texts(rng, 100, "a1:𠀋", range(5)))
    for length in range(62, 67):
        for pos in (0, length // 2 - 1, length // 2, length // 2 + 1, length):
            texts |= {"𠀋" * pos + infix + "𠀋" * (length - pos) for infix in ("", "b")}
    neighbours = {
        a: sorted(b for b in texts if a == b or one_edit_apart(a, b)) for a in texts
    }
    join_args = (
        make_single_column_df(spark, "a", [None, *texts]),
        "a",
        make_single_column_df(spark, "b", [None, *texts]),
        "b",
    )
    assert collect_multiset(edit_join(*join_args)) == Counter(
        (a, b) for a in texts for b in neighbours[a]
    )
    assert collect_multiset(top_edit_matches(*join_args, order=["b"], k=2)) == Counter(
        (a, b, rank) for a in texts for rank, b in enumerate(neighbours[a][:2], 1)
    )


def test_gap_signatures_give_no_false_candidates_for_long_shared_prefix(spark):
    name_col = F.concat(F.lit("嵐" * 40), F.md5(F.col("id").cast("string"))).alias(
        "name"
    )
    heads_df = spark.range(10_000).select("id", name_col)
    typos_df = heads_df.select("id", F.overlay("name", F.lit("?"), 60)).toDF(
        "other", "typo"
    )
    candidates_df = gap_signatures(heads_df, "name", "id").join(
        gap_signatures(typos_df, "typo", "other").hint("merge"), ["_high", "_low"]
    )
    assert collect_multiset(
        candidates_df.groupBy(F.col("id") == F.col("other")).count()
    ) == {(True, 10_000): 1}


def test_bloom_filter_scales_up_to_broadcast_limit_and_has_no_false_negatives(spark):
    assert 90 < joins.bloom_filter_blocks(10**7, spark) / joins.bloom_filter_blocks(
        10**5, spark
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000000"}):
        assert joins.bloom_filter_blocks(10**12, spark) * 128 <= 1_000_000
    probe_df = spark.range(30_000).withColumn("digest", F.xxhash64("id"))
    keys_df = probe_df.filter(F.col("id") % 10 == 0).select("digest")
    matched_df = join_by_digest(
        probe_df, MaterializedTable(keys_df, rows=3000, is_small=False)
    )
    assert collect_multiset(matched_df) == Counter(
        (row_id,) for row_id in range(0, 30_000, 10)
    )


@pytest.mark.usefixtures("either_size")
def test_similarity_join_finds_pairs_despite_long_shared_suffix(spark):
    rng = Random(4)
    suffix = "".join(map(chr, range(0x4E00, 0x4E28)))
    texts = [
        prefix + suffix for prefix in random_texts(rng, 150, "abcdef𠀋", range(12))
    ]
    texts += ["abab", "baba", "abab", "xy", "x", None]
    texts_df = spark.createDataFrame(list(enumerate(texts)), "id BIGINT, text STRING")
    scored_pairs = [
        (a, b, similarity(texts[a], texts[b])) for a, b in combinations(range(154), 2)
    ]
    expected = Counter(pair for pair in scored_pairs if pair[2] >= 0.8)
    assert len(expected) > 100
    assert (
        collect_multiset(
            similarity_join.find_similar_pairs(texts_df, 0.8, miss_rate=1e-7)
        )
        == expected
    )
