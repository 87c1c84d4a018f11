"""Tests that near-duplicate grouping matches brute force while comparing far fewer pairs."""

from collections import Counter
from random import Random

import pytest

from firmtree.errors import InputError
from firmtree.llm import near_duplicates
from firmtree.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    near_duplicate_groups,
    edge_case_rows,
    random_prose,
)
from tests.support import collect_multiset


def hard_cases() -> list[tuple]:
    """Build rows with near-threshold pairs, a long chain, sparse clusters and a shared passage."""
    rng = Random(4)
    texts = [None, "", " ", "A b", "a\tB\n", "a b c", "É", "é"]
    for seed, n_shingles in enumerate((4, 8, 100, 400)):
        for shortfall in (0, 1):
            words = random_prose(10 * seed + shortfall, n_shingles + 4).split()
            texts += [
                " ".join(words),
                " ".join(words[: n_shingles * 3 // 4 + 4 - shortfall]),
            ]
    chain_words = random_prose(50, 500).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 390, 13)]
    texts += [
        replace_random_words(random_prose(51, 150), seed, rng.randrange(1, 5))
        for seed in range(70)
    ]
    for seed in range(100, 170):
        texts.append(
            f"{random_prose(52, 100)} {random_prose(seed, rng.randrange(5, 60))}"
        )
    for seed in range(200, 230):
        texts += [
            replace_random_words(random_prose(seed, 80), variant, rng.randrange(4))
            for variant in range(4)
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def run_near_duplicate_grouping(spark, rows, *config):
    return collect_multiset(
        group_near_duplicates(documents(spark, rows), *config).drop("text_hash")
    )


@pytest.mark.usefixtures("either_size")
def test_groups_match_brute_force(spark):
    assert run_near_duplicate_grouping(spark, hard_cases()) == Counter(
        near_duplicate_groups(hard_cases())
    )


def test_smaller_sketch_produces_same_groups(spark):
    actual = run_near_duplicate_grouping(
        spark, hard_cases(), SimilarityConfig(sketch_size=20)
    )
    assert actual == Counter(near_duplicate_groups(hard_cases()))


@pytest.fixture
def pairs(monkeypatch) -> Counter:
    """Count the candidate pairs screened by similarity bounds and those compared exactly."""
    original_linked = near_duplicates._ConnectedComponents._linked
    original_join = near_duplicates.join_many_to_many
    counts = Counter()

    def linked_spy(components, pairs_df, shingle_sets):
        counts["compared"] += pairs_df.count()
        return original_linked(components, pairs_df, shingle_sets)

    def join_spy(*args):
        joined_df = original_join(*args)
        counts["screened"] += joined_df.count()
        return joined_df

    monkeypatch.setattr(near_duplicates._ConnectedComponents, "_linked", linked_spy)
    monkeypatch.setattr(near_duplicates, "join_many_to_many", join_spy)
    return counts


def test_groups_sparse_cluster_without_original_in_few_comparisons(spark, pairs):
    rng, texts = Random(5), []
    for i in range(500):
        words = random_prose(1, 100 if i % 5 else 75).split()
        for pos in rng.sample(range(len(words)), 4):
            words[pos] = rng.choice("ab")
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    assert run_near_duplicate_grouping(spark, rows) == Counter(
        near_duplicate_groups(rows)
    )
    assert pairs["compared"] < 20 * len(rows)


def test_large_clusters_need_few_comparisons_per_document(spark, pairs):
    original, size = random_prose(1, 200), 600
    near_miss = replace_random_words(original, 0, 9)
    clusters = [
        [original] * size
        + [replace_random_words(original, seed, 1) for seed in range(size)],
        [replace_random_words(near_miss, seed, 1) for seed in range(size)],
        [random_prose(3, 200)]
        + [replace_random_words(random_prose(3, 200), seed, 5) for seed in range(size)],
        *(
            [f"{random_prose(2, 150)} {random_prose(seed, 35)}"]
            for seed in range(10, 10 + size)
        ),
    ]
    rows = list(enumerate(text for cluster in clusters for text in cluster))
    group_sizes = Counter(
        component for _, _, component, _ in run_near_duplicate_grouping(spark, rows)
    )
    assert sorted(group_sizes.values()) == sorted(map(len, clusters))
    assert pairs.total() < 10 * len(rows)


def test_keeps_one_row_per_group_with_null_ids_and_duplicates(spark):
    rows = edge_case_rows() + [(None, random_prose(3, 70) + " more"), (2, "")]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    dropped = collect_multiset(docs.select("doc_id", "text")) - collect_multiset(
        deduped_df.select("doc_id", "text")
    )
    always_dropped = Counter(
        [(5, "oNE\n"), (8, random_prose(1, 80)), (None, random_prose(1, 80)), (2, "")]
    )
    ((doc_id, text),) = (dropped - always_dropped).elements()
    assert (
        dropped > always_dropped
        and doc_id is None
        and text.startswith(random_prose(3, 70))
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_empty_input_and_null_texts_have_no_duplicates(spark, rows):
    assert run_near_duplicate_grouping(spark, rows) == Counter(
        near_duplicate_groups(rows)
    )


def test_rejects_sketch_too_small_for_threshold():
    assert SimilarityConfig(min_percent=100).least_sketch_overlap == 64
    with pytest.raises(InputError, match="would miss links"):
        SimilarityConfig(min_percent=10)
