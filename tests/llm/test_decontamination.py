"""Tests that sketch-based decontamination exactly matches a brute-force comparison."""

import re
from collections import Counter
from random import Random

import pytest

from firmtree.llm import decontamination
from firmtree.llm.decontamination import (
    Containment,
    drop_contaminated,
    find_contamination,
)
from firmtree.scratch import materialize
from tests.llm.corpus import (
    make_benchmark_df,
    expected_contamination,
    documents,
    replace_random_words,
    edge_case_rows,
    random_prose,
)
from tests.support import final_plan, collect_multiset


def matches(spark, rows, items, *containment):
    matches_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), *containment
    )
    return collect_multiset(
        matches_df.select("doc_id", "item_id", "shared_shingles", "item_shingles")
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("min_percent", [40, 75])
def test_containment_threshold_is_exact_across_item_sizes(spark, min_percent):
    rng = Random(6)
    sizes = (1, 2, 4, 5, 6, 8, 12, 13, 24, 36, 37, 104, 400)
    items = [(n, random_prose(100 + n, size)) for n, size in enumerate(sizes)]
    texts = []
    for _, item in items:
        words = item.split()
        min_words = -(-(len(words) - 4) * min_percent // 100) + 4
        passages = [" ".join(words[:n_words]) for n_words in (min_words, min_words - 1)]
        passages += [",\n".join(words).upper()]
        passages += [
            replace_random_words(item, 1, 1),
            replace_random_words(item, 2, len(words) // 9),
        ]
        texts += [
            f"{random_prose(7, rng.randrange(500))} {passage} {random_prose(8, 3)}"
            for passage in passages
        ]
    rows = list(enumerate(texts))
    expected = expected_contamination(rows, items, min_percent)
    assert len(items) * 2 < len(expected) < len(rows) - len(items)
    assert matches(spark, rows, items, Containment(min_percent=min_percent)) == Counter(
        expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(random_prose(4, 30_000).split()[-9:])
    items = [
        (1, None),
        (2, "?!"),
        (None, random_prose(1, 9)),
        (3, random_prose(1, 9)),
        (4, suffix),
        (4, suffix),
    ]
    assert matches(spark, edge_case_rows(), items) == Counter(
        expected_contamination(edge_case_rows(), items)
    )
    docs = documents(spark, edge_case_rows())
    cleaned_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert cleaned_df.columns == docs.columns
    contaminated = (random_prose(1, 80), random_prose(4, 30_000))
    assert collect_multiset(cleaned_df) == {
        row: n
        for row, n in collect_multiset(docs).items()
        if row[1] not in contaminated
    }


def test_shared_template_adds_no_candidate_pairs(spark, monkeypatch):
    template = random_prose(1, 20)
    original_count_shared = decontamination._count_shared
    candidate_counts = []

    def count_shared_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_count_shared(pairs_df, *args)

    monkeypatch.setattr(decontamination, "_count_shared", count_shared_spy)
    items = [(n, f"{template} {random_prose(n, 15)}") for n in range(100, 300)]
    rows = [(n, f"{template} {random_prose(n, 15)}") for n in range(299, 500)]
    assert matches(spark, rows, items) == {(299, 299, 31, 31): 1}
    assert candidate_counts == [1]


def test_tokenizes_and_hashes_once_per_scan_without_python_udfs(spark, monkeypatch):
    original_candidates = decontamination._candidates
    plans = []

    def candidates_spy(*args):
        plans.append(final_plan(original_candidates(*args)))
        return original_candidates(*args)

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    docs = materialize(documents(spark, [(1, random_prose(1, 50))]))
    plans.append(
        final_plan(
            find_contamination(
                docs, make_benchmark_df(spark, [(1, random_prose(1, 20))])
            )
        )
    )
    for plan in plans:
        assert (plan.count("regexp_extract_all"), plan.count("xxhash64(slice")) == (
            1,
            1,
        )
        assert not re.search("Python|Arrow|Pandas", plan)


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert not matches(spark, [], [(1, "a b")])
    assert not matches(spark, [(1, "a b")], [])
