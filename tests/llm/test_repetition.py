"""Tests for the suffix array and repetition metrics, against naive reference implementations."""

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given, settings, strategies

from firmtree.llm.repetition import drop_repetitive, measure_repetition
from firmtree.llm.suffix_array import longest_repeats, suffix_array
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_prose,
    repeated_positions,
    split_words,
)
from tests.support import final_plan, random_texts, collect_multiset


@settings(max_examples=300, deadline=None)
@given(strategies.lists(strategies.sampled_from([0, 0, 0, 2, 3]), max_size=40))
def test_suffix_array_and_longest_repeats_match_brute_force(values):
    symbols = [*values, 1]
    suffixes = [symbols[start:] for start in range(len(symbols))]
    assert [suffixes[start] for start in suffix_array(np.array(symbols))] == sorted(
        suffixes
    )
    assert longest_repeats(np.array(symbols)).tolist() == [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes
                if other != suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]


def expected_repetition_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    dup_3gram_positions = repeated_positions(words, 3)
    dup_5gram_positions = repeated_positions(words, 5)
    n_word_chars = sum(map(len, words))
    return (
        *(
            doc_id,
            len(words),
            n_word_chars,
            sum(char in "#*$%&|<>" for char in text or ""),
        ),
        *(len(lines) - len(set(lines)), len(dup_3gram_positions)),
        len(words) < 50 or 100 * len(dup_3gram_positions) > 50 * len(words),
        sum(len(words[pos]) for pos in dup_5gram_positions) / max(n_word_chars, 1),
        tuple(sorted(dup_5gram_positions)),
    )


def test_metrics_match_reference(spark):
    fragments = ["a ", "b ", "é\t", "𠀋 ", "#", "<>\n", "\n", " \n", "\xa0", "a b a\n"]
    rows = edge_case_rows() + list(
        enumerate(random_texts(Random(3), 300, fragments, range(150)), 100)
    )
    metrics_df = measure_repetition(documents(spark, rows)).drop(
        "kept", "longest_repeat"
    )
    actual = Counter(
        (*row[:-1], tuple(pos for span in row.repeated_spans for pos in range(*span)))
        for row in metrics_df.collect()
    )
    assert actual == Counter(expected_repetition_metrics(*row) for row in rows)
    assert "Exchange" not in final_plan(metrics_df)


def test_each_threshold_is_enforced_independently(spark):
    def repeat_passage(n_passage_words, n_filler_words):
        return " ".join(
            [
                random_prose(1, n_passage_words),
                random_prose(2, n_filler_words),
                random_prose(1, n_passage_words),
            ]
        )

    texts = [
        random_prose(1, 49),
        random_prose(1, 50),
        repeat_passage(15, 70),
        repeat_passage(15, 69),
        repeat_passage(30, 50),
    ]
    texts += [repeat_passage(300, 5000), repeat_passage(301, 5000)]
    metrics_df = measure_repetition(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    assert metrics_df.select("base_failed", "kept", "longest_repeat").collect() == [
        (True, False, 0),
        (False, True, 0),
        (False, True, 15),
        (False, False, 15),
        (True, False, 30),
        (False, True, 300),
        (False, False, 301),
    ]


def test_metrics_are_exact_for_one_million_identical_words(spark):
    (row,) = measure_repetition(documents(spark, [(1, "a " * 10**6)])).collect()
    assert (row.n_repeat_words, row.longest_repeat) == (10**6, 10**6 - 1)


def test_drop_repetitive_leaves_retained_rows_unchanged(spark):
    docs = documents(spark, edge_case_rows())
    filtered_df = drop_repetitive(docs)
    assert filtered_df.columns == docs.columns
    assert collect_multiset(filtered_df) == collect_multiset(
        docs.filter("text RLIKE '^([a-né]{5} ){50}'")
    )
    assert drop_repetitive(documents(spark, [])).collect() == []
