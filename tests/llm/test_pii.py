"""Tests for PII detection by regex, tagger and both combined. All PII values are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from firmtree.llm.pii.examples import make_examples
from firmtree.llm.pii.patterns import KINDS, Span, pattern_spans
from firmtree.llm.pii.scan import (
    bootstrap_tagger,
    find_personal_data,
    redact_personal_data,
)
from firmtree.llm.pii.tagger import NUM_TAGS, to_symbols
from firmtree.llm.pii.training import (
    LabelledText,
    TrainingConfig,
    loss_and_gradient,
    init_tagger,
    train_tagger,
)
from firmtree.llm.viterbi import best_paths
from tests.llm.corpus import documents, edge_case_rows, random_prose
from tests.support import final_plan, collect_multiset

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@@..+- ()1٣é\n",
    "b.c",
    "@b.c",
    "255",
    "256",
    "0001.",
    "1.2.",
    "4111 1111 1111 1111",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char in "0123456789"]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        documents(spark, [(n, random_prose(n, 100)) for n in range(200)])
    )


@settings(max_examples=1000, deadline=None)
@given(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
)
def test_pattern_spans_match_reference(text):
    assert pattern_spans(text) == reference_spans(text)


def test_scans_very_long_words_and_numbers_in_linear_time():
    text = f"{'a' * 10**6} @ {'7' * 10**6} 1.1.1.{'0' * 10**4}9 x@y.z"
    assert [span.kind for span in pattern_spans(text)] == ["email", "ip"]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    model = init_tagger(TrainingConfig(embedding=3, hidden=4), rng, np.float64)
    model.transitions[:] = rng.normal(size=(NUM_TAGS, NUM_TAGS))
    batch = rng.integers(9, size=(7, 3)), rng.integers(NUM_TAGS, size=(7, 3))
    loss, gradients = loss_and_gradient(model, *batch)
    for name, weights in vars(model).items():
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_delta = loss_and_gradient(model, *batch)[0] - loss
        weights -= perturbation
        assert loss_delta == pytest.approx(
            (vars(gradients)[name] * perturbation).sum(), rel=1e-3
        ), name


def make_random_tagger(seed, text):
    """Return a random tagger biased to tag a sizeable share of ``text``, and its emission scores."""
    rng = np.random.default_rng(seed)
    symbols = to_symbols([text])[0][:, None]
    model = init_tagger(TrainingConfig(), rng)
    model.output[:, :, :-1] *= 20
    model.output[0, :, -1] -= np.quantile(
        model.forward(symbols).scores, 0.9, axis=(0, 2)
    )
    model.transitions[:] = rng.normal(0, 0.3, (NUM_TAGS, NUM_TAGS)) + seed % 2 * np.eye(
        NUM_TAGS
    )
    return model, np.pad(model.forward(symbols).scores[:, :, 0], ((0, 0), (1, 0)))


@pytest.mark.parametrize("seed", range(6))
def test_spans_are_independent_of_window_batch_size(monkeypatch, seed):
    texts = [random_prose(1, 300), "", random_prose(2, 3), random_prose(3, 40)]
    model, _ = make_random_tagger(seed, texts[0])
    expected = model.spans(texts, window=24, margin=8)
    monkeypatch.setattr("firmtree.llm.pii.tagger._WINDOWS_AT_ONCE", 2)
    assert model.spans(texts, window=24, margin=8) == expected


@pytest.mark.parametrize("seed", range(6))
def test_decoding_only_candidate_regions_matches_full_viterbi(seed):
    text = random_prose(1, 300)
    model, scores = make_random_tagger(seed, text)
    scores[0] += model.transitions[0]
    scores[-1] += model.transitions[:, 0]
    tags = np.zeros(len(text), int)
    for kind, start, end in model.spans([text], window=len(text), margin=0)[0]:
        tags[start:end] = 1 + KINDS.index(kind)
    assert 0.05 < np.mean(tags > 0) < 0.95
    assert np.array_equal(
        tags, best_paths(scores, np.array([0, len(text)]), model.transitions)
    )


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    examples = make_examples(
        [random_prose(n, 100) for n in range(900, 950)], 600, seed=9
    )
    predictions = tagger.spans([example.text for example in examples])
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, examples)
    )
    assert true_positives >= 0.93 * sum(len(example.spans) for example in examples)
    assert true_positives >= 0.93 * sum(map(len, predictions))


def test_spans_are_not_split_at_window_boundaries(tagger):
    value = "ada.king [at] example [dot] org"
    filler = random_prose(2, 200)
    starts = range(270, 360)
    texts = [f"{filler[: start - 1]} {value} {filler}" for start in starts]
    assert tagger.spans(texts) == [
        [("email", start, start + len(value))] for start in starts
    ]


def test_learns_new_format_from_variable_length_examples():
    def make_example(seed):
        prefix = random_prose(seed, 20 + seed % 17) + " "
        value = f"tel/{seed * 7919:09}"
        span = Span("phone", len(prefix), len(prefix + value))
        return LabelledText(f"{prefix}{value} {random_prose(seed + 1, 9)}", [span])

    model = train_tagger(map(make_example, range(100)), TrainingConfig(steps=80))
    assert model.spans([make_example(500).text]) == [make_example(500).spans]


def test_tagger_supplements_patterns_and_ignores_non_pii_numbers(spark, tagger):
    values = [
        "ada@example.org",
        "(212) 555-0142",
        "4111 1111 1111 1111",
        "4111 1111 1111 1112",
    ]
    values += ["192[.]0[.]2[.]17", "2025-04-01", "+1 212 555 0199"]
    text = "𠀋 " + " ".join(
        f"{value} {random_prose(n, 9)}" for n, value in enumerate(values)
    )
    docs = documents(spark, [(0, text), *edge_case_rows()])
    result_df = find_personal_data(docs, tagger)
    pii_result, *edge_case_results = result_df.collect()
    assert [
        (span.kind, text[span.start : span.end], span.by_model)
        for span in pii_result.spans
    ] == [
        ("email", values[0], False),
        ("ip", values[4], True),
        ("card", values[2], False),
        ("phone", values[1], True),
        ("phone", values[6], False),
    ]
    assert edge_case_results == [(doc_id, []) for doc_id, _ in edge_case_rows()]
    assert "Exchange" not in final_plan(result_df)

    redacted_df = redact_personal_data(docs, tagger)
    placeholders = re.findall(r"\[[A-Z]+\]", redacted_df.first().text)
    assert placeholders == ["[EMAIL]", "[PHONE]", "[CARD]", "[IP]", "[PHONE]"]
    assert (collect_multiset(docs) - collect_multiset(redacted_df)).total() == 1


def test_merges_overlapping_spans_into_one_placeholder(spark, tagger):
    docs = documents(spark, [(1, "to ada@192.0.2.17 now")])
    assert redact_personal_data(docs, tagger).first().text == "to [EMAIL] now"


def test_training_and_scanning_handle_empty_corpus(spark):
    docs = documents(spark, [])
    tagger = bootstrap_tagger(docs, examples=20, schedule=TrainingConfig(steps=2))
    assert find_personal_data(docs, tagger).collect() == []
