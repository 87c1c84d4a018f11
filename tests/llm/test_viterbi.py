"""Tests that batched Viterbi decoding matches a brute-force search over all paths."""

from itertools import pairwise, product

import numpy as np
import pytest

from firmtree.llm.batches import lengths_to_offsets
from firmtree.llm.viterbi import best_paths, best_paths_with_penalty


@pytest.mark.parametrize("lengths", [[], [0], [1], [3, 0, 7, 1, 7, 2, 0]])
def test_best_paths_match_brute_force(lengths):
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(lengths)
    scores = rng.normal(size=(offsets[-1], 3))
    random_transitions = rng.normal(size=(3, 3))
    decoded = [
        (random_transitions, best_paths(scores, offsets, random_transitions)),
        (0.8 * (np.eye(3) - 1), best_paths_with_penalty(scores, offsets, 0.8)),
    ]
    for (transitions, labels), (start, stop) in product(decoded, pairwise(offsets)):
        path_scores = {
            path: sum(
                scores[position, label] for position, label in enumerate(path, start)
            )
            + sum(transitions[step] for step in pairwise(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert tuple(labels[start:stop]) == max(path_scores, key=path_scores.get)


@pytest.mark.parametrize("labels", [1, 2, 5])
@pytest.mark.parametrize("penalty", [0.0, 0.5, 2.0, 50.0])
def test_penalty_decoder_matches_full_viterbi(labels, penalty):
    rng = np.random.default_rng(2)
    offsets = lengths_to_offsets(rng.integers(60, size=200))
    scores = rng.normal(size=(offsets[-1], labels))
    scores[:, 0] += 2 * np.sin(np.arange(len(scores)) / 7)
    expected = best_paths(scores, offsets, penalty * (np.eye(labels) - 1))
    assert np.array_equal(best_paths_with_penalty(scores, offsets, penalty), expected)
