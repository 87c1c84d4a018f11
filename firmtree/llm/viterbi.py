"""Batched Viterbi decoding of variable-length sequences."""

from collections.abc import Callable
from functools import partial

import numpy as np

from firmtree.llm.batches import run_start_mask, lengths_to_offsets, sequence_indices


def best_paths(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path label for each row of ``scores`` (positions x labels).

    A transition from label a to label b adds ``transitions[a, b]``. Ties go to the lower label.
    """

    def apply_transitions(path_scores: np.ndarray) -> np.ndarray:
        return (path_scores[:, None] + transitions[:, :, None]).max(axis=0)

    return _decode(scores, offsets, transitions, apply_transitions)


def best_paths_with_penalty(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute ``best_paths`` with a fixed ``penalty`` per label change.

    Runs in time linear in the number of labels. If one label scores highest throughout a run of
    positions, with a total margin above twice the penalty, the best path must use it there. Only
    the segments between such runs need decoding, so even a sequence with millions of positions
    usually takes few steps.
    """
    transitions = penalty * (np.eye(scores.shape[1], dtype=scores.dtype) - 1)
    labels, margins = _leaders(scores)
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[offsets] = True
    run_ids = np.cumsum(run_start_mask(labels) | is_boundary[:-1]) - 1
    pending = np.flatnonzero((np.bincount(run_ids, margins) <= 2 * penalty)[run_ids])

    is_start = run_start_mask(pending - np.arange(len(pending))) | is_boundary[pending]
    seg_offsets = np.append(np.flatnonzero(is_start), len(pending))
    seg_scores = scores[pending]
    after_run = seg_offsets[:-1][~is_boundary[pending[seg_offsets[:-1]]]]
    before_run = seg_offsets[1:][~is_boundary[pending[seg_offsets[1:] - 1] + 1]] - 1
    seg_scores[after_run] += transitions[labels[pending[after_run] - 1]]
    seg_scores[before_run] += transitions[labels[pending[before_run] + 1]]
    labels[pending] = _decode(
        seg_scores, seg_offsets, transitions, partial(np.maximum, -penalty)
    )
    return labels


def _leaders(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's top-scoring label and its margin over the second best."""
    labels = np.zeros(len(scores), np.int64)
    best, second = np.full((2, len(scores)), -np.inf, scores.dtype)
    for label, column in enumerate(scores.T):
        labels[column > best] = label
        second = np.maximum(second, np.minimum(best, column))
        best = np.maximum(best, column)
    return labels, best - second


def _decode(
    scores: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    apply_transitions: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run the Viterbi forward pass, then backtrack to recover the labels.

    ``apply_transitions`` maps the previous step's path scores, normalized to a maximum of 0, to the
    best incoming score for each label. Positions are stored in time-major order with the longest
    sequence first, so the sequences that continue are always the first columns of a step.
    """
    lengths = np.diff(offsets)
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    step_indices = sequence_indices(step_offsets)
    sorted_starts = offsets[np.argsort(-lengths, kind="stable")]
    rows = (
        sorted_starts[np.arange(len(scores)) - step_offsets[step_indices]]
        + step_indices
    )
    trellis = np.ascontiguousarray(scores[rows].T)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        prev_start, start, stop = step_offsets[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + stop - start), slice(start, stop)

    steps = range(1, len(step_offsets) - 1)
    for prev, curr in map(get_step_slices, steps):
        prev_scores = trellis[:, prev]
        trellis[:, curr] += apply_transitions(
            prev_scores - np.maximum.reduce(prev_scores)
        )
    labels = trellis.argmax(axis=0)
    for prev, curr in map(get_step_slices, reversed(steps)):
        labels[prev] = (trellis[:, prev] + transitions.take(labels[curr], 1)).argmax(
            axis=0
        )
    ordered_labels = np.empty_like(labels)
    ordered_labels[rows] = labels
    return ordered_labels
