"""Suffix arrays and repeat detection for integer sequences that end with a unique sentinel."""

import numpy as np

from firmtree.llm.batches import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling and re-sorts only the suffixes that are still tied (Larsson and Sadakane,
    "Faster suffix sorting", 2007), so text with few repeats needs few full passes.
    """
    size = len(symbols)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(slots):
        sort_indices = np.argsort(keys)
        order[slots] = suffixes = suffixes[sort_indices]
        is_group_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    The first entry is 0. If the same symbol precedes both suffixes, the LCP is the previous text
    position's minus one. Only the remaining (irreducible) pairs are compared, and their LCPs sum to
    at most 2 n log n (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array",
    2009).
    """
    suffixes, predecessors = order[1:], order[:-1]
    # Position 0 wraps around, so its preceding symbol is the unique sentinel.
    needs_comparison = (
        ~run_start_mask(symbols[order])[1:] & run_start_mask(symbols[order - 1])[1:]
    )
    suffixes = suffixes[needs_comparison]
    predecessors = predecessors[needs_comparison]
    match_ends = np.arange(len(symbols))
    match_ends[suffixes] += _match_lengths(symbols, suffixes, predecessors)
    return np.maximum.accumulate(match_ends)[order] - order


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the depth of the innermost LCP interval containing the position's suffix, which is the
    larger of its LCPs with its two neighbours in the suffix array.
    """
    order = suffix_array(symbols)
    lcp = np.append(lcp_array(symbols, order), 0)
    lengths = np.empty(len(symbols), np.int64)
    lengths[order] = np.maximum(lcp[:-1], lcp[1:])
    return lengths


def maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and ends of repeats with at least ``min_length`` symbols.

    Repeats contained in another repeat are excluded.
    """
    lengths = longest_repeats(symbols)
    starts = np.flatnonzero(lengths >= min_length)
    ends = starts + lengths[starts]
    is_maximal = run_start_mask(ends)
    return starts[is_maximal], ends[is_maximal]


def _match_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of suffix pairs with the same first symbol, using doubling strides."""
    lengths = np.ones(len(left_starts), np.int64)
    active, stride = np.arange(len(left_starts)), 1
    while len(active):
        offsets = lengths[active] + np.arange(stride)[:, None]
        left, right = (
            symbols.take(starts[active] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        is_prefix_match = np.logical_and.accumulate(left == right)
        lengths[active] += is_prefix_match.sum(axis=0)
        active = active[is_prefix_match[-1]]
        stride = min(2 * stride, len(symbols) // max(len(active), 1))
    return lengths
