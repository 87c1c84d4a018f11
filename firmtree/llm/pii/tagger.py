"""A character-level bidirectional LSTM with CRF transitions, in NumPy.

The model processes text in overlapping windows, hundreds per batch. Each character takes its scores
from the one window in which it has context on both sides. One Viterbi pass over those scores then
decodes the whole text, so a span that crosses a window boundary is not split.

Arrays are laid out as (position, direction, feature, window), which keeps every operation of a
timestep on long contiguous rows. Tag 0 is non-PII text, and its score is fixed at 0.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from firmtree.llm import batches
from firmtree.llm.pii.patterns import KINDS, Span
from firmtree.llm.viterbi import best_paths

NUM_TAGS = 1 + len(KINDS)

# Normalise the input: map digits to 0, lowercase letters, and map all non-ASCII to one symbol.
_SYMBOL_LOOKUP = np.array(
    [ord("0" if c.isdigit() else c.lower()) for c in map(chr, range(129))], "u1"
)
NUM_SYMBOLS = len(_SYMBOL_LOOKUP)
BLANK = ord(" ")

_WINDOWS_AT_ONCE = 480


def to_symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's input symbols, one per code point, and the offsets of the texts."""
    code_points, offsets = batches.code_points(texts)
    return _SYMBOL_LOOKUP.take(code_points, mode="clip"), offsets


class ForwardTrace(NamedTuple):
    """Activations from a forward pass.

    ``inputs[t]`` holds the timestep's embedding, the previous hidden state, and a 1 for the bias.
    """

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """Model weights. ``lstm`` and ``output`` hold a matrix per direction, with a bias column."""

    embedding: np.ndarray
    lstm: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def forward(self, symbols: np.ndarray, keep_steps: bool = False) -> ForwardTrace:
        """Score each PII kind at each position of ``symbols``, shaped (positions, windows).

        The gates are input, forget, output and candidate. One tanh call computes all four, since
        the sigmoid is a scaled and shifted tanh. ``keep_steps`` retains the activations of every
        timestep, which only training needs.
        """
        (seq_len, n_windows), embedding_dim = symbols.shape, self.embedding.shape[1]
        hidden_dim = self.lstm.shape[1] // 4
        inputs = np.empty(
            (seq_len + 1, 2, embedding_dim + hidden_dim + 1, n_windows), self.lstm.dtype
        )
        embedded = self.embedding.T.take(symbols, axis=1).swapaxes(0, 1)
        inputs[:-1, 0, :embedding_dim], inputs[:-1, 1, :embedding_dim] = (
            embedded,
            embedded[::-1],
        )
        inputs[0, :, embedding_dim:], inputs[:, :, -1] = 0, 1
        stored_steps = seq_len if keep_steps else 1
        gates = np.empty((stored_steps, 2, 4, hidden_dim, n_windows), inputs.dtype)
        cells = np.zeros((stored_steps + 1, 2, hidden_dim, n_windows), inputs.dtype)
        for step in range(seq_len):
            gate = gates[step % stored_steps]
            cell = cells[(step + 1) % len(cells)]
            np.matmul(self.lstm, inputs[step], out=gate.reshape(2, -1, n_windows))
            np.tanh(gate, out=gate)
            sigmoid_gates = gate[:, :3]
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            np.multiply(gate[:, 1], cells[step % len(cells)], out=cell)
            cell += gate[:, 0] * gate[:, 3]
            np.multiply(
                gate[:, 2], np.tanh(cell), out=inputs[step + 1, :, embedding_dim:-1]
            )
        direction_scores = self.output @ inputs[1:, :, embedding_dim:]
        return ForwardTrace(
            inputs, gates, cells, direction_scores[:, 0] + direction_scores[::-1, 1]
        )

    def spans(
        self, texts: list[str], window: int = 384, margin: int = 32
    ) -> list[list[Span]]:
        """Return the PII spans on each text's Viterbi path. Windows overlap by ``2 * margin``."""
        symbols, offsets = to_symbols(texts)
        positions, scores = self._doubtful_scores(symbols, offsets, window, margin)
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        is_segment_start = batches.run_start_mask(
            positions - np.arange(len(positions)) + text_idx
        )
        segment_offsets = np.append(np.flatnonzero(is_segment_start), len(positions))
        scores[segment_offsets[:-1]] += self.transitions[0]
        scores[segment_offsets[1:] - 1] += self.transitions[:, 0]
        tags = best_paths(scores, segment_offsets, self.transitions)

        run_offsets = np.append(
            np.flatnonzero(is_segment_start | batches.run_start_mask(tags)), len(tags)
        )
        spans_by_text = [[] for _ in texts]
        for run in np.flatnonzero(tags[run_offsets[:-1]]):
            run_start = run_offsets[run]
            length = int(run_offsets[run + 1] - run_offsets[run])
            start = int(positions[run_start] - offsets[text_idx[run_start]])
            spans_by_text[text_idx[run_start]].append(
                Span(KINDS[tags[run_start] - 1], start, start + length)
            )
        return spans_by_text

    def _doubtful_scores(
        self, symbols: np.ndarray, offsets: np.ndarray, window: int, margin: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate PII positions in ascending order, with their scores for all tags.

        The best path has tag 0 everywhere else, so decoding only these segments is equivalent to
        decoding the whole text.
        """
        stride = window - 2 * margin
        inner = slice(margin, window - margin)
        window_offsets = batches.lengths_to_offsets(-(-np.diff(offsets) // stride))
        text_idx = batches.sequence_indices(window_offsets)
        starts = offsets[text_idx] + stride * (
            np.arange(len(text_idx)) - window_offsets[text_idx]
        )
        all_positions = [np.empty(0, np.int64)]
        all_scores = [np.empty((0, NUM_TAGS - 1), np.float32)]
        for batch_start in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            positions = starts[batch] + np.arange(-margin, stride + margin)[:, None]
            is_text = (positions >= offsets[text_idx[batch]]) & (
                positions < offsets[text_idx[batch] + 1]
            )
            windows = np.where(is_text, symbols.take(positions, mode="clip"), BLANK)
            scores = self.forward(windows).scores[inner]
            column, row = np.divmod(self._may_be_tagged(scores, is_text[inner]), stride)
            all_positions.append(positions[row + margin, column])
            all_scores.append(scores[row, :, column])
        return np.concatenate(all_positions), np.pad(
            np.concatenate(all_scores), ((0, 0), (1, 0))
        )

    def _may_be_tagged(self, scores: np.ndarray, is_text: np.ndarray) -> np.ndarray:
        """Return the window-major flat indices of positions in a run that could outscore tag 0.

        Each position's score is bounded above by its best kind plus the best transition into that
        kind. A run at either end may continue in other windows, so its bound also includes the cost
        of terminating it.
        """
        relative_transitions = self.transitions - self.transitions[0, 0]
        positions = np.flatnonzero(is_text.T)
        gains = (
            (scores + relative_transitions[:, 1:].max(axis=0)[:, None])
            .max(axis=1)
            .T.ravel()[positions]
        )
        gains[[0, -1]] += 3 * np.ptp(relative_transitions)
        prefix_sums = np.append(0, np.cumsum(gains, dtype=np.float64))
        max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return positions[max_run_gain + relative_transitions[1:, 0].max() >= 0]
