"""Train the tagger on labelled spans with backpropagation through time and Adam.

The loss is the CRF negative log-likelihood plus a per-character cross-entropy on the emission
scores. The second term gives the non-PII tag a large margin on plain text without relying on the
transition scores, which keeps decoding cheap.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from firmtree.errors import InputError
from firmtree.llm.pii.patterns import KINDS, Span
from firmtree.llm.pii.tagger import (
    BLANK,
    NUM_SYMBOLS,
    NUM_TAGS,
    Tagger,
    ForwardTrace,
    to_symbols,
)

EXAMPLE_CHARS = 80

_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99
_GRADIENT_CLIP = 0.5


class LabelledText(NamedTuple):
    """A training text and all of its PII spans."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. Inference cost is roughly proportional to ``hidden``."""

    embedding: int = 8
    hidden: int = 12
    steps: int = 500
    batch: int = 32
    learning_rate: float = 0.04
    seed: int = 0


def train_tagger(
    examples: Iterable[LabelledText], config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger from scratch. The result is deterministic for given examples and config."""
    windows = np.array(
        [window for example in examples for window in _iter_windows(example)]
    )
    if not len(windows):
        raise InputError("A tagger needs at least one labelled text that is not empty.")
    rng = np.random.default_rng(config.seed)
    tagger = init_tagger(config, rng)
    weights = vars(tagger)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        symbols, tags = rng.choice(windows, config.batch).transpose(1, 2, 0)
        grads = vars(loss_and_gradient(tagger, symbols, tags)[1])
        grad_norm = float(
            np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        )
        lr = config.learning_rate * min(1, 3 * (1 - (step - 1) / config.steps))
        lr *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        for name, grad in grads.items():
            grad /= max(1, grad_norm / _GRADIENT_CLIP)
            exp_avg[name] += (1 - _MOMENTUM) * (grad - exp_avg[name])
            exp_avg_sq[name] += (1 - _SQUARE_MOMENTUM) * (grad**2 - exp_avg_sq[name])
            weights[name] -= lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
    return tagger


def init_tagger(
    config: TrainingConfig, rng: np.random.Generator, dtype=np.float32
) -> Tagger:
    """Initialise random weights, biased towards open forget gates and against every PII tag."""
    embed_dim = config.embedding
    hidden = config.hidden
    lstm = rng.normal(
        0, 0.5 / np.sqrt(embed_dim + hidden), (2, 4 * hidden, embed_dim + hidden + 1)
    )
    lstm[:, hidden : 2 * hidden, -1] = np.linspace(0, 1.5, hidden)
    output = rng.normal(0, 1 / np.sqrt(hidden), (2, NUM_TAGS - 1, hidden + 1))
    output[:, :, -1] = -1
    weights = (
        rng.normal(0, 0.5, (NUM_SYMBOLS, embed_dim)),
        lstm,
        output,
        np.zeros((NUM_TAGS, NUM_TAGS)),
    )
    return Tagger(*(w.astype(dtype) for w in weights))


def loss_and_gradient(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the mean per-character loss and its gradients for a (positions, windows) batch."""
    trace = tagger.forward(symbols, keep_steps=True)
    scores = np.pad(trace.scores, ((0, 0), (1, 0), (0, 0))).astype(np.float64)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    probs = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    log_partition, marginals, expected_counts = _forward_backward(
        probs, np.exp(tagger.transitions)
    )

    one_hot = tags[:, None] == np.arange(NUM_TAGS)[:, None]
    path = np.pad(tags, ((1, 1), (0, 0)))
    true_counts = np.bincount(
        (path[:-1] * NUM_TAGS + path[1:]).ravel(), minlength=NUM_TAGS**2
    )
    true_counts = true_counts.reshape(NUM_TAGS, NUM_TAGS)
    loss = (
        log_partition
        - (true_counts * tagger.transitions).sum()
        - 2 * np.log(probs[one_hot]).sum()
    )

    score_grads = ((marginals + probs - 2 * one_hot)[:, 1:] / tags.size).astype(
        tagger.lstm.dtype
    )
    transition_grads = ((expected_counts - true_counts) / tags.size).astype(
        tagger.lstm.dtype
    )
    grads = Tagger(*_backward(tagger, symbols, trace, score_grads), transition_grads)
    return loss / tags.size, grads


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, tag marginals and expected transition counts.

    Every path is bounded by an implicit non-PII tag at each end.
    """
    alpha = np.zeros((len(emissions) + 1, *emissions.shape[1:]))
    alpha[0, 0] = 1
    scales = np.empty((len(emissions), emissions.shape[2]))
    for t, emission in enumerate(emissions):
        unscaled = transitions.T @ alpha[t] * emission
        scales[t] = unscaled.sum(axis=0)
        alpha[t + 1] = unscaled / scales[t]
    final_scale = transitions[:, 0] @ alpha[-1]
    beta = np.empty_like(alpha)
    beta[-1] = transitions[:, :1] / final_scale
    scaled_emissions = emissions / scales[:, None]
    for t in reversed(range(len(emissions))):
        beta[t] = transitions @ (scaled_emissions[t] * beta[t + 1])
    marginals = alpha[1:] * beta[1:]
    expected_counts = transitions * np.einsum(
        "tiw,tjw->ij", alpha[:-1], scaled_emissions * beta[1:]
    )
    expected_counts[:, 0] += marginals[-1].sum(axis=1)
    return np.log(scales).sum() + np.log(final_scale).sum(), marginals, expected_counts


def _backward(
    tagger: Tagger, symbols: np.ndarray, trace: ForwardTrace, score_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Backpropagate the score gradients to the embedding, LSTM and output weights."""
    embed_dim = tagger.embedding.shape[1]
    direction_grads = np.stack([score_grads, score_grads[::-1]], axis=1)
    upstream_grads = tagger.output[:, :, :-1].swapaxes(1, 2) @ direction_grads
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(trace.gates, 2, 0)
    tanh_cells = np.tanh(trace.cells[1:])
    dh_dc = output_gate * (1 - tanh_cells**2)
    gate_grads = np.stack(
        [candidate, trace.cells[:-1], tanh_cells, input_gate * (1 - candidate**2)], 2
    )
    gate_grads[:, :, :3] *= 2 * trace.gates[:, :, :3] * (1 - trace.gates[:, :, :3])
    stacked_grads = gate_grads.reshape(len(symbols), 2, -1, symbols.shape[1])

    recurrent_weights = np.ascontiguousarray(
        tagger.lstm[:, :, embed_dim:-1].swapaxes(1, 2)
    )
    hidden_grad = cell_grad = 0
    for t in reversed(range(len(symbols))):
        hidden_grad = hidden_grad + upstream_grads[t]
        cell_grad = cell_grad + hidden_grad * dh_dc[t]
        gate_grads[t, :, :2] *= cell_grad[:, None]
        gate_grads[t, :, 2] *= hidden_grad
        gate_grads[t, :, 3] *= cell_grad
        hidden_grad = recurrent_weights @ stacked_grads[t]
        cell_grad = cell_grad * forget_gate[t]

    input_grads = tagger.lstm[:, :, :embed_dim].swapaxes(1, 2) @ stacked_grads
    feature_grads = (input_grads[:, 0] + input_grads[::-1, 1]).swapaxes(0, 1)
    embedding_grads = [
        np.bincount(symbols.ravel(), grad.ravel(), NUM_SYMBOLS)
        for grad in feature_grads
    ]
    return (
        np.stack(embedding_grads, axis=1).astype(tagger.embedding.dtype),
        (stacked_grads @ trace.inputs[:-1].swapaxes(2, 3)).sum(axis=0),
        (direction_grads @ trace.inputs[1:, :, embed_dim:].swapaxes(2, 3)).sum(axis=0),
    )


def _iter_windows(example: LabelledText) -> Iterator[np.ndarray]:
    """Yield padded windows of symbols and tags, without splitting spans that fit in a window."""
    symbols, _ = to_symbols([example.text])
    tags = np.zeros(len(symbols), np.uint8)
    for kind, start, end in example.spans:
        tags[start:end] = 1 + KINDS.index(kind)
    start = 0
    while start < len(symbols):
        stop = min(start + EXAMPLE_CHARS, len(symbols))
        if stop < len(symbols) and tags[stop] and not tags[start:stop].all():
            stop = start + np.flatnonzero(tags[start:stop] == 0)[-1] + 1
        window = np.repeat(np.array([[BLANK], [0]], np.uint8), EXAMPLE_CHARS, axis=1)
        window[:, : stop - start] = symbols[start:stop], tags[start:stop]
        yield window
        start = stop
