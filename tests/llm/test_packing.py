"""Tests for sequence packing: token preservation, fill rate and the sum-of-squares heuristic."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from firmtree.errors import InputError
from firmtree.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    pad_sequences,
    unpack_pieces,
)
from firmtree.llm.queries import packing_encoder
from firmtree.llm.tokens import TOKEN_DTYPE, tokenizer_file
from tests.llm.corpus import documents, edge_case_rows, random_prose
from tests.support import final_plan


def make_pieces(sizes):
    return [
        Piece(n, size, 0, np.arange(size, dtype=TOKEN_DTYPE))
        for n, size in enumerate(sizes)
    ]


def test_each_placement_minimizes_sum_of_squares():
    capacity = 20
    sizes = Random(1).choices(range(1, 21), k=400)
    levels = []

    def placement_cost(level, size):
        counts = Counter(levels) - Counter([level]) + Counter([level + size])
        return (
            sum(
                count**2
                for fill_level, count in counts.items()
                if fill_level < capacity
            ),
            -level,
        )

    for size in sizes:
        candidate_levels = [level for level in {0, *levels} if level + size <= capacity]
        best_level = min(
            candidate_levels, key=lambda level: placement_cost(level, size)
        )
        if best_level:
            levels.remove(best_level)
        levels.append(best_level + size)
    packer = SumOfSquaresPacker(capacity, smallest_filled_gap=capacity, most_open=1000)
    windows = list(packer.pack(make_pieces(sizes)))
    assert sorted(window.level for window in windows) == sorted(levels)
    assert sum(len(window.pieces) for window in windows) == len(sizes)


def test_splits_pieces_that_cannot_pair_and_limits_open_windows():
    pending_pieces = iter(make_pieces([65] * 3000))
    windows = SumOfSquaresPacker(128, smallest_filled_gap=4, most_open=200).pack(
        pending_pieces
    )
    levels = [next(windows).level]
    assert pending_pieces.__length_hint__() == 3000 - 201
    levels += [window.level for window in windows]
    assert sum(levels) == 65 * 3000
    assert max(levels) == 128 and np.mean(levels) > 126


def test_packs_every_token_exactly_once_without_gaps(spark):
    rng = Random(2)
    rows = edge_case_rows() + [
        (n, random_prose(n, rng.randrange(120))) for n in range(100, 500)
    ]
    docs = documents(spark, rows)
    sequences_df = pack_documents(docs, packing_encoder(), 256, smallest_filled_gap=4)
    pieces = sorted(
        unpack_pieces(sequences_df).collect(), key=lambda piece: piece.offset
    )
    assert "Exchange" not in final_plan(sequences_df)

    sequence_lengths = defaultdict(int)
    actual = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
        ids = enumerate(np.frombuffer(piece.ids, TOKEN_DTYPE).tolist(), piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token) for indexed_token in ids
        )
    assert (
        max(sequence_lengths.values()) == 256
        and np.mean(list(sequence_lengths.values())) > 0.99 * 256
    )

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(size, np.full(size, 9, TOKEN_DTYPE).tobytes()) for size in (3, 4)]
    padded_df = pad_sequences(
        spark.createDataFrame(rows, "n_tokens BIGINT, ids BINARY"), 50_000, 6
    )
    ids = [np.frombuffer(row.ids, TOKEN_DTYPE).tolist() for row in padded_df.collect()]
    assert ids == [[9] * 3 + [50_000] * 3, [9] * 4]


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    docs = documents(spark, [])
    encoder = packing_encoder()
    assert pack_documents(docs, encoder).collect() == []
    with pytest.raises(InputError, match="positive"):
        pack_documents(docs, encoder, capacity=0)
