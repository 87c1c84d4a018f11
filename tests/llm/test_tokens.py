"""Tests that encoding with the word cache matches tokenizing the full text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, pre_tokenizers

from firmtree.errors import ConfigurationError
from firmtree.llm.tokens import TextEncoder, tokenizer_file
from tests.llm.corpus import edge_case_rows

TEXT_FRAGMENTS = [
    *"  \n\t\xa0\x85 　.,!?'|aSé1́台𠀋\x00\x1c",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def reference_token_ids(tokenizer, texts, end_id):
    return [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_match_reference_tokenizer_when_cache_overflows(name):
    encoder = TextEncoder(tokenizer_file(name), end_id=7, cache_bytes=20_000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    text_strategy = strategies.lists(
        strategies.sampled_from(TEXT_FRAGMENTS), max_size=25
    ).map("".join)

    @settings(max_examples=300, deadline=None)
    @given(strategies.lists(text_strategy, min_size=1, max_size=6))
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == reference_token_ids(
            tokenizer, texts, 7
        )

    assert_matches_reference()
    edge_cases = [text or "" for _, text in edge_case_rows()]
    assert encode_to_lists(encoder, edge_cases) == reference_token_ids(
        tokenizer, edge_cases, 7
    )


def test_split_sensitive_tokenizer_falls_back_to_full_texts(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    encoder = TextEncoder(str(tmp_path / "spaced.json"), 0)
    texts = ["One, two. Three", ""]
    assert encode_to_lists(encoder, texts) == reference_token_ids(tokenizer, texts, 0)


def test_unset_tokenizer_dir_raises_configuration_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        tokenizer_file("any.json")
