"""Tests for token storage: lossless round trips, compression ratio and corruption detection."""

from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmtree.errors import InputError
from firmtree.llm import rans
from firmtree.llm.queries import storage_encoder
from firmtree.llm.token_store import read_tokens, write_tokens
from firmtree.llm.tokens import TOKEN_DTYPE, tokenizer_file
from tests.llm.corpus import documents, edge_case_rows, random_prose


def skewed_ids(size):
    return (np.random.default_rng(size).zipf(1.3, size) % 70_000).astype(TOKEN_DTYPE)


def encode_with_table(ids):
    table = rans.FrequencyTable.fit([ids])
    return rans.encode(ids, table), rans.FrequencyTable.from_bytes(table.to_bytes())


@pytest.mark.parametrize(
    "ids",
    [
        *map(skewed_ids, (1, 511, 513, 70_001)),
        np.full(5000, 9, TOKEN_DTYPE),
        np.arange(99_999, dtype=TOKEN_DTYPE),
    ],
)
def test_block_round_trip(ids):
    assert np.array_equal(rans.decode(*encode_with_table(ids)), ids)


def test_large_block_compresses_near_entropy_and_sections_decode_independently():
    ids = skewed_ids(1_200_000)
    block, table = encode_with_table(ids)
    counts = np.unique_counts(ids).counts
    assert 8 * len(block.words) < 1.02 * -(counts * np.log2(counts / len(ids))).sum()
    assert len(block.checkpoints) == 3

    # Simulate corruption by zeroing the first section's words.
    zeroed_bytes = 4 * block.checkpoints[1].word_no
    corrupt = block._replace(words=bytes(zeroed_bytes) + block.words[zeroed_bytes:])
    assert np.array_equal(
        rans.decode(corrupt, table, 600_000, 1_100_001), ids[600_000:1_100_001]
    )
    with pytest.raises(rans.CorruptBlockError):
        rans.decode(corrupt, table, 0, 1)


def test_detects_bit_flip_and_truncation():
    block, table = encode_with_table(skewed_ids(5000))
    # Deliberately corrupt the encoded words and the frequency table.
    for words in (bytes([block.words[0] ^ 1]) + block.words[1:], block.words[:-41]):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(block._replace(words=words), table)
    with pytest.raises(rans.CorruptBlockError):
        rans.FrequencyTable.from_bytes(table.to_bytes()[:-1])


@pytest.mark.usefixtures("as_if_large")
def test_documents_round_trip_in_id_order_across_blocks_segments_and_files(
    spark, tmp_path
):
    rows = edge_case_rows() + [
        (n * 37 % 211 + 10, random_prose(n, n)) for n in range(211)
    ]
    docs_df = documents(spark, rows)
    write_tokens(docs_df, str(tmp_path), storage_encoder(), block_tokens=2000)

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    hashes = dict(docs_df.select("text", F.xxhash64("text")).collect())
    rows.sort(key=lambda row: (row[0] is not None, row[0], hashes[row[1]]))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    expected = [
        (doc_id, start, len(tokens), np.array(tokens, TOKEN_DTYPE).tobytes())
        for (doc_id, _), tokens, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert read_tokens(spark, str(tmp_path)).orderBy("start").collect() == expected
    rows_in_range = (
        read_tokens(spark, str(tmp_path), between=(4, 50)).orderBy("start").collect()
    )
    assert rows_in_range == [
        row for row in expected if row[0] is not None and 4 <= row[0] <= 50
    ]

    files = sorted((tmp_path / "segments").glob("*.parquet"))
    last_ids = [
        last
        for file in files
        for last in pq.read_table(file)["last_doc_id"].to_pylist()
    ]
    assert len(last_ids) > len(files) > 1 and last_ids == sorted(last_ids)


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    duplicates_df = spark.range(900, numPartitions=9).selectExpr(
        "7 AS doc_id", "'same' AS text"
    )
    write_tokens(duplicates_df, str(tmp_path), storage_encoder())
    assert len(list((tmp_path / "segments").glob("*.parquet"))) == 3
    starts = [row.start for row in read_tokens(spark, str(tmp_path)).collect()]
    assert sorted(starts) == list(range(0, 1800, 2))


def test_rejects_incomplete_store_but_accepts_empty_store(spark, tmp_path):
    with pytest.raises(InputError, match="no complete token store"):
        read_tokens(spark, str(tmp_path))
    write_tokens(documents(spark, []), str(tmp_path), storage_encoder())
    assert read_tokens(spark, str(tmp_path)).collect() == []
