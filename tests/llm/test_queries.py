"""Tests for the built-in corpus queries on generated tables, against SQL or Python references."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from firmtree.llm import queries
from firmtree.llm.corpus import SCHEMAS
from firmtree.llm.pii.patterns import KINDS
from firmtree.llm.tokens import TOKEN_DTYPE, tokenizer_file
from tests.llm.corpus import near_duplicate_groups
from tests.llm.test_pii import reference_spans
from tests.llm.test_repetition import expected_repetition_metrics
from tests.llm.test_warc import digest

QUERY_NAMES = (
    "near_duplicate_groups personal_data contaminated_documents stripped_documents packed_pieces "
    "stored_tokens document_languages archived_pages document_licences repetition_quality"
).split()


@pytest.fixture(scope="module")
def answer(spark, sample):
    def run_query(name):
        return getattr(queries, name)(spark, sample.folder).collect()

    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in QUERY_NAMES}
    return lambda name: sorted(futures[name].result(), key=lambda row: row[0])


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] or "" for row in sample["documents"]}


def token_ids(tokenizer_name, texts, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        doc_id: np.array([*encoding.ids, eos_id], TOKEN_DTYPE)
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize("name", ["contaminated_documents", "stripped_documents"])
def test_queries_match_equivalent_sql(answer, sample, name):
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.execute(f"CREATE VIEW {table} AS FROM '{sample.folder}/{table}.parquet'")
    expected = conn.sql(queries.equivalent_sql(name)).fetchall()
    assert expected and Counter(map(tuple, answer(name))) == Counter(expected)


def test_packed_pieces_cover_all_tokens_with_little_padding(answer, texts):
    tokens_by_doc = token_ids("word_bpe_49k.json", texts, 1)
    pieces = answer("packed_pieces")
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(pieces):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert sum(packed_counts.values()) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_stored_tokens_match_tokenizer_output(answer, texts):
    tokens_by_doc = token_ids("byte_bpe_50k.json", texts, 0)
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert answer("stored_tokens") == [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]


def test_personal_data_includes_all_pattern_matches_and_few_tagger_additions(
    answer, texts
):
    rows = answer("personal_data")
    for row, text in zip(rows, texts.values(), strict=True):
        spans = reference_spans(text)
        span_strings = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in span_strings
        ] == span_strings
    assert sum(row.n_added > 0 for row in rows) <= 0.005 * len(rows)


def test_repetition_quality_matches_reference_and_keeps_normal_documents(answer, texts):
    rows = answer("repetition_quality")
    assert [row[:7] for row in rows] == [
        expected_repetition_metrics(*doc)[:7] for doc in texts.items()
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    assert np.mean([row.kept for row in rows if not row.base_failed]) > 0.99


def test_language_accuracy_on_held_out_documents(answer, sample):
    pairs = list(zip(answer("document_languages"), sample["documents"], strict=True))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.97
    )


def test_archived_pages_match_source_table(answer, sample):
    payloads = {
        page["page_id"]: (page["html"] or "").encode() for page in sample["pages"]
    }
    latest_ids = {payload: page_id for page_id, payload in payloads.items()}
    assert [row[:5] for row in answer("archived_pages")] == [
        (page_id, len(payload), digest(payload))
        + (
            ("response", None)
            if latest_ids[payload] == page_id
            else ("revisit", latest_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


def test_detects_all_licence_statements(answer, texts):
    statements = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    licensed_rows = [row for row in answer("document_licences") if row.licences]
    for statement, licence in statements.items():
        matched_ids = {
            row.doc_id for row in licensed_rows if licence in row.licences.split(",")
        }
        assert matched_ids == {
            doc_id for doc_id, text in texts.items() if statement in text.split("\n")
        }


def test_near_duplicate_groups_match_brute_force(answer, texts):
    assert answer("near_duplicate_groups") == near_duplicate_groups(texts.items())
