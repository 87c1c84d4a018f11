"""Tests that per-text results do not depend on how a batch is sliced."""

import pyarrow as pa
import pytest

from firmtree.llm.batches import SLICE_BYTES, iter_text_slices
from firmtree.llm.repetition import repetition_report
from firmtree.llm.shingles import shingle_signature
from tests.llm.corpus import documents, random_prose


def test_slicing_preserves_texts_and_order():
    texts = ["", None, "abc", "é" * 9, "d", None, "efg"]
    slices = list(iter_text_slices(pa.array(texts), slice_bytes=4))
    assert len(slices) > 1
    assert [text for rows, _ in slices for text in texts[rows]] == texts
    assert all(
        chunk.to_pylist() == [text or "" for text in texts[rows]]
        for rows, chunk in slices
    )


@pytest.mark.parametrize(
    "measure", [repetition_report, lambda text: shingle_signature(text, 5, 8)]
)
def test_identical_texts_get_same_result_across_slices(spark, measure):
    texts = [random_prose(seed, 1000 + seed).upper() * 2 for seed in range(7)]
    rows = list(enumerate(texts)) * (3 * SLICE_BYTES // sum(map(len, texts)))
    result_df = (
        documents(spark, rows, partitions=1)
        .select("doc_id", measure("text"))
        .distinct()
    )
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(7))
