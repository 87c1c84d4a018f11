"""Tests for the corpus pipeline, where each stage runs on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from firmtree.scratch import materialize
from tests.llm.corpus import (
    make_benchmark_df,
    documents,
    replace_random_words,
    edge_case_rows,
    random_prose,
)

FOOTER = random_prose(90, 60)
ITEM = random_prose(91, 20)


def make_pipeline_rows():
    rows = [
        (100 + n, f"{random_prose(100 + n, 60)}\n{FOOTER}", "en", f"site {n}")
        for n in range(8)
    ]
    rows += [
        (200, "spam and eggs " * 40),
        (201, FOOTER),
        (202, replace_random_words(random_prose(100, 60), 1, 1)),
        (203, f"{random_prose(92, 60)} {ITEM.upper()}"),
    ]
    return rows + edge_case_rows()


@pytest.fixture
def data_dir(spark, tmp_path):
    make_benchmark_df(spark, [(1, ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, data_dir):
    docs, removed_by_stage = documents(spark, make_pipeline_rows()), {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        input_ids, output_ids = (
            Counter(row.doc_id for row in df.collect()) for df in (docs, filtered_df)
        )
        removed_by_stage[name], docs = input_ids - output_ids, filtered_df
    assert removed_by_stage == {
        "quality_rules": Counter([200, 1, 2, 3, 4, 5, 6, 7, 9, None, -(2**63)]),
        "line_dedup": Counter([201]),
        "near_dedup": Counter([202, 8, None]),
        "decontamination": Counter([203]),
    }
    assert docs.filter("doc_id = 101").select("text", "n_chars").first() == (
        random_prose(101, 60),
        359,
    )
    pieces = packing_stage(spark, docs, data_dir).filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in pieces) == output_ids


def test_empty_corpus_returns_no_pieces(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
