"""Tests that boilerplate detection agrees with exact site counts, even with low-precision sketches."""

from collections import Counter
from random import Random

import pytest

from firmtree.llm.boilerplate import (
    BoilerplateConfig,
    find_boilerplate,
    remove_boilerplate,
    strip_boilerplate,
)
from tests.llm.corpus import documents, edge_case_rows, expected_boilerplate_removal
from tests.support import collect_multiset


@pytest.mark.usefixtures("either_size")
def test_removes_only_lines_meeting_min_sites(spark):
    rows = [(doc_id, text, None, None) for doc_id, text in edge_case_rows()]
    for n, site in enumerate(["a", ""]):
        rows.append((10 + n, f"\n menu\r\nown {n}\n\t\nmenu\ntwo sites", "en", site))
    rows += [(20, "menu", "en", "c"), (21, "two sites\nMenu\n", "en", None)]
    rows += [(None, "menu\nkept", "en", "a"), (None, "other\nmenu", "en", "a")] * 2
    rows += [(100 + n, "one site only", "en", "a") for n in range(50)]
    rows += [(30, "menu\nkept\n" * 50_000, "en", "a")]
    docs = documents(spark, rows)
    config = BoilerplateConfig(min_sites=3)
    expected = expected_boilerplate_removal(rows, 3)
    assert (20, "", 1) in expected and (10, "\nown 0\n\t\ntwo sites", 2) in expected
    assert collect_multiset(strip_boilerplate(docs, config)) == Counter(expected)

    cleaned_df = remove_boilerplate(docs, config)
    assert cleaned_df.columns == docs.columns
    assert collect_multiset(cleaned_df.select("doc_id", "text")) == Counter(
        row[:2] for row in expected
    )
    assert collect_multiset(cleaned_df.drop("text")) == collect_multiset(
        docs.drop("text")
    )


def test_uses_exact_counts_near_threshold(spark):
    rng = Random(5)
    lines_by_site = [[] for _ in range(1500)]
    for line_no, n_sites in enumerate([10, 1400, *range(290, 311), *range(290, 311)]):
        for site in rng.sample(range(1500), n_sites):
            lines_by_site[site].append(f"line {line_no}")
    rows = [
        (n, "\n".join(lines), None, f"site {n}")
        for n, lines in enumerate(lines_by_site)
    ]
    results = find_boilerplate(
        documents(spark, rows), BoilerplateConfig(min_sites=300, precision=8)
    ).collect()
    assert sorted(row.n_sites for row in results if row.is_exact) == sorted(
        [*range(300, 311)] * 2
    )
    assert [row.n_sites for row in results if not row.is_exact] == [
        pytest.approx(1400, rel=0.2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(documents(spark, [])).collect() == []
