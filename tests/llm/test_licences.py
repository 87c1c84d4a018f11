"""Tests that licence matching ignores formatting but rejects changes to the wording."""

import textwrap
from collections import Counter
from importlib import resources

import pytest

from firmtree.llm.licence_catalog import (
    ALL_RIGHTS_RESERVED,
    built_in_licences,
    read_licences,
)
from firmtree.llm.licences import licence_digests, scan_licences
from tests.llm.corpus import documents, edge_case_rows

MIT, BSD, GPL_NOTICE = (
    resources.files("firmtree.llm")
    .joinpath("licence_texts", f"{name}.txt")
    .read_text("utf-8")
    for name in ("MIT", "BSD-3-Clause", "GPL-3.0_notice")
)

# The copyright holder is fictitious.
REFORMATTED_MIT = (
    f"The MIT Licence\r\n\r\n© 2031 Ada King\r\n{textwrap.fill(MIT.upper(), 31)}"
)
COMMENTED_BSD = textwrap.indent(
    f"Copyright (c) 1999 Ada King\nAll rights reserved.\n\n{BSD}", " * "
)
BSD_VARIANT = BSD.replace("1.", "(a)").replace("2.", "-").replace("holder", "owner")

CASES = {
    MIT: (["MIT"], "text"),
    REFORMATTED_MIT: (["MIT"], "text"),
    COMMENTED_BSD: (["BSD-3-Clause"], "text"),
    BSD_VARIANT.replace(" and ", " & "): (["BSD-3-Clause"], "text"),
    f"/*\n{COMMENTED_BSD} */\nint main();": (["BSD-3-Clause"], "passage"),
    f"Bundled:\n\n\n{REFORMATTED_MIT}\n\nand\n\n{BSD}\n{BSD}": (
        ["BSD-3-Clause", "MIT"],
        "passage",
    ),
    "Read me\n\n" + MIT.replace("\n\n", "\r\n" * 4) + "\nThe end": (["MIT"], "passage"),
    "Read me\n\n" + MIT.replace("shall be included", "may be left out"): ([], None),
    "Read me\n\n" + MIT.rpartition("\n\n")[0]: ([], None),
    f"import os\n#\n{textwrap.indent(GPL_NOTICE, '# ')}#\nprint()": (
        ["GPL-3.0"],
        "paragraph",
    ),
    "a\nLicensed under CC BY-NC 4.0.\nb\nreleased under the MIT licence\n"
    * 2: (
        ["CC-BY-NC-4.0", "MIT"],
        "line",
    ),
    "Some words.\nAll rights reserved.": ([ALL_RIGHTS_RESERVED], "line"),
    MIT.replace("free of charge", "for a fee"): ([], None),
    MIT + "But not for evil.": ([], None),
    "This is not released under the MIT License.": ([], None),
    "Licensed under the Apache License, Version 1.0.": ([], None),
    "Copyright 2031 Ada King": ([], None),
}


@pytest.mark.usefixtures("either_size")
def test_matches_full_texts_passages_paragraphs_and_lines(spark):
    result_df = scan_licences(
        documents(spark, list(enumerate(CASES))), built_in_licences(spark)
    )
    assert [row[1:] for row in result_df.orderBy("doc_id").collect()] == list(
        CASES.values()
    )


def test_built_in_licence_digests_are_unique(spark):
    digests = [
        row.digest for row in licence_digests(built_in_licences(spark)).collect()
    ]
    assert len(set(digests)) == len(digests)


def test_custom_catalog_matches_edge_case_rows_independently(spark, tmp_path):
    for name, text in {"One-1.0": "one", "Same": "O-N-E", "Blank": "...\n"}.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalog = read_licences(spark, str(tmp_path))
    rows = [*edge_case_rows(), (None, "one"), (8, "one")]
    results = scan_licences(documents(spark, rows), catalog).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    matches = Counter((row.doc_id, *row.licences) for row in results if row.licences)
    assert matches == Counter((doc_id, "One-1.0", "Same") for doc_id in (4, 5, 8, None))
    assert scan_licences(documents(spark, []), catalog).collect() == []
