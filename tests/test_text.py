"""Known-answer tests for the text functions. The edge-case inputs are synthetic."""

from html.entities import html5

from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from firmtree.functions import text
from firmtree.functions.bigrams import bigrams, jaccard
from firmtree.functions.patterns import (
    keyword_pattern,
    matches_any_column,
    pattern_regex,
)
from tests.brute_force.basics import key


def assert_maps(spark, column_func, cases: dict):
    df = spark.createDataFrame([(value,) for value in cases], "value STRING")
    assert dict(df.select("value", column_func("value")).collect()) == cases


def test_entities_are_decoded_once_by_the_html5_rules(spark):
    cases = {
        "&#33274;&#x81FA;&#X81fa": "臺臺臺",
        "&amp;lt;": "&lt;",
        "&copy2025 &COPY; &Copy;": "©2025 © &Copy;",
        "&nbsp;": "\xa0",
        "&#x2000B;": "𠀋",
        "&#0;&#xD800;&#x110000;": "�" * 3,
        "&#128;&#129;": "€\x81",
        "a&#1;&#xFFFE;b&#9;": "ab\t",
        "R&D & &#; &unknown;": "R&D & &#; &unknown;",
        f"&#{'9' * 5000};": "�",
        f"&#{'0' * 5000}65;": "A",
        "": "",
        None: None,
    }
    assert_maps(spark, text.decode_entities, cases)


def test_all_named_entities_are_decoded(spark):
    assert_maps(
        spark,
        text.decode_entities,
        {f"&{name}": value for name, value in html5.items()},
    )


def test_text_key_removes_only_ascii_spaces_and_normalizes_variants(spark):
    cases = {" 臺 A&#32;ａ": "台Aａ", "a\t　&nbsp;": "a\t　\xa0", "  ": "", None: None}
    assert_maps(spark, text.text_key, cases)


def test_branch_key_decodes_entities_twice(spark):
    assert_maps(spark, text.branch_key, {"&amp;#65;": "A", "&amp;amp;#65;": "&#65;"})


@settings(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(strategies.text(f"&#x;3amplt臺𠀋{text.WHITE_SPACE}"), min_size=50)
)
def test_text_key_and_strip_match_python_reference(spark, values):
    assert_maps(spark, text.text_key, {value: key(value) for value in values})
    assert_maps(spark, text.strip, {value: value.strip() for value in values})


def test_only_string_columns_are_stripped(spark):
    padded = f"{text.WHITE_SPACE}a b​{text.WHITE_SPACE}"
    df = spark.createDataFrame(
        [(1, padded, " ", [" x "])], ["n", "with.dot", "blank", "list"]
    )
    assert len(text.WHITE_SPACE) == 29
    assert text.strip_text_columns(df).first() == (1, "a b​", "", [" x "])


def test_city_extracts_names_of_two_to_four_characters(spark):
    cases = {
        "臺 霄市一路": "台霄市",
        "甲縣乙市": "甲縣",
        "市場縣": "",
        "一二三四市": "",
        None: None,
    }
    assert_maps(spark, text.city, cases)


def test_phone_key_requires_at_least_six_ascii_digits(spark):
    assert_maps(
        spark,
        text.phone_key,
        {"(000) 1-23": "000123", "12345": None, "１２３４５６": None},
    )


def test_keywords_use_sql_like_semantics_without_escapes(spark):
    cases = {
        ("a_c", "a\nc"): True,
        ("a_c", "a𠀋c"): True,
        ("a_c", "ac"): False,
        ("a%c", "ac"): True,
        ("c%a", "ac"): False,
        ("a%b_d", "abxbcd"): True,
        ("\\_", "\\x"): True,
        ("a.c%d", "abcd"): False,
        ("A", "a"): False,
        (" a　", "a"): True,
        (" ", ""): True,
        (" ", None): False,
        ("", "a"): False,
        (None, "a"): False,
        ("a%" * 200 + "b", "a" * 5000): False,
    }
    pattern = keyword_pattern("keyword")
    df = spark.createDataFrame(list(cases), "keyword STRING, name STRING")
    result_df = df.select(
        "*", matches_any_column(["name"], pattern, pattern_regex(pattern))
    )
    assert {
        (keyword, name): is_match for keyword, name, is_match in result_df.collect()
    } == cases


def test_bigrams_are_sets_of_code_point_pairs(spark):
    df = spark.createDataFrame(
        [("a𠀋a𠀋\n", "a𠀋b"), ("aa", "aaaa"), ("ab", "ba")], ["x", "y"]
    )
    assert df.select(F.size(bigrams("x")), jaccard("x", "y")).collect() == [
        (3, 1 / 4),
        (1, 1.0),
        (1, 0.0),
    ]
