"""Tests for strict JSON parsing. The malformed and edge-case bodies are synthetic."""

import json

from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from firmtree.functions import deep_json
from firmtree.functions.payloads import array_objects, count_records, rewrite_payload
from tests.support import peak_python_bytes


def make_bodies_df(spark, bodies):
    return spark.createDataFrame([(body,) for body in bodies], "body STRING")


def test_only_a_single_complete_array_or_object_is_valid(spark):
    valid_counts = {
        "[]": 0,
        " [1, [2, 3]]\r\n": 2,
        '{"a": 1, "a": 2, "b": 3}': 2,
        f"[{'9' * 9000}]": 1,
    }
    invalid_bodies = [
        "[1] x",
        "[1,]",
        "[NaN]",
        "['a']",
        "1",
        '"a"',
        "﻿[]",
        "[" * 100_000,
        "",
        None,
    ]
    counts_df = make_bodies_df(spark, [*valid_counts, *invalid_bodies]).select(
        "body", count_records("body")
    )
    assert dict(counts_df.collect()) == valid_counts | dict.fromkeys(invalid_bodies)


def test_rewrite_unescapes_text_and_is_lossless_and_idempotent(spark):
    cases = {
        '[ "\\u81fa\\ud840\\udc0b",\n "&amp;\\n" ]': '["臺𠀋","&amp;\\n"]',
        '{"a": 1, "b": null, "a": true}': '{"a":true,"b":null}',
        "[1e400, 0.10000000000000000001, -0]": "[1e400,0.10000000000000000001,-0]",
        '["\\ud800"]': '["\\ud800"]',
    }
    first_pass_df = make_bodies_df(spark, cases).withColumn(
        "once", rewrite_payload("body")["json_text"]
    )
    second_pass_df = first_pass_df.withColumn(
        "twice", rewrite_payload("once")["json_text"]
    )
    assert second_pass_df.collect() == [
        (body, expected, expected) for body, expected in cases.items()
    ]


def test_array_objects_preserves_positions_and_flags_text_values(spark):
    body = '[0, {"a": "1", "b": 1.50, "c": null, "d": {"e": [ ]}, "f": "\\udc00"}, {}]'
    objects_df = make_bodies_df(spark, [body, '{"a": {}}', "[", None]).select(
        array_objects("body").alias("o")
    )
    expected_fields = {"a": "1", "b": "1.50", "c": None, "d": '{"e":[]}', "f": "�"}
    assert objects_df.select(F.inline("o")).collect() == [
        (2, expected_fields, [True, False, True, False, True]),
        (3, {}, []),
    ]


def test_deeply_nested_json_is_validated_rewritten_and_flattened(spark):
    nested_json = '[{"a":' * 20_000 + "1.50" + "}]" * 20_000
    compact_body = f'[{{"deep":{nested_json}}},[]]'
    spaced_body = compact_body.replace(":", " : ")
    bodies = [
        spaced_body,
        "[" * 20_000 + "]" * 20_000,
        compact_body[:-1],
        compact_body.replace("1.50", "1,"),
    ]
    results = (
        make_bodies_df(spark, bodies)
        .select(rewrite_payload("body"), array_objects("body"))
        .collect()
    )
    assert [row[0] for row in results] == [
        (2, compact_body),
        (1, bodies[1]),
        None,
        None,
    ]
    assert results[0][1] == [(1, {"deep": nested_json}, [False])]


def test_flattening_uses_bounded_python_memory(spark):
    body = json.dumps([{"Code": f"code {n}", "Name": "name " * 20} for n in range(20)])
    small_peak, large_peak = (
        peak_python_bytes(array_objects, [body] * count) for count in (200, 1600)
    )
    assert large_peak < 1.5 * small_peak


def parse_or_error(parse, text):
    try:
        return parse(text)
    except ValueError:
        return ValueError


@settings(max_examples=2000, deadline=None)
@given(
    strategies.lists(
        strategies.sampled_from([*"[[]]{},: 1", '"a"', '"a":', "[]"]), max_size=9
    )
)
def test_iterative_parser_matches_standard_library(tokens):
    text = "".join(tokens)
    parsed = parse_or_error(
        lambda text: deep_json.loads(text, json.JSONDecoder()), text
    )
    assert parsed == parse_or_error(json.loads, text)


@settings(deadline=None)
@given(
    strategies.recursive(
        strategies.none() | strategies.integers() | strategies.text(max_size=3),
        lambda children: strategies.lists(children)
        | strategies.dictionaries(strategies.text(), children),
        max_leaves=12,
    )
)
def test_values_round_trip_through_iterative_serializer_and_parser(value):
    assert deep_json.dumps(value, json.dumps) == json.dumps(
        value, separators=(",", ":")
    )
    assert deep_json.loads(json.dumps(value, indent=1), json.JSONDecoder()) == value
