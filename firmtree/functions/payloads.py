"""Strict parsing of JSON response bodies.

Spark's JSON functions accept trailing text and either reject duplicate keys or fail to distinguish
``"1"`` from ``1``, so bodies are parsed with the standard library in Arrow batches.
A valid payload is exactly one JSON array or object, of any depth.
"""

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from firmtree.functions import deep_json
from firmtree.functions.columns import ColumnOrName, in_batches, limit_arrow_batch_size

# Keep slices small: parsed Python objects use many times more memory than the raw JSON.
_SLICE_BYTES = 256 << 10

_REWRITTEN_JSON_SCHEMA = (
    StructType().add("record_count", LongType()).add("json_text", StringType())
)
_OBJECT_SCHEMA = (
    StructType()
    .add("row_no", LongType())
    .add("fields", MapType(StringType(), StringType()))
    .add("is_text", ArrayType(BooleanType()))
)

# JSON escapes can represent lone surrogates, which UTF-8 cannot encode.
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")

_NUMBER_SENTINEL = uuid.uuid4().hex
_NUMBER_SENTINEL_PATTERN = re.compile(f'"{_NUMBER_SENTINEL}([^"]*)"')


def count_records(body: ColumnOrName) -> Column:
    """Count a payload's top-level elements or distinct keys; return null if it is invalid."""
    return _map_payloads(len, LongType(), body)


def rewrite_payload(body: ColumnOrName) -> Column:
    """Return a valid payload's ``record_count`` and compact ``json_text`` (non-ASCII unescaped)."""
    return _map_payloads(
        lambda payload: (len(payload), _to_compact_json(payload)),
        _REWRITTEN_JSON_SCHEMA,
        body,
    )


def array_objects(body: ColumnOrName) -> Column:
    """Extract the objects from a JSON array payload; return an empty array for any other body.

    Each object has ``row_no``, its 1-based position among all elements, and a ``fields`` map. Values
    that are neither strings nor null are stored as compact JSON, with ``is_text`` set to false.
    """
    return _map_payload_slices(_parse_objects_to_arrow, ArrayType(_OBJECT_SCHEMA), body)


@dataclass
class _RawNumber:
    """A JSON number stored as its original text to avoid floating-point precision loss."""

    spelling: str


def _map_payloads(func, return_type, body: ColumnOrName) -> Column:
    arrow_type = to_arrow_type(return_type)

    def process_slice(bodies: pa.Array) -> pa.Array:
        payloads = map(_parse_payload, bodies.to_pylist())
        return pa.array(
            [None if payload is None else func(payload) for payload in payloads],
            arrow_type,
        )

    return _map_payload_slices(process_slice, return_type, body)


def _map_payload_slices(
    func: Callable[[pa.Array], pa.Array], return_type, body: ColumnOrName
) -> Column:
    """Apply ``func`` to small slices of whole bodies to limit memory use for any partition size.

    Python workers are reused across jobs, so unused Arrow memory is released after each batch.
    """

    def process_batch(bodies: pa.Array) -> pa.Array:
        sizes = pc.binary_length(bodies).fill_null(0).to_numpy()
        split_indices = (
            np.flatnonzero(np.diff((sizes.cumsum() - sizes) // _SLICE_BYTES)) + 1
        )
        bounds = zip([0, *split_indices], [*split_indices, len(bodies)])
        results = pa.concat_arrays([func(bodies[start:stop]) for start, stop in bounds])
        pa.default_memory_pool().release_unused()
        return results

    limit_arrow_batch_size(SparkSession.active())
    return in_batches(process_batch, return_type, body)


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _parse_payload(body: str | None) -> list | dict | None:
    if body is None:
        return None
    try:
        value = _decode_json(body)
    except ValueError:
        return None
    return value if isinstance(value, list | dict) else None


def _decode_json(body: str):
    decoder = json.JSONDecoder(
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_json_constant,
    )
    try:
        return decoder.decode(body)
    except RecursionError:
        return deep_json.loads(body, decoder)


def _to_compact_json(value) -> str:
    encoder = json.JSONEncoder(
        ensure_ascii=False,
        check_circular=False,
        separators=(",", ":"),
        default=lambda number: _NUMBER_SENTINEL + number.spelling,
    )
    try:
        text = encoder.encode(value)
    except RecursionError:
        text = deep_json.dumps(value, encoder.encode)
    if _NUMBER_SENTINEL in text:
        text = _NUMBER_SENTINEL_PATTERN.sub(r"\1", text)
    return text.encode(errors="backslashreplace").decode()


def _parse_objects_to_arrow(bodies: pa.Array) -> pa.Array:
    """Parse a batch into flat key and value lists, then build nested Arrow arrays from offsets."""
    row_numbers, keys, values, object_offsets, body_offsets = [], [], [], [0], [0]
    for payload in map(_parse_payload, bodies.to_pylist()):
        for row_no, element in enumerate(
            payload if isinstance(payload, list) else (), start=1
        ):
            if isinstance(element, dict):
                row_numbers.append(row_no)
                keys += element.keys()
                values += element.values()
                object_offsets.append(len(keys))
        body_offsets.append(len(row_numbers))
    is_text = [value is None or isinstance(value, str) for value in values]
    texts = [
        value if is_text_value else _to_compact_json(value)
        for value, is_text_value in zip(values, is_text)
    ]
    offsets = pa.array(object_offsets, pa.int32())
    columns = [
        pa.array(row_numbers, pa.int64()),
        pa.MapArray.from_arrays(
            offsets, _to_arrow_strings(keys), _to_arrow_strings(texts)
        ),
        pa.ListArray.from_arrays(offsets, pa.array(is_text, pa.bool_())),
    ]
    return pa.ListArray.from_arrays(
        body_offsets, pa.StructArray.from_arrays(columns, _OBJECT_SCHEMA.names)
    )


def _to_arrow_strings(texts: list[str | None]) -> pa.Array:
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        return _to_arrow_strings(
            [text and _LONE_SURROGATE.sub("�", text) for text in texts]
        )
