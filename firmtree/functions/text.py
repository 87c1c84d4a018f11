"""Text cleaning for register data, and match keys for names, addresses and phone numbers."""

import html
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from firmtree.functions.columns import ColumnOrName, as_column, in_batches

# The 29 Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Maps characters that the registers use interchangeably to their canonical form in match keys.
VARIANTS = {"臺": "台"}

MIN_PHONE_DIGITS = 6

# Eight significant digits already exceed the Unicode range, and thousands of digits would exceed
# Python's integer string conversion limit.
_OVERLONG_DECIMAL = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_text_columns(df: DataFrame) -> DataFrame:
    """Strip every string column of ``df``, leaving other columns unchanged."""

    def strip_column(name: str) -> Column:
        # Few values are padded, and checking both ends is much cheaper than stripping.
        text = F.col(f"`{name.replace('`', '``')}`")
        leading_space, trailing_space = (
            F.lit(WHITE_SPACE).contains(text.substr(pos, 1)) for pos in (1, -1)
        )
        return F.when(leading_space | trailing_space, strip(text)).otherwise(text)

    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: strip_column(name) for name in string_columns})


def decode_entities(text: ColumnOrName, passes: int = 1) -> Column:
    """Decode HTML5 entities ``passes`` times; one pass turns ``&amp;lt;`` into ``&lt;``.

    Only values containing an ampersand are sent to Python, and each distinct value is decoded once
    per batch.
    """

    def decode_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        texts = encoded.dictionary.to_pylist()
        for _ in range(passes):
            texts = [
                html.unescape(_OVERLONG_DECIMAL.sub(r"&#\1", value)) for value in texts
            ]
        return pa.array(texts, values.type).take(encoded.indices)

    text = as_column(text)
    return F.coalesce(
        in_batches(decode_batch, StringType(), F.when(text.contains("&"), text)), text
    )


def remove_spaces(text: ColumnOrName) -> Column:
    """Remove every U+0020, preserving tabs, no-break spaces and ideographic spaces."""
    return F.replace(text, F.lit(" "), F.lit(""))


def normalize_variants(
    text: ColumnOrName, variants: Mapping[str, str] = VARIANTS
) -> Column:
    """Replace each of the ``variants`` with its canonical form."""
    for variant, canonical in variants.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return as_column(text)


def text_key(text: ColumnOrName) -> Column:
    """Build the match key for a head office name, alias or address.

    Decodes HTML entities, removes spaces and normalizes character variants.
    """
    return normalize_variants(remove_spaces(decode_entities(text)))


def branch_key(raw_name: ColumnOrName) -> Column:
    """Build a raw branch name's match key: the ``text_key`` of its published, once-decoded name."""
    return normalize_variants(remove_spaces(decode_entities(raw_name, passes=2)))


def stem(key: ColumnOrName) -> Column:
    """Return the part of a branch key before its first hyphen, which is usually the firm name."""
    return F.substring_index(key, "-", 1)


def city(address: ColumnOrName) -> Column:
    """Extract an address's leading city (市) or county (縣) of 2-4 characters, or ``''``."""
    return F.regexp_extract(text_key(address), r"\A[^市縣]{1,3}[市縣]", 0)


def phone_key(phone: ColumnOrName) -> Column:
    """Return the digits of a phone number, or null if there are too few to identify it."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
