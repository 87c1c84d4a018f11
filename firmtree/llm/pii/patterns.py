"""Regex patterns for standard PII formats, and validators that apply to any format.

Every search runs in linear time, even on a text that is a single very long word or number.
"""

import ipaddress
import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NOT_A_DIGIT = re.compile(r"[^0-9]+")
_OBFUSCATED_AT = re.compile(
    r" ?[\[({](?:at|@)[\])}] ?| @ | at (?=\S+ dot )", re.IGNORECASE
)
_OBFUSCATED_DOT = re.compile(r" ?[\[({](?:dot|\.)[\])}] ?| dot ", re.IGNORECASE)


class Span(NamedTuple):
    """A PII span of one ``kind``, with code point offsets and an exclusive ``end``."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind and start.

    A match that fails validation is discarded entirely. Spans of different kinds may overlap.
    """
    spans = list(_email_spans(text))
    if any(digit in text for digit in digits):
        for kind, pattern in _NUMBER_PATTERNS.items():
            valid_matches = (
                match for match in pattern.finditer(text) if _VALIDATORS[kind](match[0])
            )
            spans += (Span(kind, *match.span()) for match in valid_matches)
    return spans


def is_plausible(text: str, span: Span) -> bool:
    """Return whether a span lies on word boundaries and is valid for its kind once deobfuscated."""
    adjacent_chars = text[span.start - 1 : span.start] + text[span.end : span.end + 1]
    if any(char.isascii() and char.isalnum() for char in adjacent_chars):
        return False
    value = _OBFUSCATED_DOT.sub(
        ".", _OBFUSCATED_AT.sub("@", text[span.start : span.end])
    )
    if span.kind == "email":
        return list(_email_spans(value)) == [Span("email", 0, len(value))]
    if span.kind == "ip":
        return _is_ip_address(value)
    return not any(map(str.isalpha, value)) and _VALIDATORS[span.kind](value)


def luhn_remainder(number: str) -> int:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""
    weighted = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(number))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _email_spans(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards over the mailbox, stopping at the previous address."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _has_valid_octets(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    number = _NOT_A_DIGIT.sub("", value)
    return 13 <= len(number) <= 19 and luhn_remainder(number) == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_NOT_A_DIGIT.sub("", value)) <= 15


def _is_ip_address(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False


_VALIDATORS = {"ip": _has_valid_octets, "card": _is_card, "phone": _is_phone}
