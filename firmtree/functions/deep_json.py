"""Iterative parser and serializer for JSON that exceeds the standard library's recursion limit.

An explicit stack tracks open arrays and objects. Strings, numbers and literals are delegated to the
standard library, so both implementations accept exactly the same syntax.
"""

import json
import re
from collections.abc import Callable, Iterator

_WHITE_SPACE = re.compile(r"[ \t\n\r]*")
_BRACKETS = {list: "[]", dict: "{}"}


class _JsonReader:
    def __init__(self, text: str, decoder: json.JSONDecoder):
        self._text = text
        self._decoder = decoder
        self._place = 0

    def upcoming(self) -> str:
        """Skip whitespace and peek at the next character; return ``""`` at the end of input."""
        self._place = _WHITE_SPACE.match(self._text, self._place).end()
        return self._text[self._place : self._place + 1]

    def takes(self, token: str) -> bool:
        is_match = self.upcoming() == token
        self._place += is_match
        return is_match

    def needs(self, token: str) -> None:
        if not self.takes(token):
            raise ValueError(
                f"Expected {token or 'the end'} at character {self._place}."
            )

    def value(self):
        """Parse a scalar, or consume an opening bracket and return an empty list or dict."""
        for container_type, (open_bracket, _) in _BRACKETS.items():
            if self.takes(open_bracket):
                return container_type()
        scalar, self._place = self._decoder.raw_decode(self._text, self._place)
        return scalar

    def key(self) -> str:
        if self.upcoming() != '"':
            raise ValueError(f"Expected a key at character {self._place}.")
        key = self.value()
        self.needs(":")
        return key


def loads(text: str, decoder: json.JSONDecoder):
    """Parse one JSON value of any depth, or raise ``ValueError``."""
    reader, stack = _JsonReader(text, decoder), []
    root = value = reader.value()
    while True:
        if is_first := type(value) in _BRACKETS:
            stack.append(value)
        while stack and reader.takes(_BRACKETS[type(stack[-1])][1]):
            stack.pop()
            is_first = False
        if not stack:
            reader.needs("")
            return root
        if not is_first:
            reader.needs(",")
        if isinstance(stack[-1], dict):
            key = reader.key()
            stack[-1][key] = value = reader.value()
        else:
            stack[-1].append(value := reader.value())


def dumps(value, encode_scalar: Callable[[object], str]) -> str:
    """Serialize a value of any depth as compact JSON."""

    def iter_members(container: list | dict) -> Iterator[tuple[str, object]]:
        """Yield ``(prefix, member)`` pairs, where the prefix is any preceding comma and key."""
        for index, member in enumerate(container):
            comma = "," if index else ""
            if isinstance(container, dict):
                yield f"{comma}{encode_scalar(member)}:", container[member]
            else:
                yield comma, member

    parts, stack = [], [(iter_members([value]), "")]
    while stack:
        prefix, member = next(stack[-1][0], (None, None))
        if prefix is None:
            parts.append(stack.pop()[1])
        elif brackets := _BRACKETS.get(type(member)):
            parts += prefix, brackets[0]
            stack.append((iter_members(member), brackets[1]))
        else:
            parts += prefix, encode_scalar(member)
    return "".join(parts)
