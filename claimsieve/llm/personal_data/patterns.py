"""Strict PII patterns and validators. All searches run in time linear in the text length."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A text span in code point offsets, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches that pass validation, for each PII kind in turn.

    IP address octets must be at most 255. Card numbers must have 13 to 19 digits and pass the Luhn check. Phone
    numbers must start with a plus and have 9 to 15 digits. Substrings of a rejected match are not retried.
    """
    rules = (
        ("ip", _IP, is_dotted_quad),
        (
            "card",
            _CARD,
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        ("phone", _PHONE, lambda value: 9 <= len(extract_digits(value)) <= 15),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of `text`."""
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` ends in a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_dotted_quad(text: str) -> bool:
    """Return whether `text` is four dot-separated numbers of at most 255. Leading zeros are allowed."""
    octets = text.split(".")
    return len(octets) == 4 and all(
        octet.isdigit() and int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from the domain, as a forward search is quadratic on long runs of letters."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1
