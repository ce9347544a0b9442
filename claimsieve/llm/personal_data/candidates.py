"""PII candidate generation and feature extraction.

Candidate generation is tuned for recall. Candidates overlap, and most are dates, amounts or parts of longer values.
Addresses are handled here, one at a time. Digit sequences are far more frequent and are handled in `numbers`.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

from claimsieve.llm.personal_data.patterns import (
    PII_KINDS,
    Span,
    is_dotted_quad,
    passes_luhn,
)

# Text that does not match this pattern contains no candidates and no strict spans.
PREFILTER_PATTERN = r"[0-9@]|:[A-Fa-f]*:|[\[({](at|AT|dot|DOT|\.)[\])}]| (dot|DOT) "

_AT = r"(?: ?@ ?| ?[\[({](?:at|AT)[\])}] ?| (?:at|AT) )"
_SPELT_DOT = r" ?[\[({](?:dot|DOT|\.)[\])}] ?| (?:dot|DOT) "
_EMAIL_HINT = re.compile(r"@|[\[({](?:at|AT|dot|DOT|\.)[\])}]| (?:dot|DOT) ")
_LOOSE_EMAIL = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:(?:{_SPELT_DOT})[\w%+-]{{1,64}}+){{0,2}}{_AT}"
    rf"[\w-]{{1,63}}+(?:(?:\.|{_SPELT_DOT})[\w-]{{1,63}}+){{1,6}}"
)
_COLON_GROUPS = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}"
)
_DIGITS = re.compile(r"[0-9]+")
_DATE = re.compile(
    r"(?<!\d)(?:(?:19|20)\d\d([-./])[01]?\d\1[0-3]?\d|[0-3]?\d([-./])[0-3]?\d\2(?:19|20)\d\d)(?!\d)"
)
_WORD = re.compile(r"[^\W\d_]+")
CONTEXT_CHARS = 32

# Keywords that typically precede each kind of PII. Those under "other" precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("contact", "email", "mail", "write"),
    "ip": ("client", "host", "ip", "server"),
    "card": ("amex", "card", "credit", "mastercard", "visa"),
    "phone": (
        "call",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "other": (
        "build",
        "invoice",
        "isbn",
        "order",
        "part",
        "ref",
        "serial",
        "sku",
        "total",
        "version",
    ),
}
_COMMON_TLDS = ("com", "de", "edu", "es", "fr", "gov", "info", "io", "net", "org", "uk")


def find_address_candidates(text: str) -> Iterator[Span]:
    """Yield candidate spans for email addresses and IPv6 addresses in `text`."""
    if _EMAIL_HINT.search(text):
        email_matches = _LOOSE_EMAIL.finditer(text)
        yield from (
            Span("email", *match.span())
            for match in email_matches
            if _EMAIL_HINT.search(match[0])
        )
    if text.count(":") > 1:
        yield from (Span("ip", *match.span()) for match in _COLON_GROUPS.finditer(text))


def extract_features(text: str, span: Span) -> list[int]:
    """Return a candidate's format and context features as small non-negative integers."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + CONTEXT_CHARS]
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    sizes = [len(group) for group in groups]
    words = _WORD.findall(value.lower()) or [""]
    keyword_flags = match_context_keywords(left_context)
    return [
        PII_KINDS.index(span.kind),
        *(
            len(value),
            len(digits),
            len(groups),
            sizes[0],
            sizes[len(sizes) // 2],
            sizes[-1],
            min(sizes),
            max(sizes),
        ),
        *map(value.count, " -./:[@+"),
        *(value.count("("), value.count("(") != value.count(")")),
        int(digits[:1] or 10),
        passes_luhn(digits),
        span.kind == "ip" and _is_address(value),
        bool(_DATE.search(value)),
        *(len(words[-1]), words[-1] in _COMMON_TLDS),
        *map(
            character_class,
            (
                left_context[-2:-1],
                left_context[-1:],
                right_context[:1],
                right_context[1:2],
            ),
        ),
        *(
            _count_adjacent_digits(left_context[::-1]),
            _count_adjacent_digits(right_context),
        ),
        *(keyword_flags[PII_KINDS.index(span.kind)], keyword_flags[-1]),
    ]


def match_context_keywords(left_context: str) -> list[bool]:
    """Flag each `CONTEXT_KEYWORDS` category that has a keyword among the last three words of `left_context`."""
    words = set(_WORD.findall(left_context.lower())[-3:])
    return [not words.isdisjoint(keywords) for keywords in CONTEXT_KEYWORDS.values()]


def character_class(character: str) -> int:
    """Classify a character from 0 (a definite value boundary) to 4 (likely a continuation of the value)."""
    if not character.strip():
        return 0
    if character.isalnum():
        return 3 + character.isdigit()
    return 1 + (character in "+-./:()[]")


def _is_address(value: str) -> bool:
    if ":" not in value:
        return is_dotted_quad(value.replace("[.]", "."))
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _count_adjacent_digits(context: str) -> int:
    """Count the leading digits of `context` after skipping any leading separators."""
    match = _DIGITS.match(context.lstrip(" ()./-"))
    return match.end() if match else 0
