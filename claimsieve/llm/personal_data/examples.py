"""Synthetic training data for the redactor, for use when no hand-labelled data is available.

Randomly generated PII values and hard negatives (similar-looking non-PII) are inserted into excerpts of real text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from claimsieve.llm.personal_data.candidates import CONTEXT_KEYWORDS
from claimsieve.llm.personal_data.patterns import (
    PII_KINDS,
    Span,
    extract_digits,
    passes_luhn,
)

# Template placeholders: `#` is a digit, N a digit from 2 to 9, H a hex digit, B a number up to 255, W a word,
# Z a top-level domain, and Y, M and D a year, month and day.
_FORMATS = {
    "email": (
        "W.W@W.Z",
        "W## @ W.Z",
        "Wé@W.Z",
        "W [at] W [dot] Z",
        "W.W(at)W.Z",
        "W at W dot Z",
        "W dot W at W dot Z",
        "W[at]W.W[.]Z",
        "W#@W (dot) Z",
    ),
    "ip": (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "2HHH:HHH::HHHH",
        "fe80::HHH:HHHH:HHHH:HHHH",
        "2HHH:HHH:HHHH::HHHH:HHH:H",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
        "5###/####/####/####",
        "6011  ####  ####  ####",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+N# ## #### ####",
        "+N###########",
        "(+N#) ### ######",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N# #### ####",
        "0# ## ## ## ##",
        "0N##/#######",
        "00N# ### #######",
    ),
}
_HARD_NEGATIVE_FORMATS = (
    "Y-M-D",
    "D.M.Y",
    "M/D/Y",
    "Y-M-D M:D:D",
    "M:D:D",
    "Y-Y",
    "Y Y Y Y",
    "B B B B B",
    "D D D D D D",
    "N ### ### ###",
    "N#.###.###",
    "N.###.###.N##",
    "N####.##",
    "N.########",
    "B.B.B.B.B",
    "N##.9##.B.B",
    "978-#-###-#####-#",
    "N####-####",
    "N######",
    "N###########",
    "+N# ###",
    "+N ### ###",
    "N#######################",
    "HHHHHHHHHHHHHHHHHHHHHHHH",
    "a#########fH",
    "W##########",
    "HH:HH:HH:HH:HH:HH",
    "W at W dot W",
    "B @ N.##",
    "add::H",
    "10.####/W.Y.#####",
)
# Labelled as phone numbers after a keyword such as "tel", and as non-PII otherwise.
_UNMARKED_PHONES = ("N#########", "N## ### ####", "N##-####")
_EXCERPT_WORDS = 5


def generate_synthetic_examples(
    source_texts: Sequence[str], count: int = 6000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` short texts with their ground-truth spans, sampling the surrounding words from `source_texts`."""
    rng = Random(seed)
    words = [
        word
        for text in source_texts
        for word in text.split()
        if not re.search(r"[0-9@]", word)
    ] or ["and"]

    def sample_excerpt() -> list[str]:
        start = rng.randrange(len(words))
        return words[start : start + rng.randint(0, _EXCERPT_WORDS)]

    for _ in range(count):
        text, spans = " ".join(sample_excerpt()), []
        for _ in range(rng.choice((1, 1, 1, 2))):
            kind, keyword_kind, value = _sample_value(rng)
            text += " " * bool(text) + (
                rng.choice(CONTEXT_KEYWORDS[keyword_kind])
                + rng.choice((" ", ": ", " no. "))
                if keyword_kind
                else ""
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value
        yield " ".join(
            [text + rng.choice(("", "", "", ".", ",")), *sample_excerpt()]
        ), spans


def _sample_value(rng: Random) -> tuple[str | None, str | None, str]:
    """Sample a tuple of PII kind (None for non-PII), preceding keyword category (None for no keyword) and value."""
    draw = rng.random()
    has_keyword = rng.random() < 0.3
    if draw < 0.35:
        return (
            None,
            "other" if has_keyword else None,
            _fill_template(rng.choice(_HARD_NEGATIVE_FORMATS), rng),
        )
    if draw < 0.45:
        keyword_kind = rng.choice(("phone", "other", None))
        return (
            "phone" if keyword_kind == "phone" else None,
            keyword_kind,
            _fill_template(rng.choice(_UNMARKED_PHONES), rng),
        )
    if draw < 0.48:
        return None, "other", _fill_template("N##-N##-####", rng)
    kind = rng.choice((*PII_KINDS, "card", "phone"))
    value, is_pii = (
        _fill_template(rng.choice(_FORMATS[kind]), rng),
        kind != "card" or rng.random() < 0.6,
    )
    if kind == "card":
        variants = [value[:-1] + digit for digit in string.digits]
        value = rng.choice(
            [
                variant
                for variant in variants
                if passes_luhn(extract_digits(variant)) == is_pii
            ]
        )
    return kind if is_pii else None, kind if has_keyword else None, value


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "H": lambda: f"{rng.randrange(16):x}",
        "B": lambda: rng.randrange(rng.choice((10, 256, 256))),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
        "Z": lambda: rng.choice(("com", "org", "net", "de", "fr")),
        "Y": lambda: rng.randint(1950, 2035),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 31):02}",
    }
    return "".join(
        str(generators[symbol]()) if symbol in generators else symbol
        for symbol in template
    )
