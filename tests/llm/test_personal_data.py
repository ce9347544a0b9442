"""Test strict PII spans against reference regexes, and model-predicted spans on unseen texts.

All addresses and numbers in these tests are synthetic.
"""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsieve.llm import queries
from claimsieve.llm.personal_data.candidates import (
    extract_features,
    find_address_candidates,
)
from claimsieve.llm.personal_data.examples import generate_synthetic_examples
from claimsieve.llm.personal_data.patterns import Span, find_strict_spans
from claimsieve.llm.personal_data.redaction import (
    iter_candidate_batches,
    find_spans,
    redact,
    train_redactor,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = st.sampled_from(
    [
        *"a@.-+ (é0",
        "@b.c",
        "1.2.",
        "255.",
        "256",
        "4111 1111 1111 1111",
        "+1 555",
        "00000",
    ]
)

NUMBER_FRAGMENTS = st.sampled_from(
    [
        *"  ..--/()+07é²٣:@\n",
        "[.]",
        "255",
        "256",
        "0012",
        "2024",
        "31",
        "4111",
        "5550134",
        " " * 29,
    ]
    + ["tel ", "Order ", "visa", "1.2.3", "1999-12-", "3/4/"]
)


def find_reference_candidates(text: str) -> list[Span]:
    candidates = list(find_address_candidates(text))
    for run in re.finditer(r"[0-9]+(?:(?:[ ()./-]{1,2}|\[\.\])[0-9]+)*", text):
        digit_groups = [
            group.span() for group in re.compile("[0-9]+").finditer(text, *run.span())
        ]
        for first_group, (start, _) in enumerate(digit_groups):
            for n_groups, (_, end) in enumerate(
                digit_groups[first_group : first_group + 7], start=1
            ):
                n_digits = len(re.findall("[0-9]", text[start:end]))
                if (
                    n_groups == 4
                    and n_digits <= 12
                    and text.count(".", start, end) == 3
                ):
                    candidates.append(Span("ip", start, end))
                if 13 <= n_digits <= 19:
                    candidates.append(Span("card", start, end))
                if 7 <= n_digits <= 15:
                    candidates.append(
                        Span(
                            "phone",
                            re.search(r"[+(]{0,2}\Z", text[:start]).start(),
                            end,
                        )
                    )
    return candidates


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()][::-1]
        if kind == "card":
            checksum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            return 13 <= len(digits) <= 19 and checksum % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def redactor(spark):
    return train_redactor(
        make_documents_df(
            spark, ["We met on a fine day, and then went home.", *EDGE_CASE_TEXTS[:5]]
        )
    )


@given(st.lists(TEXT_FRAGMENTS, max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=2000)
def test_strict_spans_match_reference_patterns(text):
    assert find_strict_spans(text) == find_reference_spans(text)


@given(st.lists(st.lists(NUMBER_FRAGMENTS, max_size=25).map("".join), max_size=3))
@settings(deadline=None, database=None, max_examples=1500)
def test_prefix_sum_features_match_per_candidate_features(texts):
    actual = [
        (text_index, batch.span(row), batch.features[row].tolist())
        for batch in iter_candidate_batches(texts)
        for row, text_index in enumerate(batch.texts)
    ]
    expected = [
        (i, span, extract_features(text, span))
        for i, text in enumerate(texts)
        for span in find_reference_candidates(text)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("é😀 write to jo.doe@example.com.", "é😀 write to [EMAIL]."),
        ("or jodoe [at] example [dot] org today", "or [EMAIL] today"),
        ("ring (415) 555-0134 or 415.555.0135", "ring [PHONE] or [PHONE]"),
        ("tel: 4155550134 now", "tel: [PHONE] now"),
        ("from 2001:db8::8a2e and 192[.]0[.]2[.]7", "from [IP] and [IP]"),
        ("pay 4111.1111.1111.1111 now", "pay [CARD] now"),
        ("see +1 (415) 555-0134 4111111111111111 there", "see [PHONE] [CARD] there"),
        ("order 4155550134 of 2024-03-15 at 10:30:15", None),
        ("not 4111 1111 1111 1112 nor 999.300.1.1 nor version 2.0", None),
        ("hash ce0cc631f6559e745b37c8654884485ae2d235c5f", None),
    ],
)
def test_redacts_pii_and_ignores_non_pii(redactor, text, expected):
    assert find_spans(pa.array([text]), redactor)["redacted"] == [expected]


def test_precision_and_recall_on_unseen_examples(redactor):
    texts, true_spans = zip(
        *generate_synthetic_examples(
            ["Quite other words stand around these values."], 1500, seed=99
        )
    )
    predicted_spans = find_spans(pa.array(texts), redactor)["pii_spans"]
    ground_truth = {(i, *span) for i, spans in enumerate(true_spans) for span in spans}
    is_strict_by_span = {
        (i, *span[:3]): span[4]
        for i, spans in enumerate(predicted_spans)
        for span in spans
    }
    model_spans = {
        span for span, is_strict in is_strict_by_span.items() if not is_strict
    }
    assert len(model_spans & ground_truth) > 0.97 * len(model_spans) and len(
        is_strict_by_span.keys() & ground_truth
    ) > 0.9 * len(ground_truth)


def test_handles_edge_case_rows_and_long_texts(spark, redactor):
    long_texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "@ " * 50_000,
        "0" * 5000 + ".1.2.3",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts[:3]]),
        *[(None, "la " * 100_000 + "a@b.org")] * 2,
        (0, long_texts[3]),
    ]
    results = redact(make_documents_df(spark, rows), redactor).collect()
    assert all(
        row.redacted == (row.text or "") and row.pii_spans == [] for row in results[:-3]
    )
    assert [row.pii_spans[0][:3] for row in results[-3:]] == [
        ("email", 300_000, 300_007)
    ] * 2 + [("ip", 0, 5006)]


def test_empty_table(spark):
    documents_df = make_documents_df(spark, [])
    assert redact(documents_df, train_redactor(documents_df)).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    documents_df = queries.read_table(spark, sample_dir, "documents")
    rows = (
        queries.personal_data_spans(spark, sample_dir)
        .join(documents_df, "doc_id")
        .collect()
    )
    assert len(rows) == documents_df.count()
    for row in rows:
        spans = find_reference_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
