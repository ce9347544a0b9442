"""Tests for the vectorised tokenizer against a Python regex reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsieve.llm.batches import SLICE_BYTES, iter_slices
from claimsieve.llm.words import (
    ALPHANUMERIC_TABLE,
    NON_WHITESPACE_TABLE,
    TokenizedTexts,
)

TEXTS = st.lists(st.text("ab1é😀\x00.- \t\n\x0b ", max_size=60), min_size=1, max_size=8)


@given(
    TEXTS,
    st.sampled_from(
        [
            (NON_WHITESPACE_TABLE, r"[^ \t-\r]+"),
            (ALPHANUMERIC_TABLE, r"[a-z0-9\x80-\U0010ffff]+"),
        ]
    ),
)
@settings(deadline=None, database=None)
def test_tokens_offsets_and_hashes_are_consistent_with_regex(texts, tokenizer_case):
    byte_table, pattern = tokenizer_case
    tokenized = TokenizedTexts(pa.array(["skipped", *texts]).slice(1), byte_table)
    expected = [match for text in texts for match in re.finditer(pattern, text)]
    indices = np.arange(len(tokenized))
    tokens = tokenized.strings(indices).to_pylist()
    assert tokens == [match[0] for match in expected]
    assert tokenized.counts.tolist() == [
        len(re.findall(pattern, text)) for text in texts
    ]
    assert list(zip(*tokenized.code_point_ranges(indices, indices))) == [
        match.span() for match in expected
    ]
    assert (
        len(set(tokens))
        == len(set(tokenized.hashes))
        == len(set(zip(tokens, tokenized.hashes)))
    )


def test_iter_slices_bounds_size_without_splitting_rows():
    batch = pa.record_batch(
        {"text": ["x" * 100_000] * 20 + [None, "y" * 3 * SLICE_BYTES, ""]}
    )
    slices = list(iter_slices(batch))
    assert pa.Table.from_batches(slices) == pa.table(batch)
    assert all(
        batch_slice.slice(0, len(batch_slice) - 1).nbytes <= SLICE_BYTES
        for batch_slice in slices
    )
