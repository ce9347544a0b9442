"""Test token alignment against a Python reference implementation built on the two tokenizer libraries."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimsieve.llm import incidence, queries
from claimsieve.llm.alignment import (
    align_tokens,
    count_links,
    build_group_links,
    score_alignments,
)
from claimsieve.llm.batches import counts_to_offsets
from claimsieve.llm.incidence import IncidenceMatrix
from claimsieve.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df

FRAGMENTS = [
    *"  \n\n\t\r.,'é中😀  \u0085\x00�",
    "'s",
    "the",
    "Ünï",
    "слово",
    "12",
    "<s>",
    "<|endoftext|>",
]
TRICKY_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ", "a ", "a▁b", "<0x41> <unk></s>", "=" * 3000),
    *("".join(Random(seed).choices(FRAGMENTS, k=30)) for seed in range(300)),
]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.from_files()


@pytest.fixture(scope="module")
def plain(tokenizers):
    """Return a reference aligner mapping a text to both token id lists, group index ranges and bytes per link."""
    byte_tokenizer = Tokenizer.from_str(tokenizers.vocabulary)
    sp_tokenizer = SentencePieceProcessor()
    byte_tokenizer.encode_special_tokens = True
    sp_tokenizer.load_from_serialized_proto(tokenizers.piece_model)

    def get_piece_bytes(token_id: int) -> bytes:
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> tuple:
        b_ids = sp_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], Counter()
        a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
        token_sizes = [len(token) for token in a_encoding.tokens], [
            len(get_piece_bytes(token_id)) for token_id in b_ids
        ]
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(sizes, initial=0))}
            for sizes in token_sizes
        )
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        groups = [
            (range(a_ends[x], a_ends[y]), range(b_ends[x], b_ends[y]))
            for x, y in zip(boundaries, boundaries[1:])
        ]
        byte_to_token = (
            [index for index, size in enumerate(sizes) for _ in range(size)]
            for sizes in token_sizes
        )
        return a_encoding.ids, b_ids, groups, Counter(zip(*byte_to_token))

    return align


def compute_reference_scores(
    align, rows: list[tuple], count_slice: slice = slice(None)
) -> list[tuple]:
    aligned = [(doc_id, *align(text)) for doc_id, text in rows if doc_id is not None]
    counts = Counter(
        (a_ids[i], b_ids[j])
        for _, a_ids, b_ids, _, links in aligned[count_slice]
        for i, j in links
    )
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    scores = []
    for doc_id, a_ids, b_ids, groups, links in aligned:
        group_strings = (
            [
                ",".join(str(ids[n]) for n in indices)
                for ids, indices in zip((a_ids, b_ids), group)
            ]
            for group in groups
        )
        digest = (
            sha256(";".join(map("|".join, group_strings)).encode()).hexdigest()
            if a_ids
            else ""
        )
        n_best = sum(
            counts[a_ids[i], b_ids[j]] == max_counts.get(b_ids[j]) for i, j in links
        )
        count_sum = sum(counts[a_ids[i], b_ids[j]] for i, j in links)
        scores.append(
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                len(groups),
                len(links),
                n_best,
                count_sum,
                digest,
            )
        )
    return sorted(scores)


@pytest.mark.parametrize("density", [0, 0.05, 0.6])
def test_sparse_product_matches_dense_product(density, monkeypatch):
    monkeypatch.setattr(incidence, "_TERMS_PER_BLOCK", 50)
    dense = [
        np.random.default_rng(n_rows).random((n_rows, 30)) < density
        for n_rows in (40, 25)
    ]
    left, right = (
        IncidenceMatrix(counts_to_offsets(matrix.sum(axis=1)), matrix.nonzero()[1], 30)
        for matrix in dense
    )
    expected = dense[0].astype(int) @ dense[1].T
    assert np.array_equal(
        left.times(right.transposed()), [*expected.nonzero(), expected[expected > 0]]
    )


def test_alignment_matches_reference_on_edge_case_texts(spark, tokenizers, plain):
    actual = collect_by_id(
        align_tokens(make_documents_df(spark, TRICKY_TEXTS), tokenizers)
    )
    for doc_id, text in enumerate(TRICKY_TEXTS):
        a_ids, b_ids, groups, links = plain(text)
        group_ids = [
            [n for n, group in enumerate(groups) for _ in group[side]]
            for side in (0, 1)
        ]
        assert actual[doc_id][1:] == (
            a_ids,
            b_ids,
            *group_ids,
            [(*pair, size) for pair, size in links.items()],
        ), repr(text)


def test_group_links_contain_all_token_pairs_per_group(spark, tokenizers, plain):
    texts = [text for text in TRICKY_TEXTS if len(text or "") < 5000]
    expected = [
        (doc_id, i, j, a_ids[i], b_ids[j])
        for doc_id, (a_ids, b_ids, groups, _) in enumerate(map(plain, texts))
        for group in groups
        for i, j in product(*group)
    ]
    assert (
        sorted(build_group_links(make_documents_df(spark, texts), tokenizers).collect())
        == expected
    )


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 0], ids=["broadcast", "joined"])
@pytest.mark.parametrize(
    "counted", [slice(None), slice(40)], ids=["own counts", "other counts"]
)
def test_scores_match_reference_with_edge_cases_and_duplicates(
    spark, tokenizers, plain, max_broadcast_pairs, counted
):
    rows = [*enumerate(TRICKY_TEXTS), (3, "x"), (3, "another text"), (None, "left out")]
    counts = count_links(make_documents_df(spark, rows[counted]), tokenizers)
    scores = score_alignments(
        make_documents_df(spark, rows), counts, tokenizers, max_broadcast_pairs
    )
    assert sorted(scores.collect()) == compute_reference_scores(plain, rows, counted)


@pytest.mark.parametrize("texts", [[], [None, "▁"]], ids=["no rows", "no tokens"])
def test_scoring_handles_input_without_tokens(spark, tokenizers, texts):
    documents = make_documents_df(spark, texts)
    scores = score_alignments(documents, count_links(documents, tokenizers), tokenizers)
    assert sorted(scores.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))
    ]


def test_query_matches_reference_on_sample_data(spark, sample_dir, plain):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        queries.token_alignments(spark, sample_dir).collect()
    ) == compute_reference_scores(plain, rows)
