"""Test repeated-passage removal against brute-force sliding-window counts."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from claimsieve.llm import queries
from claimsieve.llm.repeats import ParseSettings, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    words,
)


def compute_reference_dedup(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[int, set[int], str]]:
    """Return the word count, removed word indices and remaining text for each document."""
    tokens_by_doc = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    windows = {
        doc_id: list(zip(*(tokens[offset:] for offset in range(width))))
        for doc_id, tokens in tokens_by_doc.items()
    }
    window_counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    result = {}
    for doc_id, tokens in tokens_by_doc.items():
        removed_indices = {
            start + i
            for start, window in enumerate(windows[doc_id])
            if window_counts[window] > 1
            for i in range(width)
        }
        result[doc_id] = (
            len(tokens),
            removed_indices,
            b" ".join(
                token for i, token in enumerate(tokens) if i not in removed_indices
            ).decode(),
        )
    return result


def assert_matches_reference(spark, texts: list, parsing: ParseSettings) -> None:
    rows_by_id = collect_by_id(remove_repeats(make_documents_df(spark, texts), parsing))
    for doc_id, (n_words, removed_indices, kept_text) in compute_reference_dedup(
        dict(enumerate(texts)), parsing.window_words
    ).items():
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_removed, row.kept_text) == (
            n_words,
            len(removed_indices),
            kept_text,
        )
        assert {i for span in row.spans for i in range(*span)} == removed_indices


def test_handles_near_duplicates_shared_passages_internal_repeats_and_edge_cases(spark):
    rng = Random(1)
    versions = [words(rng, 600)]
    passage = words(rng, 60)
    for _ in range(30):
        versions.append(apply_random_edits(rng, rng.choice(versions), 8))
    texts = versions + [
        words(rng, 20) + passage[:size] + words(rng, 20) for size in range(30, 45)
    ]
    texts += [
        (repeated := words(rng, size)) + words(rng, 5) + repeated
        for size in (34, 35, 36)
    ]
    texts += [
        words(rng, 3) * 12,
        words(rng, 3) * 13,
        [word.upper() for word in passage],
    ]
    assert_matches_reference(
        spark,
        [" ".join(tokens) for tokens in texts]
        + ["\n\t".join(passage)]
        + EDGE_CASE_TEXTS,
        ParseSettings(),
    )


@pytest.mark.parametrize(
    "parsing",
    [ParseSettings(9, 3, 4), ParseSettings(10, 1, 16), ParseSettings(8, 8, 1)],
)
def test_detects_repeats_across_factor_boundaries_with_small_vocabulary(spark, parsing):
    rng = Random(2)
    assert_matches_reference(
        spark,
        [" ".join(words(rng, rng.randint(0, 80), vocabulary=3)) for _ in range(80)],
        parsing,
    )


def test_duplicate_rows_do_not_count_as_repeated_passages(spark):
    unique_text, shared_text = (" ".join(words(Random(seed), 50)) for seed in (3, 4))
    rows = [
        (1, unique_text),
        (1, unique_text),
        (None, unique_text),
        (2, shared_text),
        (3, shared_text),
        (3, shared_text),
        (3, "short"),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert sorted(result_df.collect()) == [
        (1, 0),
        (1, 0),
        (2, 50),
        (3, 0),
        (3, 50),
        (3, 50),
    ]


def test_distinct_texts_with_same_id_are_treated_as_separate_documents(spark):
    rng, parsing = Random(5), ParseSettings(9, 3, 4)
    texts = [" ".join(words(rng, size, vocabulary=3)) for size in range(20, 80)]
    result_df = remove_repeats(
        make_documents_df(spark, [(i % 2, text) for i, text in enumerate(texts)]),
        parsing,
    )
    expected = [
        (i % 2, kept_text)
        for i, (*_, kept_text) in compute_reference_dedup(
            dict(enumerate(texts)), 9
        ).items()
    ]
    assert sorted(result_df.select("doc_id", "kept_text").collect()) == sorted(expected)


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, n_words, len(removed_indices), sha256(kept_text.encode()).hexdigest())
        for doc_id, (n_words, removed_indices, kept_text) in compute_reference_dedup(
            texts, 35
        ).items()
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )
