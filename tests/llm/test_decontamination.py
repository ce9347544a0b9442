"""Test benchmark overlap detection against a brute-force n-gram search."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from claimsieve.llm import queries
from claimsieve.llm.decontamination import find_benchmark_overlap, drop_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    add_conflicting_columns,
    words,
)


def find_reference_matches(
    texts: dict, items: list[tuple]
) -> dict[int, tuple[int, set[int], list[str]]]:
    """Return each document's word count, matched word positions and matching benchmark item ids."""

    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - 9, bool(tokenize(text)))):
            item_ids_by_ngram[tokenize(text)[start : start + 10]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    result = {}
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[tokens[start : start + size]]
        result[doc_id] = len(tokens), hit_positions, sorted(map(str, item_ids - {None}))
    return result


def make_benchmark_df(spark, items: list[tuple]):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize("vocabulary", [3, 5000])
def test_overlap_for_full_partial_and_short_items_and_edge_cases(spark, vocabulary):
    rng = Random(1)
    items = [words(rng, size, vocabulary) for size in (7, 9, 10, 11, 25, 40) * 3]
    texts = [
        words(rng, rng.randint(0, 12), vocabulary) + item[start:]
        for item in items
        for start in (0, 1, -9, -10)
    ]
    texts = [rng.choice((" ", ", ", "_")).join(tokens).upper() for tokens in texts]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(items[4] + items[5] + items[4]),
        "Q r",
        "q",
        "r s",
        "äö",
    ]
    items = [
        *enumerate(map(" ".join, items)),
        (100, "q, R"),
        (101, "x"),
        (102, None),
        (103, "..."),
        (104, "ÄÖ"),
    ]
    items += [items[4], (20, items[4][1]), (None, "r s"), (105, "la la la")]
    actual = collect_by_id(
        find_benchmark_overlap(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    for doc_id, (n_words, hit_positions, item_ids) in find_reference_matches(
        dict(enumerate(texts)), items
    ).items():
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )
        assert {
            position for span in row.spans for position in range(*span)
        } == hit_positions


def test_long_text_with_many_disjoint_matches(spark):
    documents = make_documents_df(spark, ["a b c gap " * 60_000])
    row = find_benchmark_overlap(
        documents, make_benchmark_df(spark, [(1, "a b"), (2, "b"), (3, "c")])
    ).first()
    assert (
        row.spans == [(start, start + 3) for start in range(0, 240_000, 4)]
        and row.n_hit == 180_000
    )


def test_drop_contaminated_preserves_clean_rows_and_input_columns(spark):
    documents = make_documents_df(
        spark, [(1, "a b"), (1, "a b"), (2, "b a"), (2, "b a"), (3, None), (None, "c")]
    )
    clean_df = drop_contaminated(documents, make_benchmark_df(spark, [(1, "a b")]))
    assert clean_df.columns == documents.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 2, 3]


def test_empty_tables(spark):
    assert (
        find_benchmark_overlap(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, ["a"]), make_benchmark_df(spark, [])
    )
    assert overlap_df.collect() == [(0, 1, [], [], 0, False)]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, (n_words, hit_positions, item_ids) in find_reference_matches(
            texts, items
        ).items()
    ]
    assert any(row[-1] for row in expected)
    assert sorted(
        queries.benchmark_contamination(spark, sample_dir).collect()
    ) == sorted(expected)
