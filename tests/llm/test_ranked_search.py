"""Test ranked search against exhaustive document scoring."""

import re
from collections import Counter, defaultdict
from math import floor, log
from random import Random

import numpy as np
import pytest

from claimsieve.llm import queries
from claimsieve.llm.batches import counts_to_offsets
from claimsieve.llm.impact_index import DOC_TABLE_TERM, build_index
from claimsieve.llm.ranked_search import Shard, find_top_k_documents, search
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
    words,
)


def make_items_df(spark, rows: list[tuple]):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "item_id string, text string")
    )


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_reference_ranking(
    documents: list[tuple], items: list[tuple], k: int
) -> list[tuple]:
    corpus = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in documents
        if doc_id is not None and tokenize(text)
    ]
    total_tokens = sum(tf.total() for _, tf in corpus)
    doc_freqs = Counter(term for _, tf in corpus for term in tf)
    idf = {
        term: floor(1000 * log((2 * len(corpus) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    terms_by_item, ranking = defaultdict(set), []
    for item_id, text in items:
        terms_by_item[item_id].update(tokenize(text) if item_id is not None else ())

    def score_document(tf: Counter, query_terms: set) -> int:
        length_norm = 50 + 50 * tf.total() * len(corpus) // total_tokens
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 20 * length_norm))
            for term in query_terms & tf.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            (-score_document(tf, query_terms), doc_id) for doc_id, tf in corpus
        )[:k]
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
            if neg_score
        ]
    return sorted(ranking)


def run_nra_top_k(
    impacts: np.ndarray, min_impacts: np.ndarray, weights: np.ndarray, k: int
):
    """Run No Random Access (NRA) top-k search on a term-by-document impact matrix, where 0 means no posting."""
    posting_lists = [np.argsort(-row)[: np.count_nonzero(row)] for row in impacts]
    offsets = counts_to_offsets([len(docs) for docs in posting_lists])
    shard = Shard(
        np.concatenate(posting_lists),
        np.concatenate([row[docs] for row, docs in zip(impacts, posting_lists)]),
        min_impacts,
    )
    return find_top_k_documents(shard, offsets[:-1], offsets[1:], weights, k)


@pytest.mark.parametrize("k", [1, 5, 500])
def test_nra_returns_exact_top_k_documents_tie_order_and_scores(k):
    for rng in map(np.random.default_rng, range(200)):
        min_impacts = rng.integers(1, 4, 300)
        weights = rng.integers(1, 4, 5)
        impacts = (min_impacts + rng.integers(0, 3, (5, 300))) * (
            rng.random((5, 300)) < rng.random((5, 1)) + 0.02
        )
        scores = weights @ impacts
        expected = [
            doc for doc in np.argsort(-scores, kind="stable")[:k] if scores[doc]
        ]
        result = run_nra_top_k(impacts, min_impacts, weights, k)
        assert list(result.docs) == expected and list(result.scores) == list(
            scores[expected]
        )


def test_nra_terminates_early_even_when_top_document_lacks_a_term():
    min_impacts = np.arange(100_000, 0, -1)
    impacts = np.stack(
        [
            min_impacts * (np.arange(100_000) < 5),
            min_impacts * (np.arange(100_000) != 2),
        ]
    )
    result = run_nra_top_k(impacts, min_impacts, np.array([50, 1]), k=5)
    assert list(result.docs) == [0, 1, 3, 4, 2] and result.n_read < 50


@pytest.mark.parametrize(
    ("shard_postings", "block_terms"),
    [(1 << 22, 1 << 16), (1, 20)],
    ids=["whole", "divided"],
)
def test_ranking_of_edge_cases_and_ties_is_independent_of_partitioning(
    spark, shard_postings, block_terms
):
    rng = Random(1)
    texts = [
        " ".join(["all", *words(rng, rng.randint(1, 1500), 300)]) for _ in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, "Ä-ä_X1@x1`É", *["all tied w7"] * 60]
    documents = [*enumerate(texts), (7, texts[7]), (8, "x"), (None, "x x x")]
    rng.shuffle(documents)
    query_texts = [
        *EDGE_CASE_TEXTS,
        "TIED tied",
        "all",
        "ä X1",
        "unheard",
        *(" ".join(words(rng, 9, 300)) for _ in range(9)),
    ]
    items = [
        *((f"q{i}", text) for i, text in enumerate(query_texts)),
        ("q3", "la"),
        ("q3", "x"),
        (None, "x"),
    ]
    index_df = build_index(
        make_documents_df(spark, documents).coalesce(1), shard_postings=shard_postings
    )
    assert (index_df.where(index_df.term == DOC_TABLE_TERM).count() > 1) == (
        shard_postings == 1
    )
    result_df = search(index_df, make_items_df(spark, items), 10, block_terms)
    assert sorted(result_df.collect()) == compute_reference_ranking(
        documents, items, 10
    )


def test_term_in_every_document_has_zero_weight(spark):
    index_df = build_index(
        make_documents_df(spark, ["common"] * 1200 + ["common rare"])
    )
    result_df = search(
        index_df, make_items_df(spark, [("a", "common"), ("b", "common rare")]), 5
    )
    assert [row[:3] for row in result_df.collect()] == [("b", 1, 1200)]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [("a", "x")]), ([None, "!"], [("a", "x")]), (["x"], [])]
)
def test_empty_index_or_query_set_returns_no_results(spark, texts, items):
    assert (
        search(
            build_index(make_documents_df(spark, texts)), make_items_df(spark, items), 5
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    documents_df, items_df = (
        queries.read_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    ranked_df = queries.ranked_documents(spark, sample_dir)
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(ranked_df.collect()) == compute_reference_ranking(
        documents_df.select("doc_id", "text").collect(), items_df.collect(), 50
    )
