"""Test the CRF against an enumeration of all tag sequences, and evaluate the tagger on held-out documents."""

import os
from itertools import groupby, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import queries, toxicity
from claimsieve.llm.chain_crf import ChainCrf, TokenSequences
from claimsieve.llm.sampling import SampleLimit, held_out, sample_balanced_by_label
from claimsieve.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, words

# Insults made up for the test.
INSULTS = ("blorg", "zankleface", "zanklehead", "zanklebag", "zankleling")


def make_labels_df(spark, labels: list):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")


def compute_reference_marginals(crf: ChainCrf, features: np.ndarray) -> np.ndarray:
    tag_sequences = np.array(list(product((0, 1), repeat=features.shape[1])))
    emission_scores = tag_sequences @ (crf.weights[features].sum(axis=0) + crf.bias)
    likelihoods = np.exp(
        emission_scores
        + crf.transition * (tag_sequences[:, 1:] & tag_sequences[:, :-1]).sum(axis=1)
    )
    return likelihoods @ tag_sequences / likelihoods.sum()


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    texts = []
    labels = [int(i % 5 == 0) for i in range(500)]
    for is_toxic in labels:
        tokens = words(rng, rng.choice((20, 60, 400)), vocabulary=500)
        for _ in range(rng.randint(1, 3) * is_toxic):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        texts.append(" ".join(tokens))
    return train_toxicity(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS),
        make_labels_df(spark, [*labels, 1, 0, 0, None, 0]),
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(0, 2, 50), bias=-1.0, transition=2.5)
    lengths = rng.integers(1, 9, 60)
    sequences = [rng.integers(50, size=(2, length)) for length in lengths]
    expected = np.concatenate(
        [compute_reference_marginals(crf, features) for features in sequences]
    )
    is_sequence_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    np.testing.assert_allclose(
        crf.marginals(TokenSequences(np.hstack(sequences), is_sequence_start)), expected
    )


def test_scores_and_spans_match_brute_force_enumeration(spark, tagger):
    rng = Random(3)
    texts = [
        " ".join(rng.choices([*INSULTS, *words(rng, 12, 500)], k=rng.randint(1, 10)))
        for _ in range(80)
    ]
    for row in score_toxicity(make_documents_df(spark, texts), tagger).collect():
        marginals = compute_reference_marginals(
            tagger.field,
            toxicity._build_sequences(
                toxicity._split_words(pa.array([row.text]))
            ).features,
        )
        sum_of_squares = (marginals**2).sum()
        doc_features = [
            1,
            -np.log(1.001 - marginals.max()),
            np.log1p(sum_of_squares),
            np.log1p(100 * sum_of_squares / (len(marginals) + 50)),
        ]
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-(doc_features @ tagger.aggregation))), abs=1e-4
        )
        runs = groupby(zip(row.text.split(), marginals), lambda token: token[1] >= 0.3)
        toxic_phrases = [
            " ".join(word for word, _ in run) for is_toxic, run in runs if is_toxic
        ]
        assert [
            row.text[span.start : span.end] for span in row.toxic_spans
        ] == toxic_phrases


@pytest.mark.parametrize("stretch_bytes", [1, 40, 700])
def test_tagging_is_independent_of_chunk_size(monkeypatch, stretch_bytes):
    crf = ChainCrf(
        np.random.default_rng(4).normal(0, 1, 1 << 21).astype(np.float32),
        bias=-2.0,
        transition=2.5,
    )
    tagger = toxicity.ToxicityTagger(crf, np.array([-2.0, 0.1, 0.2, 0.1]))
    rng = Random(4)
    fragments = [*words(rng, 20), "Ärger", "İ😀", " ", " ", " ", ", ", "\n", "." * 90]
    texts = ["".join(rng.choices(fragments, k=size)) for size in (400, 0, 3, 250, 1)]
    texts = pa.array([*texts, "!" * 900, "a" * 900])
    expected = toxicity.tag_texts(texts, tagger, 0.3)
    monkeypatch.setattr(toxicity, "_STRETCH_BYTES", stretch_bytes)
    chunked = toxicity.tag_texts(texts, tagger, 0.3)
    np.testing.assert_allclose(chunked["score"], expected["score"])
    assert (
        chunked["toxic_spans"].offsets == expected["toxic_spans"].offsets
        and len(expected["toxic_spans"].values) > 10
    )
    assert chunked["toxic_spans"].values.to_pylist() == list(
        map(pytest.approx, expected["toxic_spans"].values.to_pylist())
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    documents_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_df = labels_df.withColumn(
        "toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        collect_by_id(queries.toxicity_scores(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert before == after


def test_spans_use_code_point_offsets_and_cover_unseen_word_forms(spark, tagger):
    texts = [
        "é😀 w1 BLORG, zankleface! w2 w3 zanklenose",
        "w1 " * 20_000 + "blorg w2 zanklebag",
    ]
    rows_by_id = collect_by_id(score_toxicity(make_documents_df(spark, texts), tagger))
    toxic_phrases = [
        [texts[i][span.start : span.end] for span in rows_by_id[i].toxic_spans]
        for i in range(2)
    ]
    assert toxic_phrases == [
        ["BLORG, zankleface", "zanklenose"],
        ["blorg", "zanklebag"],
    ]
    assert [rows_by_id[i].predicted for i in range(2)] == [1, 1]


def test_keeps_edge_case_and_long_non_toxic_texts(spark, tagger):
    non_toxic_text = " ".join(words(Random(2), 50_000, vocabulary=500))
    documents_df = make_documents_df(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, non_toxic_text]),
            (None, "w1"),
            (0, None),
            (99, "blorg zanklebag"),
        ],
    )
    scored_rows = score_toxicity(documents_df, tagger).collect()
    assert all(row.score == 0 for row in scored_rows if not (row.text or "").strip())
    filtered_df = drop_toxic(documents_df, tagger)
    assert filtered_df.columns == documents_df.columns
    assert [row.score for row in filtered_df.collect()] == ["mine"] * (
        len(scored_rows) - 1
    )


@pytest.mark.parametrize("labels", [[], [0, 0], [1, None]])
def test_keeps_all_documents_when_labels_are_empty_or_single_class(spark, labels):
    documents_df = make_documents_df(spark, ["blorg w1", "w2"])
    assert (
        drop_toxic(
            documents_df, train_toxicity(documents_df, make_labels_df(spark, labels))
        ).count()
        == 2
    )


def test_empty_table(spark, tagger):
    assert score_toxicity(make_documents_df(spark, []), tagger).collect() == []


def test_training_sample_is_bounded_balanced_and_deduplicated(spark):
    documents_df = make_documents_df(
        spark, [f"{i:09}" for i in range(2000)] + ["copy"] * 1000
    )
    labels_df = documents_df.selectExpr("doc_id", "doc_id < 200 AS label")
    sample = (
        sample_balanced_by_label(
            documents_df, labels_df, SampleLimit(documents=1000, text_bytes=1800)
        )
        .toArrow()
        .to_pydict()
    )
    assert 1790 < sum(map(len, sample["text"])) <= 1800 and len(
        set(sample["text"])
    ) == len(sample["text"])
    assert 0.4 < np.mean(sample["label"]) < 0.6


def test_query_precision_and_recall_on_held_out_documents(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, is_toxic = np.array(
        scored_df.where("held_out").select("predicted", "toxic").collect(), bool
    ).T
    assert is_toxic[predicted].mean() > 0.95 and predicted[is_toxic].mean() > 0.9
