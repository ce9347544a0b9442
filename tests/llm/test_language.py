"""Test language identification on held-out documents and its error-correcting output codes."""

import re
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import queries
from claimsieve.llm.language import (
    LanguageModel,
    _predict,
    build_codewords,
    fit_code,
    identify_languages,
    train_language_model,
)
from claimsieve.llm.sampling import held_out
from tests.llm.corpus import collect_by_id, make_documents_df, add_conflicting_columns

# Alphabets of the synthetic test languages.
ALPHABETS = {
    "aa": "abcde",
    "bb": "defgh",
    "cc": "ghijk",
    "dd": "lmnoe",
    "el": "αβγδε",
    "ff": "pqrsa",
    "zh": "山川日月火",
}


def generate_text(rng: Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=rng.randint(2, 6)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    rng, languages = Random(1), list(ALPHABETS) * 10
    return fit_code(
        pa.table(
            {
                "text": [generate_text(rng, language, 100) for language in languages],
                "label": languages,
            }
        )
    )


@pytest.mark.parametrize("n_languages", [4, 6, 7, 40])
def test_corrects_any_single_bit_error(n_languages):
    codewords = build_codewords(n_languages)
    decoder = LanguageModel(
        [], codewords, np.full(codewords.shape, 1 / codewords.shape[1]), np.empty(0)
    )
    for index, codeword in enumerate(codewords):
        assert (
            decoder.decode(3.0 * codeword * (1 - 2 * np.eye(len(codeword)))).argmax(
                axis=1
            )
            == index
        ).all()


def test_identifies_synthetic_languages_from_full_text(spark, model):
    rng = Random(2)
    texts = [generate_text(rng, language, 12).upper() for language in ALPHABETS]
    texts.append(
        generate_text(rng, "aa", 2000) + " " + generate_text(rng, "cc", 60_000)
    )
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(len(texts))] == [
        *ALPHABETS,
        "cc",
    ]
    assert all(
        0.9 < row.score <= 1 and not row.ambiguous for row in predictions.values()
    )


def compute_reference_prediction(model: LanguageModel, text: str) -> tuple[str, float]:
    """Predict the language and score from hashed byte n-gram counts, using loss-weighted codeword decoding."""
    data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()}   ".encode())
    ngrams = [
        (data + b"   ")[start : start + order]
        for order in (2, 3, 4)
        for start in range(len(data))
    ]
    bucket_counts = Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 14 for ngram in ngrams
    )
    margins = sum(
        model.weights[:, bucket] * (count / len(ngrams)) ** 0.5
        for bucket, count in bucket_counts.items()
    )
    losses = [
        bit_weights @ np.log1p(np.exp(-codeword * margins))
        for codeword, bit_weights in zip(model.codewords, model.reliability)
    ]
    likelihoods = np.exp(-len(margins) * np.array(losses))
    return model.languages[np.argmin(losses)], likelihoods.max() / likelihoods.sum()


def test_predictions_match_reference(spark, model):
    rng = Random(3)
    texts = [
        ", ".join(
            generate_text(rng, lang, 2).title()
            for lang in rng.sample(list(ALPHABETS), 2)
        )
        for _ in range(60)
    ]
    for row in identify_languages(make_documents_df(spark, texts), model).collect():
        language, score = compute_reference_prediction(model, row.text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-4))


@pytest.mark.parametrize("stretch_bytes", [1, 7, 200])
def test_predictions_are_independent_of_chunk_size(model, monkeypatch, stretch_bytes):
    rng = Random(5)
    texts = pa.array(
        [
            "",
            "a",
            *[
                generate_text(rng, lang, 2) + generate_text(rng, "bb", 2)
                for lang in ALPHABETS
            ],
            "12",
        ]
    )
    expected = _predict(texts, model, 0.5)
    monkeypatch.setattr("claimsieve.llm.language._STRETCH_BYTES", stretch_bytes)
    np.testing.assert_equal(_predict(texts, model, 0.5), expected)


def test_ties_are_broken_by_language_name(spark, model):
    zero_weight_model = LanguageModel(
        ["aa", "bb"],
        build_codewords(2),
        np.ones((2, 1)),
        np.zeros_like(model.weights[:1]),
    )
    for tied_model in (
        zero_weight_model,
        replace(zero_weight_model, codewords=-zero_weight_model.codewords),
    ):
        prediction = identify_languages(
            make_documents_df(spark, ["abc"]), tied_model
        ).first()
        assert (prediction.lang_pred, prediction.score, prediction.ambiguous) == (
            "aa",
            0.5,
            True,
        )


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    documents = queries.read_table(spark, sample_dir, "documents")
    relabelled = documents.withColumn(
        "lang", F.when(held_out(), "xx").otherwise(F.col("lang"))
    )
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        collect_by_id(queries.document_languages(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert before == after


def test_non_alphabetic_texts_and_unknown_scripts_are_ambiguous(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, "12 + 3 😀 €"), (3, "שלום")]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert all(row.ambiguous for row in predictions)
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [
        ("und", 0)
    ] * 4 and predictions[4].lang_pred in ALPHABETS


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], "und"),
        ([(1, "abc", None), (2, None, "en")], "und"),
        ([(1, "a", "en")], "en"),
    ],
)
def test_empty_or_minimal_training_data(spark, rows, expected):
    trained_model = train_language_model(
        add_conflicting_columns(
            spark.createDataFrame(rows, "doc_id long, text string, lang string")
        )
    )
    assert (
        identify_languages(make_documents_df(spark, ["abc"]), trained_model)
        .first()
        .lang_pred
        == expected
    )


def test_empty_table(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    documents = queries.read_table(spark, sample_dir, "documents")
    predictions = queries.document_languages(spark, sample_dir).join(
        documents, "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang
                for row in predictions.where("held_out").collect()
            ]
        )
        > 0.97
    )
