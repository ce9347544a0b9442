"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a logistic classifier on hashed byte
n-grams. A text is assigned the language whose codeword has the lowest loss, with each bit weighted
by its classifier's reliability for that language (Escalera et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimsieve.llm.batches import SLICE_BYTES, Columns, add_text_columns
from claimsieve.llm.logistic import sigmoid
from claimsieve.llm.sampling import SampleLimit, fit_on_sample
from claimsieve.llm.words import flatten

UNDETERMINED = "und"
TRAINING_SAMPLE_LIMIT = SampleLimit(documents=20_000, text_bytes=8 << 20)

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 18
_STRETCH_BYTES = 2 * SLICE_BYTES
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_OR_SPACE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

_MAX_EXHAUSTIVE_LANGUAGES = 6
_STEPS = 120
_CALIBRATION_STEPS = 8
_SNIPPETS_PER_STEP = 256
_SNIPPET_CHARS = (10, 30, 100, 300)
_LEARNING_RATE = 0.5

# Sorted keys that encode (text index, hash bucket), and the count for each key.
_NgramCounts = tuple[np.ndarray, np.ndarray]


class _NgramMatrix:
    """Sparse matrix of texts by hashed n-grams. Each entry is the square root of a relative frequency."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten(
            pc.binary_join_element_wise(
                " ", pc.utf8_lower(texts).cast(pa.string()), "   ", ""
            )
        )
        sizes = np.diff(offsets)
        key_type = np.uint32 if len(texts) < 1 << 32 - _BUCKET_BITS else np.uint64
        bases = np.arange(len(texts), dtype=key_type) << _BUCKET_BITS
        chunk_counts = (
            _count_ngrams(data, start, offsets, bases)
            for start in range(0, len(data), _STRETCH_BYTES)
        )
        keys, counts = reduce(_merge_counts, chunk_counts)
        counts = counts.astype(np.float32)
        self.row_starts = np.searchsorted(keys, bases)
        self.row_sizes = np.diff(self.row_starts, append=len(keys))
        self.buckets = (keys & (1 << _BUCKET_BITS) - 1).astype(np.intp)
        self.values = np.sqrt(
            counts
            / np.repeat((len(_NGRAM_ORDERS) * sizes).astype(np.float32), self.row_sizes)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return margins of shape (texts, classifiers), given one row of `weights` per classifier."""
        return np.stack(
            [
                np.add.reduceat(row.take(self.buckets) * self.values, self.row_starts)
                for row in weights
            ],
            1,
        )


def _count_ngrams(
    data: bytes, start: int, offsets: np.ndarray, bases: np.ndarray
) -> _NgramCounts:
    """Count the n-grams that begin in the chunk at `start`. Text `t` begins at `offsets[t]`."""
    size = min(_STRETCH_BYTES, len(data) - start)
    chunk = data[start : start + size + 3].translate(_LETTER_OR_SPACE_TABLE) + b"   "
    four_grams = np.ndarray(size, "<u4", chunk, strides=1).copy()
    # N-grams that start in a text's trailing padding must not extend into the next text.
    tail_indices = np.concatenate([offsets[1:] - 1, offsets[1:] - 2]) - start
    four_grams[tail_indices[(tail_indices >= 0) & (tail_indices < size)]] = (
        int.from_bytes(b"    ")
    )
    base_per_byte = np.repeat(bases, np.diff(np.clip(offsets - start, 0, size)))
    ngrams = (four_grams & np.uint32((1 << 8 * order) - 1) for order in _NGRAM_ORDERS)
    keys = np.sort(
        np.concatenate(
            [
                base_per_byte | ngram * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS
                for ngram in ngrams
            ]
        )
    )
    run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _merge_counts(one: _NgramCounts, other: _NgramCounts) -> _NgramCounts:
    keys, counts = map(np.concatenate, zip(one, other))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts)


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier.

    `codewords` (+1 or -1) and `reliability` have shape (languages, bits); `weights` has shape (bits, n-gram buckets).
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (texts, languages) that decrease with a codeword's weighted logistic loss."""
        weights = {bit: self.reliability * (self.codewords == bit) for bit in (1, -1)}
        losses = sum(
            np.logaddexp(0, -bit * margins) @ weight.T
            for bit, weight in weights.items()
        )
        likelihoods = np.exp(
            (losses.min(axis=1, keepdims=True) - losses) * margins.shape[1]
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def train_language_model(
    documents: DataFrame, limit: SampleLimit = TRAINING_SAMPLE_LIMIT
) -> LanguageModel:
    """Fit the bit classifiers on a language-balanced sample of the documents with a `lang`, capped at `limit`."""
    return fit_on_sample(
        fit_code, documents, documents.selectExpr("doc_id", "lang AS label"), limit
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, least_lead: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `ambiguous` to every row, based on the full text.

    A text is ambiguous if the top two probabilities differ by less than `least_lead`. Ties are broken
    by language name. Null texts and texts without letters are labeled `und`, scored 0 and marked
    ambiguous, as are all texts if the model had no training data. Duplicate rows get identical results.
    Existing columns with one of the three output names are replaced; all others are preserved. Empty
    input returns an empty result.

    Long texts are processed in chunks, so a task's memory use is only a few times the text size.
    """
    predict = partial(_predict, model=model, least_lead=least_lead)
    return add_text_columns(
        documents, predict, "lang_pred string, score double, ambiguous boolean"
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a small number of languages, or else pick the best-separated random code."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(1 << n_languages - 1, 2))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], n_languages)[:, None], 6 * n_languages.bit_length()
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_code(sample: pa.Table) -> LanguageModel:
    """Fit a model on a table with `text` and `label` columns."""
    languages = sorted(sample["label"].unique().to_pylist()) or [UNDETERMINED]
    codewords = build_codewords(len(languages))
    weights = np.zeros((codewords.shape[1], 1 << _BUCKET_BITS), np.float32)
    correct_counts = np.ones(codewords.shape)
    if len(languages) > 1:
        batches = _iter_snippet_batches(sample, languages)
        squared_grad_sums = np.full_like(weights, 1e-3)
        for ngrams, labels in islice(batches, _STEPS):
            errors = (codewords[labels] > 0) - sigmoid(ngrams.margins(weights))
            buckets, inverse = np.unique(ngrams.buckets, return_inverse=True)
            for bit, bit_errors in enumerate(errors.T):
                gradient = np.bincount(
                    inverse, np.repeat(bit_errors, ngrams.row_sizes) * ngrams.values
                )
                squared_grad_sums[bit, buckets] += gradient**2
                weights[bit, buckets] += (
                    _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[bit, buckets])
                )
        for ngrams, labels in islice(batches, _CALIBRATION_STEPS):
            np.add.at(
                correct_counts, labels, ngrams.margins(weights) * codewords[labels] > 0
            )
    return LanguageModel(
        languages,
        codewords,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def _iter_snippet_batches(
    sample: pa.Table, languages: list[str]
) -> Iterator[tuple[_NgramMatrix, np.ndarray]]:
    """Yield batches of snippets and their language indices indefinitely.

    Snippets are kept short because short texts are the hardest to classify.
    """
    rng = np.random.default_rng(0)
    corpora = [
        " ".join(sample.filter(pc.field("label") == language)["text"].to_pylist())
        for language in languages
    ]
    labels = np.resize(
        np.arange(len(languages)), max(_SNIPPETS_PER_STEP, 8 * len(languages))
    )
    while True:
        sizes = rng.choice(_SNIPPET_CHARS, len(labels))
        starts = rng.integers(
            np.maximum([len(corpora[label]) for label in labels] - sizes, 0) + 1
        )
        snippets = [
            corpora[label][start : start + size]
            for label, start, size in zip(labels, starts, sizes)
        ]
        yield _NgramMatrix(pa.array(snippets)), labels


def _predict(texts: pa.Array, model: LanguageModel, least_lead: float) -> Columns:
    probabilities = model.decode(_NgramMatrix(texts).margins(model.weights))
    predictions = np.array(model.languages, object)[probabilities.argmax(axis=1)]
    predictions[[not any(map(str.isalpha, text)) for text in texts.to_pylist()]] = (
        UNDETERMINED
    )
    probabilities[predictions == UNDETERMINED] = 0
    second_best, best = np.sort(np.pad(probabilities, ((0, 0), (1, 0))), axis=1)[
        :, -2:
    ].T
    return {
        "lang_pred": predictions,
        "score": best,
        "ambiguous": best - second_best < least_lead,
    }
