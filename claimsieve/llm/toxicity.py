"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF).

The CRF trains on token labels, but only document labels are available. Token labels are therefore
derived first: a token in a toxic document is labelled toxic if it matches a cue, a word or stem that
occurs in toxic documents and rarely in clean ones. There is no built-in word list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.batches import (
    SLICE_BYTES,
    Columns,
    add_text_columns,
    to_list_array,
    iter_slices,
    to_struct_array,
)
from claimsieve.llm.chain_crf import ChainCrf, TokenSequences
from claimsieve.llm.logistic import fit_logistic, sigmoid
from claimsieve.llm.sampling import SampleLimit, fit_on_sample
from claimsieve.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, mix64

TRAINING_SAMPLE_LIMIT = SampleLimit(documents=20_000, text_bytes=8 << 20)

_FEATURE_BITS, _WEIGHT_BITS = 31, 21
_STEM_BYTES = (3, 4, 5, 6)
# The first rows of a feature matrix describe the token itself: the word and its stems.
_N_WORD_FEATURES = 1 + len(_STEM_BYTES)
_NO_WORD = 1

# Cue selection thresholds: minimum lift (toxic vs. clean frequency) and log-odds against chance.
_CUE_LIFT = 15
_SURE_EVIDENCE, _WEAK_EVIDENCE = 15.0, 8.0
_MIN_ODDS = 0.08
_MAX_CUE_SEARCHES = 40
_EXPLAINING_TOKENS = 2

_STEPS = 300
_CHAINS_PER_STEP = 256
_CHAIN_TOKENS = 16

# Longer texts are tagged in chunks of about this size, split at word boundaries.
_STRETCH_BYTES = 2 * SLICE_BYTES
_WORD_BOUNDARY = re.compile(rb"[^0-9A-Za-z\x80-\xff]|\Z")


class _TextChunk(NamedTuple):
    """A batch of texts or a chunk of one long text, with its starting text, token and code point offsets."""

    words: TokenizedTexts
    marginals: np.ndarray
    text: int = 0
    token: int = 0
    code_point: int = 0


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF token tagger and the logistic regression weights that turn its marginals into a document score."""

    field: ChainCrf
    aggregation: np.ndarray


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
) -> ToxicityTagger:
    """Fit a tagger on the documents that have a row in `labels` (doc_id, toxic), up to `sample_limit`.

    Null labels are ignored. If the sample lacks toxic or clean examples, the tagger detects nothing.
    """
    return fit_on_sample(
        fit_tagger,
        documents,
        labels.selectExpr("doc_id", "toxic > 0 AS label"),
        sample_limit,
    )


def score_toxicity(
    documents: DataFrame, tagger: ToxicityTagger, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, `predicted` (1 if `score >= threshold`) and `toxic_spans` to every row.

    Each text is tagged as one sequence and scored from the maximum, total and density of its marginals.
    A span is a run of tokens with marginals of at least `threshold`. It has `start` and `end` (exclusive)
    in code points and its maximum `probability`. Long sequences are processed in chunks with the same
    result, so a task's memory use is only a few times the size of its text.

    Null texts and texts without words score 0. Only `text` is read, so duplicate rows get identical results.
    Existing columns are preserved unless they share an output column's name. Empty input gives empty output.
    """
    schema = "score double, toxic_spans array<struct<start:long,end:long,probability:double>>"
    scored_df = add_text_columns(
        documents, partial(tag_texts, tagger=tagger, threshold=threshold), schema
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, tagger: ToxicityTagger, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of `documents` that score below `threshold`, preserving the input schema."""
    scored_df = score_toxicity(
        documents.select("text", F.struct("*").alias("row")), tagger, threshold
    )
    return scored_df.where("predicted = 0").select("row.*")


def fit_tagger(sample: pa.Table) -> ToxicityTagger:
    """Fit the CRF and then the aggregation weights on a table of `text` and boolean `label`."""
    crf = ChainCrf(np.zeros(1 << _WEIGHT_BITS, np.float32))
    untrained = ToxicityTagger(crf, np.array([crf.bias, 0, 0, 0]))
    if len(sample["label"].unique()) < 2:
        return untrained

    def tokenize_slices() -> Iterator[TokenizedTexts]:
        return (
            _split_words(batch_slice["text"])
            for batch in sample.to_batches()
            for batch_slice in iter_slices(batch)
        )

    features, counts = (
        np.hstack(arrays)
        for arrays in zip(
            *((_extract_features(words), words.counts) for words in tokenize_slices())
        )
    )
    text_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    labels = sample["label"].to_numpy()
    token_labels = _label_tokens(features, text_indices, labels[text_indices])
    if not token_labels.any():
        return untrained
    crf.fit(_iter_training_batches(features, text_indices, token_labels))
    score_features = _build_score_features(
        *np.hstack(
            [
                _aggregate_marginals(words, crf.marginals(_build_sequences(words)))
                for words in tokenize_slices()
            ]
        )
    )
    return ToxicityTagger(crf, fit_logistic(score_features, labels))


def tag_texts(texts: pa.Array, tagger: ToxicityTagger, threshold: float) -> Columns:
    """Compute the `score` and `toxic_spans` of each text."""
    counts, peaks, totals = np.zeros((3, len(texts)))
    tagged = []
    for chunk in _parts(texts, tagger.field):
        count, peak, total = _aggregate_marginals(chunk.words, chunk.marginals)
        rows = slice(chunk.text, chunk.text + len(count))
        counts[rows], peaks[rows], totals[rows] = (
            counts[rows] + count,
            np.maximum(peaks[rows], peak),
            totals[rows] + total,
        )
        tagged.append(_select_tagged_tokens(chunk, threshold))
    sort_order = np.argsort(
        np.concatenate([text_indices for text_indices, *_ in tagged]), kind="stable"
    )
    text_indices, token_indices, starts, ends, marginals = (
        np.concatenate(column)[sort_order] for column in zip(*tagged)
    )

    is_span_start = (np.diff(token_indices, prepend=-2) != 1) | (
        np.diff(text_indices, prepend=-1) != 0
    )
    max_marginals = np.maximum.reduceat(marginals, np.flatnonzero(is_span_start))
    spans = to_struct_array(
        start=starts[is_span_start],
        end=ends[np.roll(is_span_start, -1)],
        probability=max_marginals,
    )
    return {
        "score": sigmoid(
            _build_score_features(counts, peaks, totals) @ tagger.aggregation
        )
        * (counts > 0),
        "toxic_spans": to_list_array(
            np.bincount(text_indices[is_span_start], minlength=len(texts)), spans
        ),
    }


def _parts(texts: pa.Array, crf: ChainCrf) -> Iterator[_TextChunk]:
    """Yield all short texts as one batch, then each long text chunk by chunk."""
    is_long = pc.greater(pc.binary_length(texts), _STRETCH_BYTES)
    words = _split_words(pc.if_else(is_long, "", texts))
    yield _TextChunk(words, crf.marginals(_build_sequences(words)))
    for text_index in pc.indices_nonzero(is_long).to_pylist():
        yield from _chunk_long_text(
            memoryview(texts[text_index].as_buffer()), text_index, crf
        )


def _chunk_long_text(
    text: memoryview, text_index: int, crf: ChainCrf
) -> Iterator[_TextChunk]:
    def as_array(chunk: memoryview) -> pa.Array:
        return pa.array([bytes(chunk)], pa.string())

    chunks = []
    chunk_offsets = []
    first_words = []
    last_words = []
    start = token_offset = code_point_offset = 0
    while start < len(text):
        chunk = text[start : _WORD_BOUNDARY.search(text, start + _STRETCH_BYTES).end()]
        if len(words := _split_words(as_array(chunk))):
            chunks.append(chunk)
            chunk_offsets.append((token_offset, code_point_offset))
            first_words.append(words.hashes[0])
            last_words.append(words.hashes[-1])
        start = start + len(chunk)
        token_offset = token_offset + len(words)
        code_point_offset += pc.utf8_length(as_array(chunk))[0].as_py()
    context_hashes = list(zip([_NO_WORD, *last_words], [*first_words[1:], _NO_WORD]))

    def get_chunk_features(index: int) -> np.ndarray:
        return _build_sequences(
            _split_words(as_array(chunks[index])), context_hashes[index]
        ).features

    for chunk, offsets, marginals in zip(
        chunks, chunk_offsets, crf.marginals_along(get_chunk_features, len(chunks))
    ):
        yield _TextChunk(_split_words(as_array(chunk)), marginals, text_index, *offsets)


def _select_tagged_tokens(part: _TextChunk, threshold: float) -> tuple[np.ndarray, ...]:
    """Return the text index, token index, start, end and marginal of each token at or above `threshold`."""
    indices = np.flatnonzero(part.marginals >= threshold)
    starts, ends = np.add(
        part.words.code_point_ranges(indices, indices), part.code_point
    )
    return (
        part.words.owners[indices] + part.text,
        indices + part.token,
        starts,
        ends,
        part.marginals[indices],
    )


def _aggregate_marginals(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return three rows: each text's token count, maximum marginal and sum of squared marginals.

    Squaring keeps low background probabilities from accumulating over a long text.
    """
    peaks = np.zeros(len(words.counts))
    peaks[words.counts > 0] = np.maximum.reduceat(
        marginals, words.firsts[words.counts > 0]
    )
    return np.stack(
        [words.counts, peaks, np.bincount(words.owners, marginals**2, len(peaks))]
    )


def _build_score_features(
    counts: np.ndarray, peaks: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Build per-text features: an intercept and the log-scaled maximum, total and density of the marginals."""
    densities = 100 * totals / (counts + 50)
    return np.column_stack(
        [
            np.ones_like(peaks),
            -np.log(1.001 - peaks),
            np.log1p(totals),
            np.log1p(densities),
        ]
    )


def _build_sequences(
    words: TokenizedTexts, context_hashes: tuple[int, int] = (_NO_WORD, _NO_WORD)
) -> TokenSequences:
    return TokenSequences(
        _extract_features(words, context_hashes) >> _FEATURE_BITS - _WEIGHT_BITS,
        np.diff(words.owners, prepend=-1) != 0,
    )


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)


def _extract_features(
    words: TokenizedTexts, context_hashes: tuple[int, int] = (_NO_WORD, _NO_WORD)
) -> np.ndarray:
    """Return one row of hashed features for the word, each stem, the previous word and the next word.

    For a chunk of a longer text, `context_hashes` holds the hashes of the words just before and after it.
    """
    prefixes = words.load(words.starts, words.lengths)
    prev_hashes = np.roll(words.hashes, 1)
    next_hashes = np.roll(words.hashes, -1)
    has_words = words.counts > 0
    (
        prev_hashes[words.firsts[has_words]],
        next_hashes[(words.firsts + words.counts - 1)[has_words]],
    ) = context_hashes
    values = [
        words.hashes,
        *[prefixes & np.uint64((1 << 8 * size) - 1) for size in _STEM_BYTES],
        prev_hashes,
        next_hashes,
    ]
    multipliers = mix64(np.arange(1, len(values) + 1, dtype=np.uint64)) | 1
    return np.stack(
        [
            (value * multiplier >> 64 - _FEATURE_BITS).astype(np.int32)
            for value, multiplier in zip(values, multipliers)
        ]
    )


def _label_tokens(
    features: np.ndarray, text_indices: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Label a token as toxic if it is in a toxic text and matches a cue.

    All high-confidence cues are selected. A weaker cue is selected only if it scores best on the toxic texts
    that still have too few labelled tokens, which excludes words that merely co-occur with a real cue.
    """
    word_features = features[:_N_WORD_FEATURES]
    has_new_context = _is_new_context(features, in_toxic_text)
    clean_features = np.sort(word_features[:, has_new_context & ~in_toxic_text])
    toxic_indices = np.flatnonzero(in_toxic_text)
    token_labels = np.zeros(len(text_indices), np.bool_)
    remaining = toxic_indices[has_new_context[toxic_indices]]
    for _ in range(_MAX_CUE_SEARCHES):
        remaining_features, remaining_texts = (
            word_features[:, remaining],
            text_indices[remaining],
        )
        candidates, evidence = np.hstack(
            [
                _evidence(row, remaining_features[0], remaining_texts, clean_row)
                for row, clean_row in zip(remaining_features, clean_features)
            ]
        )
        if (max_evidence := evidence.max(initial=0)) < _WEAK_EVIDENCE:
            break
        cues = candidates[evidence >= min(max_evidence, _SURE_EVIDENCE)].astype(
            word_features.dtype
        )
        token_labels[toxic_indices] |= np.any(
            [np.isin(row[toxic_indices], cues) for row in word_features], axis=0
        )
        has_enough_labels = (
            np.bincount(text_indices, token_labels) >= _EXPLAINING_TOKENS
        )
        remaining = remaining[
            ~has_enough_labels[remaining_texts] & ~token_labels[remaining]
        ]
    return token_labels


def _evidence(
    features: np.ndarray,
    words: np.ndarray,
    texts: np.ndarray,
    clean_features: np.ndarray,
) -> np.ndarray:
    """Return two rows: the distinct `features` from toxic texts and each one's log-odds against chance.

    Repeats within a text are weighted sublinearly. Occurrences in `clean_features`, which must be sorted,
    lower the score, and a stem gets no credit for its most frequent word.
    """

    def count_by(group_keys: np.ndarray) -> tuple[np.ndarray, ...]:
        pairs, counts = np.unique(
            features.astype(np.int64) << 32 | group_keys, return_counts=True
        )
        return counts, *np.unique(pairs >> 32, return_index=True)

    counts, candidates, group_starts = count_by(texts)
    totals, support = (
        np.add.reduceat(values, group_starts)
        for values in (counts, 1 + np.log(np.minimum(counts, 8)))
    )
    if not np.array_equal(features, words):
        counts, _, group_starts = count_by(words)
        support *= 1 - np.maximum.reduceat(counts, group_starts) / totals
    odds = max(len(features) / (len(clean_features) + 1), _MIN_ODDS)
    clean_counts = np.searchsorted(
        clean_features, candidates, "right"
    ) - np.searchsorted(clean_features, candidates)
    return np.stack(
        [
            candidates,
            (1 - _CUE_LIFT * odds * clean_counts / totals)
            * support
            * np.log1p(1 / odds),
        ]
    )


def _is_new_context(features: np.ndarray, in_toxic_text: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens whose previous and next words are both new for that word and label.

    Counting only these tokens stops rare words in near-duplicates and repeated lines from looking toxic.
    """
    n_new_neighbours = np.zeros(len(in_toxic_text), np.int8)
    for neighbours in features[_N_WORD_FEATURES:]:
        pairs = (
            features[0].astype(np.int64) << _FEATURE_BITS | neighbours
        ) << 1 | in_toxic_text
        n_new_neighbours[np.unique(pairs, return_index=True)[1]] += 1
    return n_new_neighbours == 2


def _iter_training_batches(
    features: np.ndarray, text_indices: np.ndarray, token_labels: np.ndarray
) -> Iterator[tuple]:
    """Yield mini-batches of short token windows, an eighth of them centred on a toxic token.

    The word and neighbour features of half the tokens are randomised (feature dropout), so the model
    learns to predict from stems alone and recognises unseen forms of a toxic word.
    """
    rng = np.random.default_rng(0)
    toxic_indices = np.flatnonzero(token_labels)
    for _ in range(_STEPS):
        centres = rng.integers(len(token_labels), size=_CHAINS_PER_STEP)
        centres[::8] = rng.choice(toxic_indices, len(centres[::8]))
        indices = (
            centres[:, None] + np.arange(_CHAIN_TOKENS) - _CHAIN_TOKENS // 2
        ).ravel() % len(token_labels)
        is_sequence_start = (np.diff(indices, prepend=-2) != 1) | (
            np.diff(text_indices[indices], prepend=-1) != 0
        )
        batch = features[:, indices] >> _FEATURE_BITS - _WEIGHT_BITS
        dropout_indices = np.ix_(
            [0, -2, -1], np.flatnonzero(rng.random(len(indices)) < 0.5)
        )
        batch[dropout_indices] = rng.integers(
            1 << _WEIGHT_BITS, size=batch[dropout_indices].shape
        )
        yield TokenSequences(batch, is_sequence_start), token_labels[indices]
