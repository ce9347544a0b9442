"""An inverted index with posting lists sorted by impact, the document-dependent part of a BM25 score.

The index is partitioned by document into shards of bounded size, so it is built without a shuffle and
frequent terms do not cause skew. It is a table with one row per `shard` and `term`:

    n_docs     the length of the posting list
    docs       the shard-local indices of the documents that contain the term
    impacts    their impacts, in descending order

Each shard also has a document table row, with the term `DOC_TABLE_TERM`. Its `doc_ids` are in ascending
order, matching the shard-local indices, and its `impacts` are lower bounds on each document's impacts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.batches import (
    Columns,
    select_texts_with_id,
    to_list_array,
    map_partitions,
    map_slices,
    counts_to_offsets,
)
from claimsieve.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from claimsieve.sources.staging import materialize

DOC_TABLE_TERM = ""

_INDEX_SCHEMA = "shard long, term string, n_docs int, docs array<int>, impacts array<int>, doc_ids array<long>"
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IMPACT_SCALE = 1_000_000
_POSTINGS_PER_BATCH = 1 << 15


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_TERM_PATTERN),
        0,
    )


def build_index(
    documents: DataFrame,
    k1_tenths: int = 20,
    b_percent: int = 50,
    shard_postings: int = 1 << 22,
) -> DataFrame:
    """Build a full-text index of `documents` (doc_id, text). The result is only staged; write it out to keep it.

    Impacts are integers, so scores do not depend on summation order. Given N documents with at least one
    term and L term occurrences in total, a term with frequency tf in a document of length n has the impact

        10^9 * tf div (1000 * tf + k1_tenths * m),  where  m = 100 - b_percent + b_percent * n * N div L.

    A shard is flushed after the batch that brings it to `shard_postings` postings. Null and empty texts have
    no terms. Duplicate rows are indexed as separate documents, and rows with a null id are dropped. Other
    columns are ignored, and empty input produces an empty index.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k1_tenths must not be negative, and b_percent must lie between 0 and 100"
        )
    texts = select_texts_with_id(documents)
    corpus_stats = (
        map_slices(texts, _count_terms, "n_documents long, n_terms long")
        .groupBy()
        .sum()
        .first()
    )
    build = partial(
        _build_shards,
        scale=_Bm25Params(k1_tenths, b_percent, *corpus_stats),
        shard_postings=shard_postings,
    )
    return materialize(map_partitions(texts, build, _INDEX_SCHEMA), "impact-index")


@dataclass(frozen=True)
class _Bm25Params:
    k1_tenths: int
    b_percent: int
    n_documents: int
    n_terms: int

    def dampings(self, lengths: np.ndarray) -> np.ndarray:
        # Use Python integers because document length times document count can overflow 64 bits.
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * self.n_documents) // self.n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


class _Postings(NamedTuple):
    """The documents and vocabulary of a batch, with the impact of each (document, term) posting."""

    doc_ids: np.ndarray
    least_impacts: np.ndarray
    vocabulary: pa.Array
    docs: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray


def _count_terms(piece: pa.RecordBatch) -> Columns:
    lengths = TokenizedTexts(piece["text"], ALPHANUMERIC_TABLE).counts
    return {"n_documents": [np.count_nonzero(lengths)], "n_terms": [lengths.sum()]}


def _build_postings(piece: pa.RecordBatch, scale: _Bm25Params) -> _Postings:
    words = TokenizedTexts(pc.ascii_lower(piece["text"]), ALPHANUMERIC_TABLE)
    encoded = words.strings(np.arange(len(words))).dictionary_encode()
    nonempty_rows = np.flatnonzero(words.counts)
    lengths = words.counts[nonempty_rows]
    occurrences = (
        np.repeat(np.arange(len(nonempty_rows)) << 32, lengths)
        | encoded.indices.to_numpy()
    )
    pairs, frequencies = np.unique(occurrences, return_counts=True)
    docs = (pairs >> 32).astype(np.int32)
    terms = pairs.astype(np.int32)
    norms = scale.dampings(lengths)
    min_impacts = _compute_impacts(np.ones_like(norms), norms)
    impacts = _compute_impacts(frequencies, norms[docs])
    return _Postings(
        piece["doc_id"].to_numpy()[nonempty_rows],
        min_impacts,
        encoded.dictionary,
        docs,
        terms,
        impacts,
    )


def _build_shards(
    pieces: Iterator[pa.RecordBatch], scale: _Bm25Params, shard_postings: int
) -> Iterator[Columns]:
    shard_ids = count(TaskContext.get().partitionId() << 32)
    buffer, n_postings = [], 0
    for batch in pieces:
        buffer.append(_build_postings(batch, scale))
        n_postings += len(buffer[-1].docs)
        if n_postings >= max(shard_postings, 1):
            yield from _build_shard(next(shard_ids), buffer)
            buffer, n_postings = [], 0
    if n_postings:
        yield from _build_shard(next(shard_ids), buffer)


def _build_shard(shard_id: int, batches: list[_Postings]) -> Iterator[Columns]:
    """Yield a shard's document table row, followed by its posting lists."""
    doc_ids, min_impacts, vocabularies, docs, terms, impacts = zip(*batches)
    doc_order = np.argsort(np.concatenate(doc_ids))
    yield {
        "shard": [shard_id],
        "term": [DOC_TABLE_TERM],
        "n_docs": [len(doc_order)],
        "docs": [[]],
        "impacts": [np.concatenate(min_impacts)[doc_order]],
        "doc_ids": [np.concatenate(doc_ids)[doc_order]],
    }
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    impacts = np.concatenate(impacts)
    terms = encoded.indices.to_numpy()[_to_global_indices(terms, vocabularies)]
    sizes = np.bincount(terms)
    posting_order = np.argsort(terms * np.int64(_IMPACT_SCALE + 1) - impacts)
    docs = np.argsort(doc_order).astype(np.int32)[_to_global_indices(docs, doc_ids)]
    offsets = counts_to_offsets(sizes)
    batch_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _POSTINGS_PER_BATCH, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(sizes)]):
        posting_indices = posting_order[offsets[start] : offsets[end]]
        yield {
            "shard": np.full(end - start, shard_id),
            "term": encoded.dictionary[start:end],
            "n_docs": sizes[start:end],
            "docs": to_list_array(sizes[start:end], docs[posting_indices]),
            "impacts": to_list_array(sizes[start:end], impacts[posting_indices]),
            "doc_ids": pa.nulls(end - start, pa.list_(pa.int64())),
        }


def _to_global_indices(indices: tuple[np.ndarray, ...], items: tuple) -> np.ndarray:
    """Convert batch-local indices into indices over the concatenated `items` of all batches."""
    return np.concatenate(
        [
            local + offset
            for local, offset in zip(indices, accumulate(map(len, items), initial=0))
        ]
    )


def _compute_impacts(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (_IMPACT_SCALE * 1000 * frequencies // (1000 * frequencies + norms)).astype(
        np.int32
    )
