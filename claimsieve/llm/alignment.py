"""Token alignment between two tokenizers, for transferring labels, masks or predictions across vocabularies.

Each tokenization is an incidence matrix with a row per token and a column per byte of text. The entries
of `A @ B.T` are the **links**: pairs of overlapping tokens, with the number of bytes they share. Token
boundaries common to both tokenizers split a text into **groups**. The same product over the token-group
incidence matrices gives the token pairs that share a group.

All operators take `documents` (doc_id, text) and process whole texts without shuffling them. A text has
no tokens if it is null, empty or does not round-trip exactly through both tokenizers. Duplicate rows
are counted separately, and rows with a null id are dropped. Other columns are ignored, and empty input
gives an empty result. A task needs memory of about 70 times the size of its longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, cached_property, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.batches import (
    Columns,
    select_texts_with_id,
    to_list_array,
    map_partitions,
    map_slices,
    counts_to_offsets,
    to_struct_array,
)
from claimsieve.llm.incidence import SparseEntries, IncidenceMatrix
from claimsieve.llm.tokenizer_pair import TokenizerPair
from claimsieve.llm.words import flatten
from claimsieve.operators.relational import lookup, hint_no_broadcast
from claimsieve.sources.staging import materialize

_SUMMARY_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)
_PAIR_KEY = "shiftleft(bigint(a_id), 32) | b_id AS pair"
_SLICES_PER_AGGREGATION = 64
# Delimiter after each id in serialized groups: within a side, after side A, after a group, and at the end.
_DELIMITERS = _COMMA, _BAR, _SEMICOLON, _END = range(4)
_DELIMITER_STRINGS = (",", "|", ";", "")


def align_tokens(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each document's token ids (`a_ids`, `b_ids`), token groups (`a_groups`, `b_groups`) and `links`.

    A link holds the positions `a` and `b` of two tokens and their overlap in `n_bytes`. All indices are zero-based.
    """
    token_fields = ", ".join(
        f"{name} array<int>" for name in ("a_ids", "b_ids", "a_groups", "b_groups")
    )
    schema_ddl = (
        f"doc_id long, {token_fields}, links array<struct<a:int,b:int,n_bytes:int>>"
    )
    return map_slices(
        select_texts_with_id(documents),
        partial(_align_slice, tokenizers=tokenizers),
        schema_ddl,
    )


def build_group_links(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return a row per A/B token pair in the same group: `doc_id`, positions `a` and `b`, `a_id` and `b_id`.

    Groups have one or two tokens on each side, except where the tokenizers share no boundary over a long span.
    """
    link_fn = partial(_generate_group_links, tokenizers=tokenizers)
    return map_partitions(
        select_texts_with_id(documents),
        link_fn,
        "doc_id long, a int, b int, a_id int, b_id int",
    )


def count_links(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the link `count` per (`a_id`, `b_id`). `is_best` flags each B id's highest count, including ties.

    Each task pre-aggregates its links, so frequent pairs do not skew the shuffle.
    """
    count_fn = partial(_count_partition_links, tokenizers=tokenizers)
    partial_counts = map_partitions(
        select_texts_with_id(documents), count_fn, "pair long, count long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.selectExpr(
        "int(shiftright(pair, 32)) AS a_id", f"int(pair & {2**32 - 1}) AS b_id", "count"
    )
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_alignments(
    documents: DataFrame,
    counts: DataFrame,
    tokenizers: TokenizerPair,
    max_broadcast_pairs: int = 4_000_000,
) -> DataFrame:
    """Score how typical each document's alignment is, using `counts` from `count_links` on this or another corpus.

    Returns `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (the number of links flagged `is_best`),
    `count_sum` (the sum of counts over all links) and `groups_sha256` (the digest of the ids serialized as
    `a1,a2|b1;a3|b2,b3`, or '' if there are no tokens). Pairs missing from `counts` count as 0.

    Up to `max_broadcast_pairs` counts, at 17 bytes each, are broadcast. Larger tables use a shuffle join.
    """
    counts = materialize(
        counts.selectExpr(_PAIR_KEY, "count", "is_best"), "link-counts"
    )
    score_fn = (
        _score_by_broadcast if counts.count() <= max_broadcast_pairs else _score_by_join
    )
    scored_df = score_fn(select_texts_with_id(documents), counts, tokenizers)
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


class _Alignment:
    """Tokens, links and groups for a slice of documents, each indexed across the whole slice."""

    def __init__(self, documents: pa.RecordBatch, tokenizers: TokenizerPair) -> None:
        self.doc_ids = documents["doc_id"]
        self.a, self.b = tokenizers.encode(documents["text"])

    @cached_property
    def links(self) -> SparseEntries:
        return IncidenceMatrix.of_runs(self.a.byte_offsets).times(
            IncidenceMatrix.of_runs(self.b.byte_offsets).transposed()
        )

    @cached_property
    def link_offsets(self) -> np.ndarray:
        return np.searchsorted(self.links.rows, self.a.text_offsets)

    @cached_property
    def groups(self) -> tuple[IncidenceMatrix, ...]:
        """The group-by-token incidence matrix for each tokenizer."""
        boundary_counts = np.zeros(self.a.byte_offsets[-1] + 1, np.int8)
        for side in (self.a, self.b):
            boundary_counts[side.byte_offsets] += 1
        return tuple(
            IncidenceMatrix.of_runs(
                np.flatnonzero(boundary_counts[side.byte_offsets] == 2)
            )
            for side in (self.a, self.b)
        )

    @cached_property
    def group_offsets(self) -> np.ndarray:
        return np.searchsorted(self.groups[0].offsets, self.a.text_offsets)

    def pairs(self) -> np.ndarray:
        """Pack the two token ids of each link into a single int64 key."""
        return (
            self.a.ids[self.links.rows].astype(np.int64) << 32
            | self.b.ids[self.links.columns]
        )

    def shapes(self) -> Columns:
        """Return the per-document summary columns defined by `_SUMMARY_SCHEMA`."""
        return {
            "doc_id": self.doc_ids,
            "n_a": np.diff(self.a.text_offsets),
            "n_b": np.diff(self.b.text_offsets),
            "n_groups": np.diff(self.group_offsets),
            "n_links": np.diff(self.link_offsets),
            "groups_sha256": self._group_digests(),
        }

    def _group_digests(self) -> list[str]:
        a_starts, b_starts = (side.offsets for side in self.groups)
        text_offsets = self.a.text_offsets + self.b.text_offsets
        ids = np.empty(text_offsets[-1], np.int32)
        delimiters = np.full(text_offsets[-1], _COMMA, np.int8)
        ids[self.groups[0].columns + np.repeat(b_starts[:-1], np.diff(a_starts))] = (
            self.a.ids
        )
        ids[self.groups[1].columns + np.repeat(a_starts[1:], np.diff(b_starts))] = (
            self.b.ids
        )
        delimiters[a_starts[1:] + b_starts[:-1] - 1] = _BAR
        delimiters[a_starts[1:] + b_starts[1:] - 1] = _SEMICOLON
        delimiters[text_offsets[text_offsets > 0] - 1] = _END
        serialized, offsets = flatten(
            _build_delimited_ids(int(ids.max(initial=0)).bit_length()).take(
                ids * len(_DELIMITERS) + delimiters
            )
        )
        spans = pairwise(offsets[text_offsets])
        return [
            hashlib.sha256(serialized[start:end]).hexdigest() if end > start else ""
            for start, end in spans
        ]


@cache
def _build_delimited_ids(bits: int) -> pa.Array:
    """Build a lookup table of every id below `2**bits` as a decimal string, suffixed with each delimiter."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(1 << bits)
            for delimiter in _DELIMITER_STRINGS
        ],
        pa.large_binary(),
    )


def _align_slice(piece: pa.RecordBatch, tokenizers: TokenizerPair) -> Columns:
    alignment = _Alignment(piece, tokenizers)
    result = {"doc_id": alignment.doc_ids}
    positions = {}
    n_links = np.diff(alignment.link_offsets)
    for name, tokens, groups, token_indices in zip(
        "ab", (alignment.a, alignment.b), alignment.groups, alignment.links
    ):
        counts = np.diff(tokens.text_offsets)
        result[f"{name}_ids"] = to_list_array(counts, tokens.ids)
        result[f"{name}_groups"] = to_list_array(
            counts, groups.row_numbers() - alignment.group_offsets[:-1].repeat(counts)
        )
        positions[name] = token_indices - tokens.text_offsets[:-1].repeat(n_links)
    return result | {
        "links": to_list_array(
            n_links, to_struct_array(**positions, n_bytes=alignment.links.values)
        )
    }


def _generate_group_links(
    pieces: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[Columns]:
    for piece in pieces:
        alignment = _Alignment(piece, tokenizers)
        a_groups, b_groups = alignment.groups
        for a, b, _ in a_groups.transposed().times_in_blocks(b_groups):
            doc_indices = np.searchsorted(alignment.a.text_offsets, a, side="right") - 1
            yield {
                "doc_id": alignment.doc_ids.take(doc_indices),
                "a": a - alignment.a.text_offsets[doc_indices],
                "b": b - alignment.b.text_offsets[doc_indices],
                "a_id": alignment.a.ids[a],
                "b_id": alignment.b.ids[b],
            }


def _count_partition_links(
    pieces: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[Columns]:
    slice_counts = (
        pc.value_counts(_Alignment(piece, tokenizers).pairs()) for piece in pieces
    )
    while chunks := list(islice(slice_counts, _SLICES_PER_AGGREGATION)):
        by_pair = pa.Table.from_struct_array(pa.chunked_array(chunks)).group_by(
            "values", use_threads=False
        )
        sums = by_pair.aggregate([("counts", "sum")]).combine_chunks()
        yield {
            "pair": sums["values"].to_numpy(),
            "count": sums["counts_sum"].to_numpy(),
        }


def _score_by_broadcast(
    texts: DataFrame, counts: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    # A sentinel with the maximum key keeps binary searches in bounds and supplies the defaults for unseen pairs.
    sentinel_df = counts.sparkSession.sql(f"SELECT {2**63 - 1}L, 0L, false")
    table = [
        column.to_numpy()
        for column in counts.union(sentinel_df).toArrow().sort_by("pair").columns
    ]
    score_fn = partial(
        _score_slice,
        tokenizers=tokenizers,
        table=texts.sparkSession.sparkContext.broadcast(table),
    )
    return map_slices(
        texts, score_fn, f"{_SUMMARY_SCHEMA}, n_best long, count_sum long"
    )


def _score_slice(
    piece: pa.RecordBatch, tokenizers: TokenizerPair, table: Broadcast
) -> Columns:
    alignment = _Alignment(piece, tokenizers)
    known_pairs, counts, is_best = table.value
    pairs = pa.array(alignment.pairs()).dictionary_encode()
    distinct_pairs = pairs.dictionary.to_numpy()
    lookup_indices = np.searchsorted(known_pairs, distinct_pairs)
    lookup_indices[known_pairs[lookup_indices] != distinct_pairs] = -1

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.diff(
            counts_to_offsets(values[lookup_indices][pairs.indices.to_numpy()])[
                alignment.link_offsets
            ]
        )

    return alignment.shapes() | {
        "n_best": sum_per_document(is_best),
        "count_sum": sum_per_document(counts),
    }


def _score_by_join(
    texts: DataFrame, counts: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    schema_ddl = f"{_SUMMARY_SCHEMA}, pairs array<struct<pair:long,n:long>>"
    summary_df = map_slices(
        texts, partial(_summarize_with_pair_counts, tokenizers=tokenizers), schema_ddl
    )
    summary_df = materialize(
        summary_df.withColumn("row", F.monotonically_increasing_id()), "alignments"
    )
    scores_df = (
        lookup(
            summary_df.select("row", F.inline("pairs")),
            hint_no_broadcast(counts),
            "pair",
            "inner",
        )
        .groupBy("row")
        .agg(
            F.expr("sum(if(is_best, n, 0)) AS n_best"),
            F.expr("sum(n * count) AS count_sum"),
        )
    )
    return (
        summary_df.drop("pairs")
        .join(hint_no_broadcast(scores_df), "row", "left")
        .fillna(0, ["n_best", "count_sum"])
    )


def _summarize_with_pair_counts(
    piece: pa.RecordBatch, tokenizers: TokenizerPair
) -> Columns:
    alignment = _Alignment(piece, tokenizers)
    counts_by_doc = [
        np.unique(doc_pairs, return_counts=True)
        for doc_pairs in np.split(alignment.pairs(), alignment.link_offsets[1:-1])
    ]
    pairs, counts = map(np.concatenate, zip(*counts_by_doc))
    sizes = np.array([len(distinct_pairs) for distinct_pairs, _ in counts_by_doc])
    return alignment.shapes() | {
        "pairs": to_list_array(sizes, to_struct_array(pair=pairs, n=counts))
    }
