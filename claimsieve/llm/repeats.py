"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus is split into blocks and serves as its own reference. An index maps each anchor, a short word
n-gram, to the block of its first occurrence. Anchors are minimizers, so identical windows always share
an anchor. Each document is parsed from left to right against the blocks that its anchors map to:
every anchor not yet covered is extended, word by word, into a maximal match (a factor). A factor
at least one window long is a duplicate span in both the document and the reference.

A greedy parse can miss a repeated window that crosses the end of a factor, so windows at factor
boundaries are hashed and compared with each other. This check makes the result exact.

However often a passage occurs, each copy is compared with one reference block, so no task collects all copies.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.batches import Columns, select_texts_with_id, map_slices
from claimsieve.llm.words import NON_WHITESPACE_TABLE, TokenizedTexts
from claimsieve.operators.relational import lookup
from claimsieve.sources.staging import materialize

# Window range kinds, in increasing order of precedence: a boundary window counts as a duplicate
# unless its digest is unique (`_LONE`), and a factor is always a duplicate.
_BOUNDARY, _LONE, _FACTOR = range(3)

# `version` is a hash of the text, used to distinguish different texts that share a `doc_id`.
_TEXT_KEY = ["doc_id", "version"]
_BLOCK_KEY = ["reference_id", "reference_version", "block"]

_BLOCK_SCHEMA = "reference_id long, reference_version int, block int, words binary"
_WINDOW_RANGE_SCHEMA = "kind int, key_high long, key_low long, doc_id long, version int, start int, end int"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start:int,end:int>>, kept_text string"


@dataclass(frozen=True)
class ParseSettings:
    """Parser settings. `window_words` is the minimum repeat length to remove; the others only affect performance."""

    window_words: int = 35
    anchor_words: int = 16
    block_words: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.window_words or self.block_words < 1:
            raise ValueError(
                f"Sizes must be positive, and an anchor must fit into a window: {self}"
            )

    @property
    def slack(self) -> int:
        """The maximum offset of an anchor within its window, in words."""
        return self.window_words - self.anchor_words

    def extent(self, block_idx: int) -> slice:
        """Return a reference block's word range, padded to cover every window containing one of its anchors."""
        start = block_idx * self.block_words
        return slice(
            max(start - self.slack, 0), start + self.block_words + self.window_words - 1
        )


class _WindowRange(NamedTuple):
    """The windows starting at positions `start` to `end - 1`. Ranges with the same kind and key are merged."""

    kind: int
    key_high: int
    key_low: int
    doc_id: int
    version: int
    start: int
    end: int


def remove_repeats(
    documents: DataFrame, parsing: ParseSettings = ParseSettings()
) -> DataFrame:
    """Remove every word covered by a window that also occurs at another position in any document.

    Returns `doc_id`, `n_words`, `n_removed`, the removed `spans` (0-based word offsets, end
    exclusive) and `kept_text`, the remaining words joined by single spaces. All occurrences are removed,
    including the first. The full text is split on ASCII whitespace and compared without normalization.

    Null text is treated as empty, and rows with a null id are dropped. Rows with the same id and text count as
    one document, not as repeats of each other, and each gets that document's spans. Different texts with the
    same id are separate documents. Other columns are ignored, and empty input gives an empty result.
    """
    # Keep the three joins with `texts` in one query plan so that Spark shuffles the corpus only once.
    texts = select_texts_with_id(documents).withColumn("version", F.hash("text"))
    seeds = materialize(_find_seed_matches(texts, parsing), "seeds")

    required_blocks = seeds.selectExpr(
        "reference_id AS doc_id", "reference_version AS version", "block"
    )
    required_blocks = required_blocks.groupBy(_TEXT_KEY).agg(
        F.collect_set("block").alias("blocks")
    )
    blocks = map_slices(
        texts.join(required_blocks, _TEXT_KEY),
        partial(_split_into_blocks, parsing=parsing),
        _BLOCK_SCHEMA,
    )
    references = (
        seeds.join(blocks, _BLOCK_KEY)
        .groupBy(_TEXT_KEY)
        .agg(
            F.collect_list(F.struct(*_BLOCK_KEY, "words", "seeds")).alias("references")
        )
    )

    window_ranges = (
        map_slices(
            texts.join(references, _TEXT_KEY),
            partial(_parse_batch, parsing=parsing),
            _WINDOW_RANGE_SCHEMA,
        )
        .groupBy("kind", "key_high", "key_low")
        .agg(
            F.expr(
                " AND ".join(
                    f"min({name}) = max({name})" for name in (*_TEXT_KEY, "start")
                )
            ).alias("in_one_place"),
            *[F.max(name).alias(name) for name in (*_TEXT_KEY, "start", "end")],
        )
        .where("in_one_place")
        .groupBy(_TEXT_KEY)
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.array("kind", "start", "end")))
            ).alias("findings")
        )
    )
    remove_spans = partial(_remove_repeated_spans, window=parsing.window_words)
    return map_slices(
        texts.join(window_ranges, _TEXT_KEY, "left"), remove_spans, _RESULT_SCHEMA
    )


def _find_seed_matches(texts: DataFrame, parsing: ParseSettings) -> DataFrame:
    """Pair each repeated anchor's position with its first occurrence, grouped by document and reference block."""
    schema = "anchor long, doc_id long, version int, position int"
    anchors = materialize(
        map_slices(texts, partial(_select_anchors, parsing=parsing), schema), "anchors"
    )
    location = F.struct(*_TEXT_KEY, "position")
    index = anchors.groupBy("anchor").agg(
        F.min(location).alias("origin"), F.count("*").alias("places")
    )
    return (
        lookup(anchors, index.where("places > 1"), "anchor", "inner")
        .where(location != F.col("origin"))
        .groupBy(
            *_TEXT_KEY,
            F.col("origin.doc_id").alias("reference_id"),
            F.col("origin.version").alias("reference_version"),
            F.expr(f"int(origin.position DIV {parsing.block_words})").alias("block"),
        )
        .agg(F.collect_list(F.array("position", "origin.position")).alias("seeds"))
    )


def _select_anchors(batch: pa.RecordBatch, parsing: ParseSettings) -> Columns:
    """Select each window's minimizer: the leftmost n-gram of length `anchor_words` with the smallest hash."""
    words = TokenizedTexts(batch["text"], NON_WHITESPACE_TABLE)
    hashes = words.run_hashes(parsing.anchor_words)
    minimizers = (hashes >> 32 << 32) | np.arange(len(words))
    width = 1
    while width <= parsing.slack:
        step = min(width, parsing.slack + 1 - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    positions = minimizers[words.runs(parsing.window_words)[0]] & 0xFFFFFFFF
    positions = positions[np.diff(positions, prepend=-1) != 0]
    text_indices = words.owners[positions]
    keys = {name: batch[name].take(text_indices) for name in _TEXT_KEY}
    return {
        "anchor": hashes[positions],
        **keys,
        "position": positions - words.firsts[text_indices],
    }


def _split(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    return (text.split() for text in batch["text"].cast(pa.binary()).to_pylist())


def _split_into_blocks(batch: pa.RecordBatch, parsing: ParseSettings) -> Columns:
    blocks = batch["blocks"]
    counts = blocks.value_lengths().to_numpy()
    return {
        "reference_id": np.repeat(batch["doc_id"].to_numpy(), counts),
        "reference_version": np.repeat(batch["version"].to_numpy(), counts),
        "block": blocks.flatten(),
        "words": [
            b" ".join(words[parsing.extent(block_idx)])
            for words, block_indices in zip(_split(batch), blocks.to_pylist())
            for block_idx in block_indices
        ],
    }


def _parse_batch(batch: pa.RecordBatch, parsing: ParseSettings) -> Columns:
    keys = zip(*(batch[name].to_pylist() for name in _TEXT_KEY))
    documents = zip(keys, _split(batch), batch["references"].to_pylist())
    window_ranges = [
        window_range
        for document in documents
        for window_range in _parse_document(*document, parsing)
    ]
    return dict(
        zip(
            _WindowRange._fields,
            np.array(window_ranges, np.int64).reshape(-1, len(_WindowRange._fields)).T,
        )
    )


def _parse_document(
    doc_key: tuple[int, int],
    words: list[bytes],
    references: list[dict],
    parsing: ParseSettings,
) -> Iterator[_WindowRange]:
    """Yield factors of at least one window, for both the document and its references, and the boundary windows."""
    window = parsing.window_words
    blocks = [
        (
            (ref["reference_id"], ref["reference_version"]),
            parsing.extent(ref["block"]).start,
            ref["words"].split(),
        )
        for ref in references
    ]
    seeds = sorted(
        (doc_pos, ref_pos, ref_idx)
        for ref_idx, ref in enumerate(references)
        for doc_pos, ref_pos in ref["seeds"]
    )
    seeded, covered = np.zeros((2, max(len(words) - window + 1, 0)), np.bool_)

    for doc_pos, ref_pos, ref_idx in seeds:
        anchor_windows = slice(max(doc_pos - parsing.slack, 0), doc_pos + 1)
        if covered[anchor_windows].all():
            continue
        seeded[anchor_windows] = True
        ref_key, block_start, block = blocks[ref_idx]
        block_pos = ref_pos - block_start
        left_len = _common_prefix_length(
            reversed(words[max(doc_pos - block_pos, 0) : doc_pos]),
            reversed(block[:block_pos]),
        )
        right_len = _common_prefix_length(
            words[doc_pos : doc_pos + len(block)], block[block_pos:]
        )
        if (n_windows := left_len + right_len - window + 1) > 0:
            covered[doc_pos - left_len : doc_pos - left_len + n_windows] = True
            for key, start in (
                (doc_key, doc_pos - left_len),
                (ref_key, ref_pos - left_len),
            ):
                yield _make_position_keyed_range(
                    _FACTOR, *key, start, start + n_windows
                )

    for start, end in _find_true_runs(seeded & ~covered):
        yield _make_position_keyed_range(_BOUNDARY, *doc_key, start, end)
        for window_start in range(start, end):
            digest = xxhash.xxh3_128_digest(
                b" ".join(words[window_start : window_start + window])
            )
            yield _WindowRange(
                _LONE,
                *struct.unpack("<qq", digest),
                *doc_key,
                window_start,
                window_start + 1,
            )


def _make_position_keyed_range(
    kind: int, doc_id: int, version: int, start: int, end: int
) -> _WindowRange:
    """Build a window range keyed by its document and start position."""
    return _WindowRange(
        kind, doc_id, version << 32 | start, doc_id, version, start, end
    )


def _common_prefix_length(left: Iterable[bytes], right: Iterable[bytes]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _find_true_runs(mask: np.ndarray) -> list[list[int]]:
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _remove_repeated_spans(batch: pa.RecordBatch, window: int) -> Columns:
    result = {
        "doc_id": batch["doc_id"],
        "n_words": [],
        "n_removed": [],
        "spans": [],
        "kept_text": [],
    }
    for words, window_ranges in zip(_split(batch), batch["findings"]):
        spans = (
            _find_repeated_spans(
                window_ranges.values.to_numpy().reshape(-1, 3), len(words), window
            )
            if window_ranges.is_valid
            else []
        )
        result["n_words"].append(len(words))
        result["n_removed"].append(sum(end - start for start, end in spans))
        result["spans"].append(spans)
        for start, end in reversed(spans):
            del words[start:end]
        result["kept_text"].append(b" ".join(words))
    return result


def _find_repeated_spans(
    window_ranges: np.ndarray, n_words: int, window: int
) -> list[tuple[int, int]]:
    """Return the word spans covered by repeated windows. `window_ranges` must be sorted by kind."""
    repeated, removed = np.zeros((2, n_words), np.bool_)
    for kind, start, end in window_ranges.tolist():
        repeated[start:end] = kind != _LONE
    for start, end in _find_true_runs(repeated):
        removed[start : end + window - 1] = True
    return [(start, end) for start, end in _find_true_runs(removed)]
