"""Vectorized word tokenization and hashing for text batches, avoiding a Python object per word."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsieve.llm.batches import counts_to_offsets, concat_ranges

# Lookup tables that flag which UTF-8 byte values are part of a word.
NON_WHITESPACE_TABLE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their boundary offsets. Expects non-null values."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words, starting at index `firsts[t]`.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes) -> None:
        data, self._text_offsets = flatten(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        self.data = data + b" " * 8
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), np.bool_)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.lengths = self.ends - self.starts
        bounds = np.searchsorted(self.starts, self._text_offsets)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            mix64(self.load(self.starts, self.lengths))
            + self.lengths.view(np.uint64) * GOLDEN_RATIO
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        chunks = mix64(
            self.load(
                self.starts[word_indices] + chunk_offsets,
                self.lengths[word_indices] - chunk_offsets,
            )
        )
        hashes[long_word_indices] += np.add.reduceat(
            mix64(chunks + chunk_offsets.view(np.uint64)),
            counts_to_offsets(n_extra_chunks)[:-1],
        )
        return mix64(hashes)

    def load(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read `lengths` bytes (at most eight) at each of `offsets` as little-endian integers."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return strided_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word n-gram within a single text, and the n-gram count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.firsts, counts), counts

    def run_hashes(self, width: int) -> np.ndarray:
        """Return a signed hash of the `width`-word n-gram starting at each word. See `runs` for the valid indices."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        combined = self.hashes.copy()
        for offset in range(1, width):
            combined *= GOLDEN_RATIO
            combined += padded[offset : offset + len(self)]
        return mix64(combined).view(np.int64)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as strings."""
        return (
            split_at_offsets(self.data, np.append(self._edges, len(self.data)))
            .take(2 * indices)
            .cast(pa.string())
        )

    def code_point_ranges(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word spans to start and end code point offsets within their source texts."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self._text_offsets[self.owners[first_indices]] + 1,
                self.starts[first_indices],
                self.ends[last_indices],
            )
        )
        return start - text_start, end - text_start
