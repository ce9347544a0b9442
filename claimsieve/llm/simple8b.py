"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of unsigned 32-bit ids.

The top four bits of each 64-bit word select how many equal-width codes fill the remaining 60 bits.
An id of `ESCAPE` or more is encoded as `ESCAPE` and stored in a separate exception list, because wider
codes would reduce packing density. Each block of `BLOCK_IDS` ids starts at a word boundary recorded in an
offset table, so blocks can be decoded independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Codes per word and bit width per code, indexed by selector (0 to 15).
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

ESCAPE = (1 << 20) - 1
BLOCK_IDS = 1024
_PADDING = 255


@dataclass(frozen=True)
class PackedIds:
    """Simple-8b encoded ids. Row `b` of `block_offsets` holds the word and escape offsets of block `b`."""

    n_ids: int
    block_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the ids from `start` to `end` (exclusive), reading only the blocks that contain them."""
        end = self.n_ids if end is None else end
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"Ids {start} to {end} are not among the {self.n_ids} stored"
            )
        (start_word, start_escape), (end_word, end_escape) = self.block_offsets[
            [start // BLOCK_IDS, n_blocks(end)]
        ]
        words = self.words[start_word:end_word]
        selectors = (words >> 60).astype(np.uint8)
        counts = COUNTS[selectors]
        word_starts = np.cumsum(counts) - counts
        ids = np.empty(counts.sum(), np.uint32)
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            payloads = words[word_indices]
            positions = word_starts[word_indices]
            width = int(WIDTHS[selector])
            for slot in range(COUNTS[selector]):
                ids[positions + slot] = (payloads >> slot * width) & ((1 << width) - 1)
        ids[ids == ESCAPE] = self.escapes[start_escape:end_escape]
        return ids[start % BLOCK_IDS :][: end - start]


def n_blocks(n_ids: int) -> int:
    """Return the number of blocks needed to store `n_ids` ids."""
    return -(-n_ids // BLOCK_IDS)


def pack(ids: np.ndarray) -> PackedIds:
    """Encode `ids` greedily, packing as many consecutive ids as fit into each word."""
    codes = np.minimum(ids, ESCAPE).astype(np.uint32)
    densest_selectors = _find_densest_selectors(codes)
    word_starts = _find_word_starts(densest_selectors)
    selectors = densest_selectors[word_starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        packed_words = words[word_indices]
        positions = word_starts[word_indices]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            packed_words |= codes[positions + slot].astype(np.uint64) << slot * width
        words[word_indices] = packed_words

    escape_positions = np.flatnonzero(codes == ESCAPE)
    block_starts = np.arange(n_blocks(len(ids)) + 1) * BLOCK_IDS
    offsets = np.column_stack(
        [
            np.searchsorted(word_starts, block_starts),
            np.searchsorted(escape_positions, block_starts),
        ]
    )
    return PackedIds(
        len(ids),
        offsets.astype(np.uint32),
        words,
        ids[escape_positions].astype(np.uint32),
    )


def _find_densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most codes from each position without crossing a block boundary."""
    max_widths = np.full(
        (n_blocks(len(codes)), BLOCK_IDS + COUNTS[0]), _PADDING, np.uint8
    )
    bit_widths = np.frexp(codes.astype(np.float32))[1].astype(np.uint8)
    max_widths[:, :BLOCK_IDS] = np.pad(
        bit_widths, (0, -len(codes) % BLOCK_IDS), constant_values=_PADDING
    ).reshape(-1, BLOCK_IDS)
    selectors = np.full((len(max_widths), BLOCK_IDS), len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        n_extra_codes = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-n_extra_codes], max_widths[:, n_extra_codes:]
        )
        selectors -= max_widths[:, :BLOCK_IDS] <= int(WIDTHS[selector])
    return selectors.ravel()[: len(codes)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first code, using a scan vectorized across blocks."""
    is_start = np.zeros(len(selectors), np.bool_)
    cursors = np.arange(0, len(selectors), BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS != 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_start)
