"""Tokenize texts with a `tokenizers` vocabulary, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimsieve.llm.batches import counts_to_offsets
from claimsieve.llm.words import split_at_offsets, flatten

_MAX_CACHED_LENGTH = 48
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# A word of Latin or Cyrillic letters, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-žА-я]+")
# A byte-level vocabulary maps the space and unprintable bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def read_vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file, by default of `byte_bpe_50k.json` in the folder `TOKENIZER_DIR`.

    It is read where the job is submitted and travels with the tasks, so executors need no copy.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> Encoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    return Encoder(vocabulary)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level tokenizer never merges across the space or newline before a word, or between a letter
    and a following period or comma. Texts are split at those boundaries, and only uncached pieces are
    passed to the tokenizer. Other tokenizer types receive whole texts.
    """

    def __init__(self, vocabulary: str, cache_size: int = 500_000) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._starts_word = _build_word_start_mask(json.loads(vocabulary))
        self._is_byte_level = bool(self._starts_word.any())
        self._merge = self.tokenizer.model.tokenize
        self._capacity = cache_size
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null `texts` and the token count of each text."""
        data, text_offsets = flatten(texts)
        piece_offsets = self._piece_offsets(np.frombuffer(data, np.uint8), text_offsets)
        pieces = split_at_offsets(data, piece_offsets).dictionary_encode()
        encodings = pa.array(
            self._encode_pieces(pieces.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, id_offsets = flatten(encodings.take(pieces.indices))
        return (
            np.frombuffer(ids, np.uint32),
            np.diff(id_offsets[np.searchsorted(piece_offsets, text_offsets)]) // 4,
        )

    def _piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[text_offsets] = True
        if not self._is_byte_level:
            return np.flatnonzero(is_boundary)
        whitespace_offsets = np.flatnonzero(
            ((data == ord(" ")) | (data == ord("\n"))) & ~is_boundary[1:]
        )
        whitespace_offsets = whitespace_offsets[
            self._starts_word[data[whitespace_offsets + 1]]
        ]
        is_boundary[whitespace_offsets] = True
        is_boundary[whitespace_offsets[data[whitespace_offsets] == ord("\n")] + 1] = (
            True
        )
        punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[
            punctuation_offsets[_IS_ASCII_LETTER[data[punctuation_offsets - 1]]]
        ] = True
        return np.flatnonzero(is_boundary)

    def _encode_pieces(self, pieces: np.ndarray) -> list[bytes]:
        """Return the token ids of each piece, serialized as unsigned 32-bit integers."""
        if len(self._known) > self._capacity:
            # Frequent pieces tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        encoded = list(map(self._known.get, pieces))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            piece = pieces[i]
            encoded[i] = array("I", self._encode_new(piece)).tobytes()
            if len(piece) <= _MAX_CACHED_LENGTH:
                self._known[piece] = encoded[i]
        return encoded

    def _encode_new(self, piece: bytes) -> list[int]:
        """Encode an uncached piece. Plain words go directly to the BPE model, which halves the cost."""
        text = piece.decode()
        if self._is_byte_level and _PLAIN_WORD.fullmatch(text):
            return [
                token.id
                for token in self._merge(
                    piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def get_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the bytes of each token id in a byte-level vocabulary."""
    code_point_to_byte = {
        code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
    }
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (token or "").translate(code_point_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def append_to_each(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    """Append `end_id` to each sequence in the flat array `ids`, where `counts` gives the sequence lengths."""
    return np.insert(ids, counts_to_offsets(counts)[1:], end_id)


def _build_word_start_mask(config: dict) -> np.ndarray:
    """Return a mask of the bytes whose preceding space is a safe split point. All false for unsupported tokenizers."""
    mask = np.zeros(256, np.bool_)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            token["lstrip"] or token["rstrip"] or set(" \n.,") & set(token["content"])
            for token in added_tokens
        )
    ):
        mask[ord("!") :] = True
        mask[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in added_tokens),
            ]
        ] = False
    return mask
