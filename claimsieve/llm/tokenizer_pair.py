"""The same texts in the ids of two tokenizers: a byte-level BPE (A) and a SentencePiece BPE (B)."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from claimsieve.llm.batches import counts_to_offsets
from claimsieve.llm.tokenizing import Encoder, read_vocabulary, get_token_bytes
from claimsieve.llm.words import split_at_offsets, flatten

# The protocol buffer `normalizer_spec { add_dummy_prefix: false }`. Appended to a model, it overrides that field.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
# About 300 MB for each Python worker. A forgotten piece costs the work of two tokenizers.
_MAX_CACHED_PIECES = 1_600_000


class Tokens(NamedTuple):
    """The tokens of some texts end to end.

    Text `t` has those from `text_offsets[t]` up to the next offset. In the same way, `byte_offsets`
    says which bytes of all the texts each token covers.
    """

    ids: np.ndarray
    text_offsets: np.ndarray
    byte_offsets: np.ndarray

    def of_texts(self, kept: np.ndarray) -> Tokens:
        """These tokens without those of the texts that are not `kept`."""
        if kept.all():
            return self
        counts = np.diff(self.text_offsets)
        stays = np.repeat(kept, counts)
        return Tokens(
            self.ids[stays],
            counts_to_offsets(counts * kept),
            counts_to_offsets(np.diff(self.byte_offsets)[stays]),
        )


@dataclass(frozen=True)
class TokenizerPair:
    """The content of the two tokenizer files, which travels with the tasks."""

    vocabulary: str = field(repr=False)
    piece_model: bytes = field(repr=False)

    @classmethod
    def from_files(
        cls, byte_level_file: str | None = None, piece_file: str | None = None
    ) -> TokenizerPair:
        """By default, `byte_bpe_50k.json` and `piece_bpe_32k.model` of the folder `TOKENIZER_DIR`."""
        pieces = Path(
            piece_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        )
        return cls(read_vocabulary(byte_level_file), pieces.read_bytes())

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """The A and B tokens of non-null `texts`, each with a blank in front. Special strings are plain text.

        A text has none if it is empty, or if the bytes of either's tokens are not exactly its own.
        """
        return _get_encoder(self).encode_both(texts)


class _PairEncoder(Encoder):
    """Cuts texts where neither tokenizer merges, and remembers the ids of both for each distinct piece."""

    def __init__(self, pair: TokenizerPair) -> None:
        super().__init__(
            json.dumps(json.loads(pair.vocabulary) | {"added_tokens": []}),
            _MAX_CACHED_PIECES,
        )
        self._pieces = SentencePieceProcessor(
            model_proto=pair.piece_model + _NO_DUMMY_PREFIX
        )
        a_bytes = get_token_bytes(self.tokenizer)
        b_bytes = _get_piece_bytes(self._pieces)
        self._spellings = pa.array(a_bytes, pa.large_binary()), pa.array(
            b_bytes, pa.large_binary()
        )
        self._first_b = len(a_bytes)
        self._may_merge = np.zeros((256, 256), np.bool_)
        for piece in b_bytes:
            self._may_merge[list(piece[:-1]), list(piece[1:])] = True

    def encode_both(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        spaced = pc.binary_join_element_wise("", texts.cast(pa.string()), " ").cast(
            pa.large_binary()
        )
        mixed, counts = self.encode(spaced)
        mixed = mixed.view(np.int32)
        text_offsets = counts_to_offsets(counts)
        exact = pc.binary_length(texts).to_numpy() > 0
        sides = []
        for is_b, spellings in enumerate(self._spellings):
            places = np.flatnonzero((mixed >= self._first_b) == is_b)
            ids = mixed[places] - is_b * self._first_b
            firsts = np.searchsorted(places, text_offsets)
            spelled, byte_offsets = flatten(spellings.take(ids))
            exact &= pc.equal(
                split_at_offsets(spelled, byte_offsets[firsts]), spaced
            ).to_numpy(zero_copy_only=False)
            sides.append(Tokens(ids, firsts, byte_offsets))
        return sides[0].of_texts(exact), sides[1].of_texts(exact)

    def _piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Of A's cuts, those between two bytes that stand side by side in no piece of B."""
        inner = super()._piece_offsets(data, text_offsets)[1:-1]
        cuts = np.zeros(len(data) + 1, np.bool_)
        cuts[inner] = ~self._may_merge[data[inner - 1], data[inner]]
        cuts[text_offsets] = True
        return np.flatnonzero(cuts)

    def _encode_new(self, piece: bytes) -> list[int]:
        """A's ids, followed by B's, which are counted on from the end of A's vocabulary."""
        return super()._encode_new(piece) + [
            self._first_b + number for number in self._pieces.encode(piece.decode())
        ]


@lru_cache(maxsize=1)
def _get_encoder(pair: TokenizerPair) -> _PairEncoder:
    return _PairEncoder(pair)


def _get_piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id stands for: U+2581 is a blank, and a piece such as <0x0A> is that byte."""
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(text[3:5])
            if model.is_byte(n)
            else text.replace("▁", " ").encode()
        )
        for n, text in pieces
    ]
