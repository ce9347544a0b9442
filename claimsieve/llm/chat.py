"""Format conversations as token sequences with a loss mask by concatenating token ids.

    <s>[SYS]be brief[/SYS][INST]hello[/INST][ANS]hi</s>[ROLE]tool[TEXT]42[/ROLE]

Each text is encoded separately, so no token crosses a turn boundary. Special tokens use reserved ids
beyond the vocabulary and are inserted after encoding, so input text cannot produce one. Texts are also
escaped to keep the formatted string unambiguous: backslashes are doubled, and a special token literal
gets a backslash after its first character, as in `[\\INST]`.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.batches import (
    Columns,
    to_list_array,
    map_partitions,
    map_slices,
    counts_to_offsets,
    concat_ranges,
)
from claimsieve.llm.tokenizing import encoder_for, read_vocabulary
from claimsieve.operators.relational import lookup, add_row_number
from claimsieve.sources.staging import materialize

# The special token at index n has the id `vocabulary size + n`.
SPECIAL_TOKENS = (
    "<s>",
    "</s>",
    "[SYS]",
    "[/SYS]",
    "[INST]",
    "[/INST]",
    "[ANS]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
)
_BEGIN, _NAME_END = "<s>", "[TEXT]"
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
_CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]")
_LOSS_ROLE = "assistant"

# The segments of a turn. `_BEGINNING` appears only at the start of a conversation, and `_NAME` and
# `_AFTER_NAME` only for custom roles, which have no dedicated delimiters.
_SEGMENT_TYPES = _BEGINNING, _OPENING, _NAME, _AFTER_NAME, _TEXT, _CLOSING = range(6)

_SEQUENCE_KEY_SCHEMA = "conv_id long, part long, is_whole boolean"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class _ChatTemplate:
    """Special token ids and escaping rules for a vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        self.encoder = encoder_for(vocabulary)
        self.first_marker_id = self.encoder.tokenizer.get_vocab_size()
        added = self.encoder.tokenizer.get_added_tokens_decoder().values()
        literals = [
            *SPECIAL_TOKENS,
            *(
                token.content
                for token in added
                if token.special and len(token.content) > 1
            ),
        ]
        patterns = [
            f"{re.escape(literal[0])}(?={re.escape(literal[1:])})"
            for literal in literals
        ]
        self._needs_escape = re.compile("|".join([r"\\", *patterns]))

    def marker_id(self, token: str) -> int:
        return self.first_marker_id + SPECIAL_TOKENS.index(token)

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(r"\g<0>\\", text)

    def decode(self, ids: np.ndarray) -> str:
        """Decode and unescape token ids, which must not include any of `SPECIAL_TOKENS`."""
        escaped = self.encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return re.sub(r"\\(.)", r"\1", escaped, flags=re.DOTALL)


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    max_turns: int = 1024,
    learn_closing: bool = False,
) -> DataFrame:
    """Build one token sequence per conversation in `turns` (conv_id, turn, role, text).

    Returns `conv_id`, `part`, `is_whole`, `input_ids`, `loss_mask` and the `formatted` string. The mask
    covers assistant texts, plus their closing tokens if `learn_closing` is set. Conversations with more
    than `max_turns` turns are split into parts, numbered from 0, to bound row and task size. Splitting
    only affects storage: concatenating the parts gives the ids, mask and text of the full sequence.

    Turns are ordered by `turn`, nulls last, then by role and text. Duplicate rows are kept. A null text or
    role is treated as empty, and any role is allowed. Texts are never truncated. Rows with a null `conv_id`
    are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    oversized = materialize(
        turns.groupBy("conv_id").count().where(F.col("count") > max_turns),
        "long-conversations",
    )
    unsplit_turns = lookup(turns, oversized, "conv_id", "left_anti").selectExpr(
        "*", "0L AS part", "true AS is_whole"
    )
    split_turns = add_row_number(
        lookup(turns, oversized, "conv_id", "left_semi"),
        ["conv_id"],
        sort_cols,
        "place",
    )
    split_turns = split_turns.selectExpr(
        *turns.columns, f"(place - 1) DIV {max_turns} AS part", "false AS is_whole"
    )
    sequences = (
        unsplit_turns.unionByName(split_turns)
        .groupBy("conv_id", "part", "is_whole")
        .agg(F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns"))
    )
    encode = partial(
        _encode_batch,
        vocabulary=read_vocabulary(tokenizer_file),
        learn_closing=learn_closing,
    )
    schema = f"{_SEQUENCE_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>, formatted string"
    return map_slices(sequences, encode, schema)


def decode_conversations(
    sequences: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode the ids and mask from `format_conversations` into each part's `turns` and `loss_text`."""
    schema = f"{_SEQUENCE_KEY_SCHEMA}, formatted_chars int, turns array<struct<role:string,text:string>>, loss_text string"
    rows = sequences.withColumn("formatted_chars", F.length("formatted")).drop(
        "formatted"
    )
    return map_slices(
        rows, partial(_decode_batch, vocabulary=read_vocabulary(tokenizer_file)), schema
    )


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss text per conversation from `decode_conversations`.

    Unsplit conversations are hashed before the shuffle. A split conversation is hashed incrementally in
    part order, which runs in a single task but only needs memory for one part.
    """

    def hash_if_unsplit(text_expr: str, alias: str) -> str:
        return f"if(is_whole, sha2({text_expr}, 256), {text_expr}) AS {alias}"

    rows = parts.selectExpr(
        *("conv_id", "part", "is_whole", "formatted_chars"),
        "size(turns) AS n_turns",
        "length(loss_text) AS loss_chars",
        hash_if_unsplit(
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')",
            "turns_sha256",
        ),
        hash_if_unsplit("loss_text", "loss_sha256"),
    )
    sorted_rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_partitions(sorted_rows, _digest_partition, _DIGEST_SCHEMA)


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: str, learn_closing: bool
) -> Columns:
    template = _ChatTemplate(vocabulary)
    turns = batch["turns"].flatten()
    turn_offsets = counts_to_offsets(batch["turns"].value_lengths().to_numpy())
    roles = turns.field("role").to_pylist()
    delimiters = [_ROLE_DELIMITERS.get(role, _CUSTOM_ROLE_DELIMITERS) for role in roles]
    names = [
        "" if role in _ROLE_DELIMITERS else template.escape(role) for role in roles
    ]
    texts = [template.escape(text) for text in turns.field("text").to_pylist()]

    sizes = np.zeros((len(turns), len(_SEGMENT_TYPES)), np.int64)
    is_first_part = batch["part"].to_numpy() == 0
    sizes[turn_offsets[:-1], _BEGINNING] = is_first_part
    sizes[:, _OPENING] = sizes[:, _CLOSING] = 1
    sizes[:, _AFTER_NAME] = [role not in _ROLE_DELIMITERS for role in roles]
    segment_tokens = {
        _BEGINNING: template.marker_id(_BEGIN),
        _AFTER_NAME: template.marker_id(_NAME_END),
    }
    segment_tokens[_OPENING], segment_tokens[_CLOSING] = zip(
        *(map(template.marker_id, pair) for pair in delimiters)
    )
    segment_tokens[_NAME], sizes[:, _NAME] = template.encoder.encode(pa.array(names))
    segment_tokens[_TEXT], sizes[:, _TEXT] = template.encoder.encode(pa.array(texts))

    offsets = counts_to_offsets(sizes.ravel())
    starts = offsets[:-1].reshape(sizes.shape)
    ids = np.empty(offsets[-1], np.int32)
    for segment, tokens in segment_tokens.items():
        ids[concat_ranges(starts[:, segment], sizes[:, segment])] = tokens

    loss_starts = starts[[role == _LOSS_ROLE for role in roles]]
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[loss_starts[:, _TEXT]] += 1
    mask_deltas[loss_starts[:, _CLOSING] + learn_closing] -= 1

    formatted_turns = [
        opening + name + _NAME_END * is_custom_role + text + closing
        for (opening, closing), name, is_custom_role, text in zip(
            delimiters, names, sizes[:, _AFTER_NAME], texts
        )
    ]
    lengths = np.diff(offsets[turn_offsets * len(_SEGMENT_TYPES)])
    return dict(zip(batch.column_names, batch.columns)) | {
        "input_ids": to_list_array(lengths, ids),
        "loss_mask": to_list_array(lengths, np.cumsum(mask_deltas[:-1]) > 0),
        "formatted": [
            _BEGIN * is_first + "".join(formatted_turns[start:end])
            for is_first, start, end in zip(
                is_first_part.tolist(), turn_offsets, turn_offsets[1:]
            )
        ],
    }


def _decode_batch(batch: pa.RecordBatch, vocabulary: str) -> Columns:
    template = _ChatTemplate(vocabulary)
    role_by_token = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}
    all_turns, loss_texts = [], []
    for ids, mask in zip(batch["input_ids"], batch["loss_mask"]):
        ids = ids.values.to_numpy()
        mask = mask.values.to_numpy(zero_copy_only=False)
        special_positions = np.flatnonzero(ids >= template.first_marker_id)
        turns, loss_segments, custom_role = [], [], ""
        for start, end in zip(special_positions, special_positions[1:]):
            token = SPECIAL_TOKENS[ids[start] - template.first_marker_id]
            segment = slice(start + 1, end)
            if token == _CUSTOM_ROLE_DELIMITERS[0]:
                custom_role = template.decode(ids[segment])
            elif token == _NAME_END or token in role_by_token:
                turns.append(
                    (
                        role_by_token.get(token, custom_role),
                        template.decode(ids[segment]),
                    )
                )
            loss_segments.append(template.decode(ids[segment][mask[segment]]))
        all_turns.append(turns)
        loss_texts.append("".join(loss_segments))
    return dict(zip(batch.column_names, batch.columns)) | {
        "turns": all_turns,
        "loss_text": loss_texts,
    }


def _digest_partition(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for batch in pieces for row in batch.to_pylist())
    digests = (
        _digest_conversation(parts) for _, parts in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, 4096)):
        yield {name: [row[name] for row in chunk] for name in chunk[0]}


def _digest_conversation(parts: Iterator[dict]) -> dict:
    summary = next(parts)
    if summary["is_whole"]:
        return summary
    hashers = {
        name: hashlib.sha256(summary[name].encode())
        for name in ("turns_sha256", "loss_sha256")
    }
    for part in parts:
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
        for name in ("n_turns", "loss_chars", "formatted_chars"):
            summary[name] += part[name]
    return summary | {name: hasher.hexdigest() for name, hasher in hashers.items()}
