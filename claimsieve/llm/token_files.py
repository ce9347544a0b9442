"""Store the token ids of a corpus as Simple-8b encoded binary shard files.

An output folder contains the shard files under `shards` and a Parquet `manifest` with each file's
`start` offset in the global token stream. A shard is little-endian and can be memory-mapped:

    header          192 bytes of JSON: format, part, number, n_docs, n_ids, n_words, n_escapes
    doc_ids         int64   x n_docs
    doc_offsets     int64   x (n_docs + 1), into the shard's ids
    block_offsets   uint32  x 2 x (blocks + 1), see `simple8b.PackedIds`
    words           uint64  x n_words
    escapes         uint32  x n_escapes
    trailing newline

Shards are written with Spark's built-in file writer, one record per file. This supports every file
system that Spark does, and output from failed or duplicate task attempts is never committed.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsieve.llm import simple8b
from claimsieve.llm.batches import (
    Columns,
    to_list_array,
    map_partitions,
    counts_to_offsets,
)
from claimsieve.llm.tokenizing import append_to_each, encoder_for, read_vocabulary
from claimsieve.sources.staging import materialize

_FORMAT = "simple8b-1"
_HEADER_BYTES = 192


@dataclass(frozen=True)
class Shard:
    """The tokenized documents stored in one shard file."""

    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    packed: simple8b.PackedIds

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index`, decoding only the blocks it spans."""
        return self.packed.unpack(*self.doc_offsets[index : index + 2])

    def to_bytes(self, partition_id: int, shard_index: int) -> bytes:
        """Serialize the shard without its trailing newline. Shards are ordered by `partition_id`, then `shard_index`."""
        packed = self.packed
        header = {
            "format": _FORMAT,
            "part": partition_id,
            "number": shard_index,
            "n_docs": len(self.doc_ids),
        }
        header |= {
            "n_ids": packed.n_ids,
            "n_words": len(packed.words),
            "n_escapes": len(packed.escapes),
        }
        arrays = (
            self.doc_ids,
            self.doc_offsets,
            packed.block_offsets,
            packed.words,
            packed.escapes,
        )
        sections = [
            array.astype(dtype).tobytes()
            for array, (dtype, _) in zip(arrays, _get_section_layout(header))
        ]
        return b"".join([json.dumps(header).encode().ljust(_HEADER_BYTES), *sections])

    @classmethod
    def from_bytes(cls, content: bytes | memoryview) -> Shard:
        """Return a zero-copy view of a shard file. Raises `ValueError` if it is not a shard or is truncated."""
        header = json.loads(bytes(content[:_HEADER_BYTES]))
        if header.get("format") != _FORMAT:
            raise ValueError(f"Not a token shard of format {_FORMAT}")
        arrays, offset = [], _HEADER_BYTES
        for dtype, count in _get_section_layout(header):
            arrays.append(np.frombuffer(content, dtype, count, offset))
            offset += arrays[-1].nbytes
        doc_ids, doc_offsets, block_offsets, words, escapes = arrays
        return cls(
            doc_ids,
            doc_offsets,
            simple8b.PackedIds(
                header["n_ids"], block_offsets.reshape(-1, 2), words, escapes
            ),
        )


def _get_section_layout(header: dict) -> list[tuple[str, int]]:
    """Return the dtype and length of each array in a shard file."""
    return [
        ("<i8", header["n_docs"]),
        ("<i8", header["n_docs"] + 1),
        ("<u4", 2 * simple8b.n_blocks(header["n_ids"]) + 2),
        ("<u8", header["n_words"]),
        ("<u4", header["n_escapes"]),
    ]


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    order: Sequence[Column] = (),
    shard_ids: int = 1 << 21,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to the new directory `folder`.

    Documents are sorted by `order`, then `doc_id`, then text. A shard is flushed at a document boundary
    once it holds about `shard_ids` ids, so a very long document produces a larger shard.

    A null or empty text is encoded as just `end_id`. Rows are not deduplicated, and rows with a null
    `doc_id` are dropped. Other columns are ignored. Empty input produces a folder that reads as empty.
    """
    sort_keys = [f"key_{i}" for i in range(len(order))]
    sorted_df = (
        documents.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")), *order)
        .toDF("doc_id", "text", *sort_keys)
        .repartitionByRange(*sort_keys, "doc_id")
        .sortWithinPartitions(*sort_keys, "doc_id", "text")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    encode = partial(
        _encode_partition,
        vocabulary=read_vocabulary(tokenizer_file),
        end_id=end_id,
        shard_ids=shard_ids,
    )
    shards_df = map_partitions(sorted_df, encode, "content binary").selectExpr(
        "string(content)"
    )
    shards_df.write.option("maxRecordsPerFile", 1).text(
        f"{folder}/shards", compression="none"
    )
    _read_manifest(documents.sparkSession, folder).write.parquet(f"{folder}/manifest")


def preserve_row_order(documents: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the documents as a Parquet scan, plus the `order` columns that reproduce its row order.

    Input that was sorted or comes from another source is first materialized in its current order.
    """
    if not _is_in_file_order(documents):
        documents = materialize(documents.select("doc_id", "text"), "ordered")
    metadata = documents.metadataColumn("_metadata")
    # Spark pads part numbers to at least five digits, so longer file names must sort last.
    return documents, [
        F.length(metadata["file_name"]),
        metadata["file_name"],
        metadata["row_index"],
    ]


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a folder into `doc_id`, `start`, `n_tokens`, `ids_crc32`, `file` and, optionally, `ids`.

    `start` is the document's offset in the global token stream. The checksum is computed over the
    decoded ids as little-endian unsigned 32-bit integers.
    """
    schema = (
        "doc_id long, offset long, n_tokens long, ids_crc32 long, file string"
        + ", ids array<long>" * with_ids
    )
    decoded_df = map_partitions(
        _read_shard_files(spark, folder),
        partial(_decode_partition, with_ids=with_ids),
        schema,
    )
    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return decoded_df.join(manifest_df, "file").selectExpr(
        "doc_id", "start + offset AS start", *decoded_df.columns[2:]
    )


def _is_in_file_order(df: DataFrame) -> bool:
    """Return whether `df` still exposes the Parquet row index and has no sort in its query plan."""
    try:
        df.select(df.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    return not re.search(
        r"^[ :+-]*Sort \[", df._jdf.queryExecution().analyzed().toString(), re.MULTILINE
    )


def _encode_partition(
    pieces: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, shard_ids: int
) -> Iterator[Columns]:
    def build_shard() -> Columns:
        doc_ids, counts, ids = (np.concatenate(column) for column in zip(*buffer))
        return {
            "content": [
                Shard(doc_ids, counts_to_offsets(counts), simple8b.pack(ids)).to_bytes(
                    partition_id, shard_index
                )
            ]
        }

    buffer, n_buffered_ids, shard_index = [], 0, 0
    for batch in pieces:
        partition_id = batch["part"][0].as_py()
        ids, counts = encoder_for(vocabulary).encode(batch["text"])
        buffer.append(
            (
                batch["doc_id"].to_numpy().copy(),
                counts + 1,
                append_to_each(ids, counts, end_id),
            )
        )
        n_buffered_ids += len(ids) + len(counts)
        if n_buffered_ids >= shard_ids:
            yield build_shard()
            buffer, n_buffered_ids, shard_index = [], 0, shard_index + 1
    if buffer:
        yield build_shard()


def _decode_partition(
    pieces: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[Columns]:
    for batch in pieces:
        for file, content in zip(batch["file"], batch["content"]):
            shard = Shard.from_bytes(content.as_py())
            ids, counts = shard.packed.unpack().astype("<u4", copy=False), np.diff(
                shard.doc_offsets
            )
            yield {
                "doc_id": shard.doc_ids,
                "offset": shard.doc_offsets[:-1],
                "n_tokens": counts,
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(shard.doc_offsets)
                ],
                "file": pa.repeat(file, len(counts)),
                "ids": (
                    to_list_array(counts, ids.astype(np.int64)) if with_ids else None
                ),
            }


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").load(f"{folder}/shards").where("length > 0")
    )
    return files_df.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the committed shards with their `start` offsets, using running totals within and across partitions."""
    header = F.from_json(
        F.substring("content", 1, _HEADER_BYTES).cast("string"),
        "part int, number int, n_docs long, n_ids long",
    )
    headers_df = (
        _read_shard_files(spark, folder)
        .select("file", header.alias("header"))
        .select("file", "header.*")
    )
    headers_df = materialize(headers_df, "shard-headers")

    def count_preceding_ids(window: Window) -> Column:
        return F.sum("n_ids").over(window) - F.col("n_ids")

    partitions_df = headers_df.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    partitions_df = partitions_df.select(
        "part", count_preceding_ids(Window.orderBy("part")).alias("start")
    )
    local_offset = count_preceding_ids(Window.partitionBy("part").orderBy("number"))
    return headers_df.join(partitions_df, "part").select(
        "file", (F.col("start") + local_offset).alias("start"), "n_docs", "n_ids"
    )
