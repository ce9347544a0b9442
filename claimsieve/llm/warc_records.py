"""Build, parse, read and write WARC records (ISO 28500) as DataFrame rows.

A records DataFrame has a binary `record` column containing one complete record per row:

    head       the WARC header, plus the HTTP header for HTTP captures, each ending in a blank line
    payload    the response body; empty for revisits
    end        two CRLF line breaks
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.batches import SLICE_BYTES, Columns, map_partitions
from claimsieve.operators.relational import lookup, hint_no_broadcast
from claimsieve.sources.staging import materialize

RESPONSE, REVISIT = "response", "revisit"
RECORD_END = b"\r\n\r\n"
PAGE_ID_FIELD = "WARC-Page-ID"

_LINE_BREAK, _BLANK_LINE = "\r\n", "\r\n\r\n"
# The Base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)


def base32_sha1(content: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers. Ten hex digits map to eight characters."""
    digest = F.sha1(content)
    groups = [
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(F.concat(*groups), _SPARK_DIGITS, _RFC_DIGITS)


def build_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header, including the trailing blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(_LINE_BREAK, F.lit(first_line), *lines), F.lit(_BLANK_LINE)
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split each record into `head` and `payload`. Nulls are dropped, and malformed records fail the job."""
    record = F.col("record")
    text = F.col("record").cast("string")
    content_bytes = F.length(record) - len(RECORD_END)
    is_http = F.lower(_extract_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    headers = F.when(is_http, F.substring_index(text, _BLANK_LINE, 2)).otherwise(
        _extract_warc_header(record)
    )
    has_valid_framing = F.startswith(record, F.lit(b"WARC/")) & F.endswith(
        record, F.lit(RECORD_END)
    )
    head_bytes = F.when(
        has_valid_framing,
        F.least(F.octet_length(headers) + len(_BLANK_LINE), content_bytes),
    )
    with_head_length = records.where(record.isNotNull()).select(
        record,
        head_bytes.otherwise(F.raise_error("Not a WARC record")).alias("head_bytes"),
    )
    return with_head_length.select(
        F.substring(record, 1, "head_bytes").alias("head"),
        F.substring(
            record, F.col("head_bytes") + 1, content_bytes - F.col("head_bytes")
        ).alias("payload"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record into `record_id`, `record_type`, `url`, `page_id`, `original_id` and its own `payload`.

    Missing header fields are null. `original_id` identifies the record that a revisit refers to.
    """
    head = F.col("head")
    return split_records(records).select(
        _extract_header_field(head, "WARC-Record-ID").alias("record_id"),
        _extract_header_field(head, "WARC-Type").alias("record_type"),
        _extract_header_field(head, "WARC-Target-URI").alias("url"),
        _extract_header_field(head, PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        _extract_header_field(head, "WARC-Refers-To").alias("original_id"),
        "payload",
    )


def resolve_revisits(
    parsed: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `columns` from its original record, and add the original's page ID as `refers_to`.

    These are null if the original is not in `parsed`. Spark handles join skew from frequently revisited originals.
    """
    parsed = materialize(parsed, "records")
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    non_revisits = parsed.where(~is_revisit)
    originals = (
        non_revisits.groupBy(F.col("record_id").alias("original_id"))
        .agg(
            F.max(F.struct(F.col("page_id").alias("refers_to"), *columns)).alias(
                "original"
            )
        )
        .select("original_id", "original.*")
    )
    revisits = lookup(
        parsed.where(is_revisit).drop(*columns),
        hint_no_broadcast(originals),
        "original_id",
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def write_warc_files(
    records: DataFrame, output_dir: str, compress: bool = True
) -> None:
    """Write one WARC file per task to the new directory `output_dir`, with optional whole-file gzip compression.

    Uses Spark's text writer, so output from failed tasks is never committed. The writer supplies each
    record's final line feed.
    """
    without_final_newline = F.expr("string(substring(record, 1, length(record) - 1))")
    records.where("record IS NOT NULL").select(without_final_newline).write.text(
        output_dir, "gzip" if compress else "none"
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the WARC files under `path`, either uncompressed or gzipped per record or per file.

    Each task holds one raw file in memory and decodes it record by record. A truncated file fails the job.
    """
    return map_partitions(
        spark.read.format("binaryFile").load(path).select("content"),
        _parse_warc_batches,
        "record binary",
    )


def _extract_warc_header(record: Column) -> Column:
    return F.substring_index(record.cast("string"), _BLANK_LINE, 1)


def _extract_header_field(record: Column, name: str) -> Column:
    return F.get(
        F.regexp_extract_all(
            _extract_warc_header(record), F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)")
        ),
        0,
    )


def _parse_warc_batches(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for content in (file.as_py() for batch in pieces for file in batch["content"]):
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(_GZIP_MAGIC)
            else io.BytesIO(content)
        )
        buffer, n_bytes = [], 0
        while record := _read_next_record(stream):
            buffer.append(record)
            n_bytes += len(record)
            if n_bytes >= SLICE_BYTES:
                yield {"record": buffer}
                buffer, n_bytes = [], 0
        yield {"record": buffer}


def _read_next_record(stream: BinaryIO) -> bytes:
    """The next record, found by its stated length since a payload may hold anything. Empty at the end."""
    lines = [stream.readline()]
    while lines[-1].strip():
        lines.append(stream.readline())
    warc_header = b"".join(lines)
    if not warc_header:
        return b""
    length_match = _CONTENT_LENGTH.search(warc_header)
    if not warc_header.startswith(b"WARC/") or not length_match:
        raise ValueError(f"Not a WARC header: {warc_header[:80]!r}")
    body = stream.read(int(length_match[1]) + len(RECORD_END))
    if body[int(length_match[1]) :] != RECORD_END:
        raise ValueError("A WARC record does not have its stated length")
    return warc_header + body
