"""A content-addressed web archive that deduplicates payloads across records.

The archive directory contains two Parquet tables:

    payloads    address, payload    payload bytes, keyed by SHA-256 digest
    heads       address, head       the raw header bytes that precede each record's payload

Joining them reconstructs every record byte for byte. Records without a payload have a null address.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.warc_records import (
    PAGE_ID_FIELD,
    RECORD_END,
    RESPONSE,
    REVISIT,
    base32_sha1,
    build_header,
    split_records,
)
from claimsieve.operators.relational import (
    lookup,
    build_membership_filter,
    hint_no_broadcast,
)
from claimsieve.session import apply_defaults
from claimsieve.sources.files import StoragePath
from claimsieve.sources.staging import materialize

_SCHEMAS = {
    "payloads": "address binary, payload binary",
    "heads": "address binary, head binary",
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)


def address_of(payload: Column | str) -> Column:
    """Return a payload's content address (its SHA-256 digest), or null if it is empty."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


@dataclass(frozen=True)
class Archive:
    """An archive stored in `folder`, created on first write. Concurrent writers are not supported.

    Payloads are written before headers, so a failed write adds no records and a retry reuses any
    payloads that were already stored.

    If an address already exists, the incoming and stored bytes are compared and the write fails on a mismatch.
    This scans the stored payloads. Set `compare_stored=False` to trust the digest and read only the addresses.
    """

    spark: SparkSession
    folder: str
    compare_stored: bool = True

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: datetime = _UNKNOWN_TIME,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Append one record per row of `pages` (page_id, url, html), with the full UTF-8 HTML as its payload.

        Within this batch, identical payloads of at least `min_revisit_bytes` are deduplicated: the page with
        the highest ID becomes the response and the rest become revisits. Smaller payloads are always responses.

        Null HTML is treated as empty and a null URL as `about:blank`. Spaces, tabs and line breaks in URLs are
        percent-encoded. A null page ID is omitted from the header and sorts lowest. Rows are deduplicated on
        all three columns. Other columns are ignored, and empty input adds no records.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
        pages = pages.select(
            F.col("page_id").cast("long"),
            _target_uri(F.col("url")).alias("url"),
            payload,
        )
        pages = pages.withColumn("address", address_of("payload"))
        self._add(
            _build_page_heads(
                pages,
                f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
                min_revisit_bytes,
            ),
            pages,
        )

    def add_records(self, records: DataFrame) -> None:
        """Append records of any type unchanged, e.g. from `read_warc_files`. Duplicate records are kept."""
        parts = split_records(records).withColumn("address", address_of("payload"))
        self._add(parts, parts)

    def payloads(self) -> DataFrame:
        """Return each stored `payload` with its `address`. A digest mismatch fails the job."""
        corruption_error = F.raise_error(
            F.concat(F.lit("Damaged payload at "), F.hex("address"))
        )
        verified_payload = F.when(
            address_of("payload") == F.col("address"), F.col("payload")
        ).otherwise(corruption_error)
        return self._read("payloads").withColumn("payload", verified_payload)

    def records(self) -> DataFrame:
        """Reconstruct every archived `record`, in arbitrary order. A missing or corrupt payload fails the job."""
        heads = self._read("heads")
        missing_error = F.raise_error(
            F.concat(F.lit("No payload at "), F.hex("address"))
        )
        joined = lookup(
            heads.where("address IS NOT NULL"),
            hint_no_broadcast(self.payloads()),
            "address",
        )
        parts = joined.select(
            "head", F.coalesce("payload", missing_error).alias("payload")
        ).union(heads.where("address IS NULL").select("head", F.lit(b"")))
        return parts.select(
            F.concat("head", "payload", F.lit(RECORD_END)).alias("record")
        )

    def _add(self, heads: DataFrame, payloads: DataFrame) -> None:
        new_payloads = payloads.where("length(payload) > 0").select(
            "address", "payload"
        )
        if StoragePath(self.spark, f"{self.folder}/payloads").exists():
            new_payloads = self._not_stored(new_payloads)
        # Deduplicate on the payload bytes, map-side first. On a hash collision, both payloads are kept.
        self._append(new_payloads.distinct(), "payloads")
        if (
            not self._read("payloads")
            .groupBy("address")
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            raise ValueError(f"Different payloads share an address in {self.folder}")
        self._append(heads.select("address", "head"), "heads")

    def _not_stored(self, payloads: DataFrame) -> DataFrame:
        stored = self._read("payloads").withColumnRenamed("payload", "stored")
        if not self.compare_stored:
            return lookup(
                payloads,
                hint_no_broadcast(stored.select("address")),
                "address",
                "left_anti",
            )
        joined = lookup(
            payloads,
            hint_no_broadcast(
                stored.where(build_membership_filter(payloads, "address"))
            ),
            "address",
        )
        mismatch_error = F.raise_error(
            F.concat(F.lit("Other bytes are stored at "), F.hex("address"))
        )
        is_new = F.when(F.col("stored") != F.col("payload"), mismatch_error).otherwise(
            F.isnull("stored")
        )
        return joined.where(is_new).drop("stored")

    def _read(self, table: str) -> DataFrame:
        return (
            apply_defaults(self.spark)
            .read.schema(_SCHEMAS[table])
            .parquet(f"{self.folder}/{table}")
        )

    def _append(self, df: DataFrame, table: str) -> None:
        df.write.parquet(f"{self.folder}/{table}", mode="append", compression="zstd")


def _build_page_heads(pages: DataFrame, date: str, min_revisit_bytes: int) -> DataFrame:
    """Build the `address` and `head` of each page's record. Revisit detection shuffles digests, not payloads."""
    captures = pages.select(
        "page_id",
        "url",
        "address",
        F.length("payload").alias("n_bytes"),
        base32_sha1("payload").alias("sha1"),
    )
    captures = materialize(captures.distinct(), "captures").withColumns(
        {"content": F.coalesce("address", F.lit(b"")), "record_id": _record_id(date)}
    )
    originals = captures.groupBy("content").agg(
        F.max(F.struct("page_id", "record_id", "url")).alias("original")
    )
    is_revisit = (F.col("n_bytes") >= min_revisit_bytes) & (
        F.col("record_id") != F.col("original.record_id")
    )
    http_header = build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.col("n_bytes"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("n_bytes")),
    }
    return lookup(captures, hint_no_broadcast(originals), "content").select(
        F.when(~is_revisit, F.col("address")).alias("address"),
        F.concat(build_header("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("head"),
    )


def _target_uri(url: Column) -> Column:
    def percent_encode(text: Column, character: str) -> Column:
        return F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))

    return reduce(percent_encode, " \t\r\n", F.coalesce(url, F.lit("about:blank")))


def _record_id(date: str) -> Column:
    """Derive a deterministic version 8 UUID from the capture, so task retries produce the same ID."""
    digest = F.sha2(
        F.to_json(F.struct("page_id", "url", "address", F.lit(date).alias("date"))), 256
    )
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
