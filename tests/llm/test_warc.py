"""Round-trip tests for the WARC archive. All pages and records are synthetic."""

import gzip
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from pathlib import Path
from uuid import UUID

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimsieve.llm import queries, warc_archive
from claimsieve.llm.warc_archive import Archive
from claimsieve.llm.warc_records import (
    parse_records,
    read_warc_files,
    resolve_revisits,
    write_warc_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)
WARC_LIKE_PAYLOAD = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def make_pages_df(spark, rows: list[tuple]):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def record(warc_type: str, content_type: str, block: bytes) -> bytes:
    fields = (
        f"warc-type:{warc_type}\r\nX-Note: é\r\n folded\r\nContent-Type: {content_type}"
    )
    return (
        f"WARC/1.0\r\n{fields}\r\ncontent-length:  {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def count_records_by_content(records_df) -> Counter:
    return Counter(bytes(row.record) for row in records_df.collect())


def build_reference_listing(pages: list[tuple]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    max_page_ids = {payload: page_id for page_id, payload in payloads.items()}
    return [
        (page_id, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if max_page_ids[payload] == page_id
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


@pytest.mark.parametrize(
    "with_rows", [True, False], ids=["odd and sample pages", "empty"]
)
def test_archived_pages_matches_python_reference(
    spark, sample_dir, tmp_path, with_rows
):
    texts = [*EDGE_CASE_TEXTS, WARC_LIKE_PAYLOAD, "\r\n", "X"] * 2 + ["hot"] * 200
    pages = [
        (-1 - index, (None, "http://a.example/é")[index % 2], text)
        for index, text in enumerate(texts)
    ]
    pages = [
        *pages,
        *map(tuple, queries.read_table(spark, sample_dir, "pages").collect()),
    ] * with_rows
    make_pages_df(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    listing_df = queries.archived_pages(spark, str(tmp_path))
    assert [dtype for _, dtype in listing_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
        "bigint",
    ]
    assert sorted(listing_df.collect()) == build_reference_listing(pages)


def test_add_pages_writes_valid_records_and_keeps_small_duplicates_as_responses(
    spark, archive
):
    injection_url = "http://a.example/x y\r\nWARC-Type: revisit"
    pages = [
        (1, injection_url, "long é"),
        (None, "u", "long é"),
        *[(2, None, "long é")] * 2,
        (3, "u", "s"),
        (4, "u", "s"),
    ]
    archive.add_pages(make_pages_df(spark, pages), min_revisit_bytes=2)
    for raw_record in count_records_by_content(archive.records()):
        header, block = raw_record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block) - 4 and block.startswith(
            b"HTTP/1.1 200"
        )
        assert UUID(fields["WARC-Record-ID"].strip("<>")).version == 8
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
    resolved_df = resolve_revisits(parse_records(archive.records()))
    assert Counter(
        map(
            tuple,
            resolved_df.selectExpr(
                "page_id", "url", "refers_to", "string(payload)"
            ).collect(),
        )
    ) == Counter(
        [
            (1, "http://a.example/x%20y%0D%0AWARC-Type:%20revisit", 2, "long é"),
            (None, "u", 2, "long é"),
            (2, "about:blank", None, "long é"),
            *[(page_id, "u", None, "s") for page_id in (3, 4)],
        ]
    )
    assert archive.payloads().count() == 2


@pytest.mark.parametrize("compress", [True, False])
def test_external_warc_files_round_trip_with_deduplicated_payloads(
    spark, archive, tmp_path, compress
):
    binary_payload = bytes(range(256)) * 3000 + WARC_LIKE_PAYLOAD.encode()
    http_type = "application/http; msgtype=response"
    records = [
        record("warcinfo", "application/warc-fields", b"software: none\r\n"),
        record("request", "application/http", b"GET / HTTP/1.1\r\n\r\n"),
        record(
            "response",
            http_type,
            b"HTTP/1.1 200 OK\r\nServer: \xff\xe0\r\n\r\n" + binary_payload,
        ),
        record("response", http_type, b"HTTP/1.1 200 cut off"),
        record("resource", "image/png", binary_payload),
        *[record("metadata", "text/plain", b"")] * 2,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    for name in ("a.warc", "b.warc.gz"):
        archive.add_records(read_warc_files(spark, str(tmp_path / name)))
    assert sorted(bytes(row.payload) for row in archive.payloads().collect()) == [
        binary_payload,
        b"software: none\r\n",
    ]
    write_warc_files(archive.records(), str(tmp_path / "out"), compress)
    assert count_records_by_content(
        read_warc_files(spark, str(tmp_path / "out"))
    ) == Counter(records * 2)


@pytest.mark.parametrize(
    ("kept", "message"), [("true", "Damaged payload"), ("false", "No payload")]
)
def test_corrupt_or_missing_payload_raises_on_read(
    spark, archive, tmp_path, kept, message
):
    archive.add_pages(make_pages_df(spark, [(1, "u", "sound")]))
    # Write a deliberately corrupted copy of the archive.
    spark.read.parquet(f"{archive.folder}/heads").write.parquet(str(tmp_path / "heads"))
    archive.payloads().withColumn("payload", F.lit(b"soumd")).where(kept).write.parquet(
        str(tmp_path / "payloads")
    )
    with pytest.raises(SPARK_JOB_ERRORS, match=message):
        Archive(spark, str(tmp_path)).records().collect()


def test_hash_collision_within_batch_writes_no_records(spark, archive, monkeypatch):
    monkeypatch.setattr(
        warc_archive, "address_of", lambda payload: F.substring(payload, 1, 1)
    )
    with pytest.raises(ValueError, match="share an address"):
        archive.add_pages(make_pages_df(spark, [(1, "u", "one"), (2, "u", "other")]))
    assert not Path(archive.folder, "heads").exists()


def test_append_detects_hash_collision_with_stored_payload(spark, archive, monkeypatch):
    monkeypatch.setattr(
        warc_archive, "address_of", lambda payload: F.substring(payload, 1, 1)
    )
    archive.add_pages(make_pages_df(spark, [(1, "u", "one")]))
    with pytest.raises(SPARK_JOB_ERRORS, match="Other bytes are stored"):
        archive.add_pages(make_pages_df(spark, [(2, "u", "other"), (3, "u", "new")]))
    archive.add_pages(make_pages_df(spark, []))
    Archive(spark, archive.folder, compare_stored=False).add_pages(
        make_pages_df(spark, [(4, "u", "one")])
    )
    parsed_df = parse_records(archive.records()).selectExpr(
        "page_id", "string(payload)"
    )
    assert (
        sorted(parsed_df.collect()) == [(1, "one"), (4, "one")]
        and archive.payloads().count() == 1
    )


def test_rejects_truncated_files_and_non_warc_records(spark, archive, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record("resource", "text/plain", b"whole")[:-6])
    with pytest.raises(SPARK_JOB_ERRORS, match="stated length"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
    with pytest.raises(SPARK_JOB_ERRORS, match="Not a WARC record"):
        archive.add_records(
            spark.createDataFrame([(None,), (b"<html>",)], "record binary")
        )


def test_records_plan_has_no_python_udfs_or_broadcasts(spark, archive):
    archive.add_pages(make_pages_df(spark, [(1, "u", "x")]))
    assert not re.findall(
        "Python|Arrow|Broadcast",
        archive.records()._jdf.queryExecution().executedPlan().toString(),
    )
