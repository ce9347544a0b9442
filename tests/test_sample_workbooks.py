"""Tests that ingestion of the sample workbooks matches a naive reference implementation."""

from collections import Counter
from datetime import date, datetime

import pytest

from claimsieve.operators.deliveries import PRIMARY_COLUMNS, SECONDARY_COLUMNS
from claimsieve.queries import intake
from tests.plain_workbooks import (
    is_complete,
    read_reference_workbooks,
    has_primary_headers,
)


@pytest.fixture(scope="module")
def files(sample_dir):
    return read_reference_workbooks(sample_dir)


def assert_rows(actual_df, expected) -> None:
    assert expected and Counter(map(tuple, actual_df.collect())) == Counter(expected)


def parse_settlement_date(text: str) -> date | None:
    for date_format in ("%Y%m%d", "%m/%d/%y %H:%M", "%m/%d/%y"):
        try:
            return datetime.strptime(text.strip(" "), date_format).date()
        except ValueError:
            continue
    return None


def test_cells_match_reference(spark, sample_dir, files):
    expected = [
        (file.path, *position, text)
        for file in files
        for position, text in (file.cells or {}).items()
    ]
    assert_rows(intake.read_workbooks(spark, sample_dir), expected)


def test_headers_match_reference(spark, sample_dir, files):
    expected = [
        (
            file.path,
            col,
            file.cells[1, col],
            name,
            list(file.names.values()).count(name) > 1,
        )
        for file in files
        if file.cells
        for col, name in file.names.items()
    ]
    assert_rows(intake.clean_sheet_headers(spark, sample_dir), expected)


def test_settlements_match_reference(spark, sample_dir, files):
    expected = {
        (
            file.period,
            record["initiativecode"],
            *(
                record.get(name) if name in file.names.values() else ""
                for name in ("description", "initiativename")
            ),
            *(
                parse_settlement_date(record.get(name, ""))
                for name in ("initiativestartdate", "initiativeenddate")
            ),
        )
        for file in files
        if file.kind == "settlement"
        for record in file.records().values()
        if "initiativecode" in record
    }
    assert_rows(intake.ingest_settlements(spark, sample_dir), expected)


def test_secondary_approvals_match_reference(spark, sample_dir, files):
    expected = {
        (
            file.period,
            *(
                record.get(name, record.get(name.replace("_", "")))
                for name in SECONDARY_COLUMNS
            ),
        )
        for file in files
        if file.kind == "secondary"
        for record in file.records().values()
    }
    assert_rows(intake.ingest_secondary_approvals(spark, sample_dir), expected)


def test_primary_approvals_match_reference(spark, sample_dir, files):
    primary_files = [file for file in files if file.kind == "primary"]
    candidates = [
        (file.period, record)
        for file in primary_files
        if has_primary_headers(
            [other for other in primary_files if other.period == file.period]
        )
        for record in file.records().values()
        if is_complete(record)
    ]
    deduplicated = {}
    for period, record in sorted(
        candidates, key=lambda candidate: "sr_no" not in candidate[1]
    ):
        deduplicated.setdefault(
            (period, record.get("scheme_code")),
            (period, *map(record.get, PRIMARY_COLUMNS)),
        )
    assert_rows(
        intake.ingest_primary_approvals(spark, sample_dir), list(deduplicated.values())
    )


def test_rejected_deliveries_match_reference(spark, sample_dir, files):
    primary_files = [file for file in files if file.kind == "primary"]
    expected = {
        (file.period, "primary")
        for file in primary_files
        if not has_primary_headers(
            [other for other in primary_files if other.period == file.period]
        )
    }
    assert_rows(intake.refused_deliveries(spark, sample_dir).drop("reason"), expected)
