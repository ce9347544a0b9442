"""Tests for column functions, run windows and audit rules."""

from datetime import date
from decimal import Decimal

import pytest

from claimsieve import AuditRules, RunWindow, SchemeSelection
from claimsieve.functions import codes, dates, text


def assert_maps(spark, column_fn, cases: dict) -> None:
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert dict(df.select("value", column_fn("value")).collect()) == cases


def test_parse_date_accepts_all_supported_formats(spark):
    date_strings = [
        "20240401",
        "4/1/24 0:00",
        "04/01/24 23:59",
        " 4/1/24 ",
        "4/1/2024",
        "2024-04-01",
        "2024-04-01 10:00:00",
    ]
    date_strings += [
        "2024-04-01 10:00:00.123",
        "2024/04/01",
        "1-apr-24",
        "01-APR-24",
        "01-04-2024",
        "april 01, 2024",
    ]
    cases = dict.fromkeys([*date_strings, "Monday, April 01, 2024"], date(2024, 4, 1))
    assert_maps(
        spark,
        dates.parse_date,
        {**cases, "3/9/98": date(2098, 3, 9), "2/29/24": date(2024, 2, 29)},
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid_dates = [
        None,
        "",
        "TBD",
        "2/30/24",
        "2/29/23",
        "13/1/24",
        "4/1/24 24:30",
        "4/1/024",
        "2024-4-1",
        "4/1/24\n",
    ]
    invalid_dates += [
        "00000101",
        "Monday, 4/1/24",
        "Apr 01, 2024",
        "April 1, 2024",
        "2024-04-01T10:00:00",
        "45383",
    ]
    assert_maps(spark, dates.parse_date, dict.fromkeys(invalid_dates))


def test_parse_date_can_be_restricted_to_settlement_formats(spark):
    cases = {
        "20240401": date(2024, 4, 1),
        "4/1/24 9:30": date(2024, 4, 1),
        "4/1/2024": None,
        "2024-04-01": None,
    }
    assert_maps(
        spark,
        lambda value: dates.parse_date(value, dates.SETTLEMENT_DATE_FORMATS),
        cases,
    )


def test_period_start_returns_first_day_of_month(spark):
    assert_maps(
        spark,
        dates.period_start,
        {"202402": date(2024, 2, 1), "202413": None, "draft": None},
    )


def test_headers_are_normalized_to_column_names(spark):
    cases = {
        "Sr. No.": "sr_no",
        "Applicable %": "applicable",
        "PlanFor": "planfor",
        "_a__b\n": "a_b",
        "é%": "",
    }
    assert_maps(spark, text.column_name, cases)


def test_normalize_text_returns_lowercase_ascii_alphanumeric_tokens(spark):
    assert_maps(
        spark,
        text.normalize_text,
        {" Dento-Q  (x3)": "dento q x3", "Lustrène": "lustr ne", None: None},
    )


def test_plain_number_strips_redundant_zeros_without_losing_precision(spark):
    long_number = "123456789012345678901234567890123456789012.5"
    cases = {
        "10": "10.0",
        " 010.500 ": "10.5",
        "0": "0.0",
        "00.0": "0.0",
        long_number: long_number,
        "3.": None,
        "-1": None,
    }
    assert_maps(spark, text.plain_number, cases)


def test_base_code_strips_variant_letter_only_for_national_plans(spark):
    cases = {
        " LTR2404N01A ": "LTR2404N01",
        "LTR2404N01_NC": "LTR2404N01_N",
        "LTR2404E01A": "LTR2404E01A",
    }
    assert_maps(
        spark,
        codes.base_code,
        {**cases, "LTR2404N": "LTR2404N", "LTR2404N01a": "LTR2404N01a"},
    )


def test_is_return_document_checks_third_id_segment(spark):
    assert_maps(
        spark,
        codes.is_return_document,
        {"A-24-R1": True, "R-R-I1": False, "A-24-r1": False, "R-R": False},
    )


def test_window_ending_on_cutoff_day_uses_mid_month_cycle():
    month_window = RunWindow.between("2024-04-01", "2024-04-30")
    assert (month_window.period, month_window.fortnight) == ("202404", False)
    assert month_window.first_half() == RunWindow.between(
        date(2024, 4, 1), date(2024, 4, 14)
    )
    assert RunWindow.between("2024-04-01", "2024-04-15", cutoff_day=15).fortnight


@pytest.mark.parametrize(
    ("start", "end"), [("2024-04-10", "2024-04-09"), ("2024-03-31", "2024-04-01")]
)
def test_window_rejects_reversed_or_cross_month_range(start, end):
    with pytest.raises(ValueError):
        RunWindow.between(start, end)


def test_rules_are_parsed_from_json_settings():
    rules = AuditRules.from_dict(
        {"rate_tolerance": 0.1, "waived_returns": {"period": "202402", "codes": ["A"]}}
    )
    assert rules == AuditRules(
        rate_tolerance=Decimal("0.1"),
        waived_returns=SchemeSelection("202402", codes=("A",)),
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"tolerance": 1},
        {"enforce_variety": "false"},
        {"waived_returns": {"codes": "LTR1"}},
    ],
)
def test_rules_reject_unknown_keys_and_invalid_types(settings):
    with pytest.raises(ValueError):
        AuditRules.from_dict(settings)


def test_explicit_codes_take_precedence_over_exceptions(spark):
    rows = [("202402", code) for code in ("A_MRI", "B_MRI", "C_MRI", "D", "E")] + [
        ("202403", "A_MRI")
    ]
    selection = SchemeSelection(
        "202402",
        patterns=("%MRI",),
        exceptions=("B_MRI", "C_MRI"),
        codes=("C_MRI", "D"),
    )
    selected_df = spark.createDataFrame(
        rows, "period string, scheme_code string"
    ).where(selection.matches())
    assert sorted(selected_df.collect()) == [
        ("202402", "A_MRI"),
        ("202402", "C_MRI"),
        ("202402", "D"),
    ]
