"""Tests for release rules, scheme classification and the channel audit against manually derived results."""

import pytest

from claimsieve import AuditPlan, AuditRules
from claimsieve.operators import channels, classification, release_rules
from claimsieve.operators.classification import LAUNDRY, MULTI_BRAND
from tests.builders import (
    claim,
    make_df,
    make_inputs,
    line,
    collect_rows,
    rule,
    sheet_row,
)


def test_rules_match_by_pattern_and_keyword(spark):
    rules = [
        rule("LTR____N"),
        rule("LTR", " not CONSIDER", use_keyword="Yes", keyword="FESTIVE"),
        rule("%_X", "perhaps"),
        rule("A.\\"),
        rule("LZY", use_keyword="Yes"),
        rule("LZY", use_keyword="NO"),
        rule(None),
    ]
    codes = (
        "LTR2404N1",
        "LTR2404N2",
        "LTR24N",
        "ltr2404n1",
        "AX",
        "X",
        "A.\\1",
        "AB\\1",
        "LZY1",
    )
    claims = [claim(scheme_code=code) for code in codes] + [
        claim(scheme_code="LTR2404N2", scheme_name="A festive one")
    ]
    matches = release_rules.match_rules(
        make_df(spark, "claims", claims), make_df(spark, "release_rules", rules)
    )
    resolved = collect_rows(
        release_rules.resolve_release_rules(matches),
        "scheme_code",
        "pattern",
        "fortnight_flag",
    )
    assert len(resolved) == len(codes)
    assert [row for row in resolved if row[1]] == [
        ("A.\\1", "A.\\", "Consider"),
        ("AX", "%_X", None),
        ("LTR2404N1", "LTR____N", "Consider"),
        ("LTR2404N2", "LTR", "Not Consider"),
    ]


@pytest.mark.parametrize("ignore_placeholder", [False, True])
def test_classifies_schemes_by_brand_set(spark, ignore_placeholder):
    rules = AuditRules(
        laundry_families=("a", "b"),
        single_brand_sets=(("d", "c"), ("c", "e")),
        ignore_placeholder_family=ignore_placeholder,
    )
    family_combinations = [
        "a b",
        "a b c",
        "a c",
        "c d e",
        "a na",
        "",
        "a",
        "c d",
        "e na c",
    ]
    brand_sets = spark.createDataFrame(
        [("202404", name, name.split()) for name in family_combinations],
        "period string, scheme_code string, families array<string>",
    )
    expected = {
        "a b": LAUNDRY,
        "a b c": LAUNDRY,
        "a c": MULTI_BRAND,
        "c d e": MULTI_BRAND,
    }
    if not ignore_placeholder:
        expected["a na"] = MULTI_BRAND
    assert (
        dict(
            collect_rows(
                classification.classify_schemes(brand_sets, rules),
                "scheme_code",
                "scheme_class",
            )
        )
        == expected
    )


def test_primary_or_secondary_sheet_can_allow_a_channel(spark, tmp_path):
    sheets = [
        sheet_row(scheme_code=" BY CHANNEL", plan_for="Retail, Online"),
        *(
            sheet_row(scheme_code=code, customer_type="Pharmacy")
            for code in ("wrong", "unknown", "rescued")
        ),
        sheet_row("secondary", "rescued", customer_type="Kiosk"),
        sheet_row("secondary", "unlisted", plan_for=""),
        sheet_row(scheme_code="last month", period="202403"),
    ]
    codes = ("by channel", "wrong", "unknown", "rescued", "unlisted", "last month")
    claims = [claim(code, scheme_code=code, channel="online") for code in codes]
    lines = [
        line(code, sub_channel=" " if code == "unknown" else "kiosk") for code in codes
    ]
    audit = AuditPlan(
        make_inputs(spark, tmp_path, claims=claims, lines=lines, scheme_sheets=sheets)
    ).channel_audit
    assert collect_rows(audit, "scheme_code", "verdict", "approval") == [
        ("by channel", channels.MATCHING, "Not in CS"),
        ("last month", channels.NOT_LISTED, "CS-Approved"),
        ("rescued", channels.MATCHING, "CS-Approved"),
        ("unknown", channels.MATCHING, "CS-Approved"),
        ("unlisted", channels.NOT_LISTED, "Not in CS"),
        ("wrong", channels.MISMATCH, "CS-Approved"),
    ]
