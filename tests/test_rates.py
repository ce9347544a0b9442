"""Tests for the rate audit against hand-calculated results. Each invoice is named after its test case."""

from dataclasses import replace

import pytest

from claimsieve import AuditPlan, AuditRules, RunWindow, SchemeSelection
from claimsieve.operators import rates
from tests.builders import claim, make_inputs, line, collect_rows, slab, two_slabs


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    default_scheme_cases = {
        "correct": (20, 200),
        "upper bound": (19, 190),
        "at tolerance": (20, 200.2),
        "no slab": (9, 45),
    }
    default_scheme_cases |= {
        "over tolerance": (20, 200.21),
        "too little": (20, 150),
        "reversal": (-20, -150),
    }
    custom_scheme_cases = {
        "per unit": 70,
        "by value": 200,
        "capped": 200,
        "limited": 200,
        "two groups": 200,
        "lfg1": 500,
    }
    scheme_master = [
        *two_slabs(),
        slab(rate=3, scheme_code="per unit", get_type="DISCOUNT every"),
        slab(1000, 1999, 5, "by value", scheme_type="Value"),
        slab(2000, 9999, 10, "by value", scheme_type="Value"),
        *two_slabs("capped", cap=150),
        *two_slabs("limited", usage_limit=1),
        *two_slabs("two groups"),
        slab(scheme_code="two groups", group_name="Group_Level2", members="Z"),
        slab(rate=5, scheme_code="shared", members="A|B"),
        slab(rate=20, scheme_code="shared", group_name="Group_Level2", members="B"),
        slab(scheme_code="matched twice", members="A| a "),
        slab(scheme_code="matched twice", level_type="brand", members="velmiq"),
        slab(1, 30, 5, "overlap"),
        slab(10, 99, 8, "overlap"),
        *two_slabs("lfg1"),
    ]
    claims = [
        *(claim(name, amount) for name, (_, amount) in default_scheme_cases.items()),
        *(
            claim(name, amount, scheme_code=name)
            for name, amount in custom_scheme_cases.items()
        ),
        *(
            claim(name, 1, scheme_code=name)
            for name in ("shared", "matched twice", "overlap")
        ),
        claim("limited again", 200, "2024-04-20", "limited"),
        claim("instalments", 150),
        claim("instalments", 150),
        claim("instalments", 50),
    ]
    lines = [
        *(line(name, qty) for name, (qty, _) in default_scheme_cases.items()),
        *(
            line(name, net=1900)
            for name in (
                *custom_scheme_cases,
                "matched twice",
                "overlap",
                "instalments",
            )
        ),
        line("limited again", day="2024-04-20"),
        line("shared", 10),
        line("shared", 10, product_id="B"),
    ]
    products = [{"product_id": "A", "brand": "VELMIQ "}]
    folder = tmp_path_factory.mktemp("rates")
    return AuditPlan(
        make_inputs(
            spark,
            folder,
            claims=claims,
            lines=lines,
            scheme_master=scheme_master,
            products=products,
        )
    )


def test_flags_claims_outside_tolerance(plan):
    assert collect_rows(
        plan.rate_audit, "invoice_id", "expected", "difference", "reason"
    ) == [
        ("by value", 100, 100, "NA"),
        ("capped", 150, 50, "Slab max limit applied"),
        ("lfg1", 500, 0, "NA"),
        ("limited again", 0, 200, "Retailer Apply count issue"),
        ("matched twice", 200, 199, "NA"),
        ("over tolerance", 200, 0.21, "NA"),
        ("overlap", 160, 159, "NA"),
        ("per unit", 60, 10, "NA"),
        ("reversal", -200, 50, "NA"),
        ("shared", 250, 249, "NA"),
        ("too little", 200, 50, "NA"),
        ("upper bound", 95, 95, "NA"),
    ]


def test_missing_group_disallows_claim_when_all_groups_are_enforced(plan):
    strict_audit = AuditPlan(
        plan.inputs, rules=AuditRules(enforce_all_groups=True)
    ).rate_audit
    assert collect_rows(
        strict_audit.where("invoice_id = 'two groups'"), "expected", "reason"
    ) == [(0, "All groups not satisfied")]


def test_second_half_claims_of_listed_schemes_are_disallowed_only_at_month_end(plan):
    rules = replace(
        plan.rules, second_half_disallowed=SchemeSelection(codes=("limited", "capped"))
    )
    expected_discounts = plan.expected_discount.where(
        "scheme_code IN ('limited', 'capped')"
    )
    month_end = RunWindow()
    mid_month = RunWindow().first_half()
    assert collect_rows(
        rates.rate_audit(expected_discounts, month_end, rules),
        "invoice_id",
        "expected",
        "reason",
    ) == [("limited again", 0, "NA")]
    assert ("capped",) in collect_rows(
        rates.rate_audit(expected_discounts, mid_month, rules), "invoice_id"
    )
