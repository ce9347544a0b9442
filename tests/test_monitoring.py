"""Tests for the monitoring reports on six hand-calculated claims. Each invoice's expected discount is 200."""

from decimal import Decimal

import pytest

from claimsieve import AuditPlan
from claimsieve.operators import compliance, risk
from tests.builders import (
    SCHEME_CODE,
    claim,
    make_df,
    make_inputs,
    line,
    collect_rows,
    rule,
    two_slabs,
)


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    claims = [
        claim("I1", 250, "2024-01-05", received_at="2024-01-14T23:59"),
        claim("I2", 204, "2024-03-05", received_at="2024-03-15T00:00"),
        claim("I3", 210, "2024-04-20", received_at="2024-05-03T10:00"),
        claim("I4", 210, "2024-04-20", retailer_id="R0", branch_id="B2"),
        claim("I5", 180, "2024-04-20", retailer_id="R2"),
        claim("I6", 200, "2024-04-20", distributor_id="D2", branch_id=None),
    ]
    inputs = make_inputs(
        spark,
        tmp_path_factory.mktemp("monitoring"),
        claims=claims,
        lines=[
            line(
                row["invoice_id"], day=row["ship_date"], retailer_id=row["retailer_id"]
            )
            for row in claims
        ],
        scheme_master=two_slabs(),
        release_rules=[rule()],
        branches=[
            {"branch_id": branch, "site": site}
            for branch, site in (("B1", "north "), ("B2", "North"))
        ],
    )
    return AuditPlan(inputs)


def test_flags_schemes_with_disallowance_above_two_percent(plan):
    kpis = compliance.compliance_kpis(
        plan.written("claim_ledger"), plan.window, plan.rules
    )
    assert collect_rows(
        kpis,
        "period",
        "scheme_code",
        "claimed",
        "approved",
        "disallowed_pct",
        "investigate",
    ) == [
        ("202401", SCHEME_CODE, 250, 200, 20, True),
        ("202403", SCHEME_CODE, 204, 200, pytest.approx(1.96078, 1e-5), False),
        ("202404", SCHEME_CODE, 800, 800, 0, False),
    ]


def test_disallowance_trend_handles_missing_months_and_tied_ranks(plan):
    trend = compliance.disallowance_trend(plan.written("claim_ledger"), plan.window)
    assert collect_rows(
        trend, "period", "distributor_id", "previous_pct", "disallowed_to_date", "place"
    ) == [
        ("202401", "D1", None, 50, 1),
        ("202403", "D1", None, 54, 1),
        ("202404", "D1", pytest.approx(1.96078, 1e-5), 54, 1),
        ("202404", "D2", None, 0, 1),
    ]


def test_top_disallowed_retailers_breaks_ties_by_id(plan):
    top_retailers = compliance.top_disallowed_retailers(
        *plan.all_written("claims", "rate_audit", "return_audit")
    )
    assert collect_rows(top_retailers, "period", "place", "retailer_id", "total") == [
        ("202401", 1, "R1", 50),
        ("202403", 1, "R1", 4),
        ("202404", 1, "R0", 10),
        ("202404", 2, "R1", 10),
    ]


def test_rollup_computes_subtotals_at_each_hierarchy_level(plan):
    rollup = compliance.claims_rollup(plan.claims, plan.inputs.branches).where(
        "depth = 0 OR period = '202404'"
    )
    assert collect_rows(rollup.drop("period", "reversed")) == [
        (0, None, None, None, 6, 3, 1254),
        (1, None, None, None, 4, 3, 800),
        (2, "D1", None, None, 3, 3, 600),
        (2, "D2", None, None, 1, 1, 200),
        (3, "D1", "NORTH", None, 3, 3, 600),
        (3, "D2", None, None, 1, 1, 200),
        (4, "D1", "NORTH", "B1", 2, 2, 390),
        (4, "D1", "NORTH", "B2", 1, 1, 210),
        (4, "D2", None, None, 1, 1, 200),
    ]


def test_claim_is_late_from_the_day_after_its_half_month_ends(plan):
    assert collect_rows(compliance.late_claims(plan.claims, plan.window)) == [
        ("202401", 1, "D1", 1, 0, 0, 0),
        ("202403", 1, "D1", 1, 1, 204, 1),
        ("202404", 2, "D1", 3, 1, 210, 3),
        ("202404", 2, "D2", 1, 0, 0, 0),
    ]


@pytest.mark.parametrize("amount", ["20000000000.000003", "999999999999.999999"])
def test_quantiles_preserve_amounts_beyond_double_precision(spark, amount):
    row = compliance.approx_claim_quantiles(
        make_df(spark, "claims", [claim(amount=amount, distributor_id=None)])
    ).first()
    assert row.p50 == row.p99 == row.max_amount == Decimal(amount)


def test_area_under_roc_distinguishes_close_scores(spark):
    rows = [(False, 1e-6), (True, 2e-6), (False, 3e-6), (True, 3e-6)]
    scored = spark.createDataFrame(rows, "overclaimed boolean, risk double")
    assert risk.area_under_roc(scored, "risk").first().auc == 2.5 / 4
