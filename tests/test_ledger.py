"""Tests for the ledger and summaries: hand-calculated cases and invariants that hold for any input."""

from dataclasses import replace

import pytest

from claimsieve import AuditPlan, Inputs, RunWindow
from claimsieve.operators import summaries
from claimsieve.operators.claims import AUDIT_KEY
from tests.builders import (
    SCHEME_CODE,
    claim,
    make_inputs,
    line,
    return_line,
    collect_rows,
    rule,
    sheet_row,
    slab,
    two_slabs,
)
from tests.comparison import assert_tables_equal


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    sales = {
        "day 14": (SCHEME_CODE, "2024-04-14", 200),
        "day 15": (SCHEME_CODE, "2024-04-15", 150),
        "deferred": ("LSS1", "2024-04-03", 200),
        "in grace": ("LATE", "2024-04-12", 200),
        "past grace": ("LATE", "2024-04-13", 200),
        "returned": (SCHEME_CODE, "2024-04-20", 200),
        "from february": (SCHEME_CODE, "2024-02-20", 200),
        "unapproved": ("LOOSE", "2024-04-20", 205),
    }
    claims = [
        claim(invoice_id, amount, sale_date, code)
        for invoice_id, (code, sale_date, amount) in sales.items()
    ]
    invoice_lines = [
        line(invoice_id, day=sale_date)
        for invoice_id, (_, sale_date, _) in sales.items()
    ]
    return_lines = []
    for invoice_id in ("past grace", "returned", "from february", "unapproved"):
        claims.append(
            claim(f"{invoice_id} back", -50, "2024-04-25", sales[invoice_id][0])
        )
        return_lines.append(
            return_line(f"{invoice_id} back", invoice_id, 5, "2024-04-25")
        )
    inputs = make_inputs(
        spark,
        tmp_path_factory.mktemp("ledger"),
        claims=claims,
        invoice_lines=invoice_lines,
        document_lines=invoice_lines + return_lines,
        scheme_master=[
            *(
                row
                for code in (SCHEME_CODE, "LATE", "LOOSE")
                for row in two_slabs(code)
            ),
            slab(scheme_code="LSS1", members="A|B"),
            slab(scheme_code="LOOSE", feed="fallback"),
        ],
        scheme_sheets=[
            sheet_row(),
            *(
                sheet_row(sheet, "LATE", end_date="4/10/24")
                for sheet in ("primary", "secondary", "settlement")
            ),
        ],
        release_rules=[rule("L"), rule("LSS")],
        products=[
            {"product_id": "A", "brand": "Sudvara"},
            {"product_id": "B", "brand": "Brivane"},
        ],
        brand_map=[
            {"brand": brand, "family": brand} for brand in ("SUDVARA", "BRIVANE")
        ],
    )
    return AuditPlan(inputs, RunWindow.between("2024-04-01", "2024-04-30"))


@pytest.fixture(scope="module")
def entries(plan):
    return {row.invoice_id: row for row in plan.written("claim_ledger").collect()}


def test_payout_depends_on_cutoff_date_and_scheme_class(entries):
    payouts = [
        (entries[invoice_id].first_payout, entries[invoice_id].second_payout)
        for invoice_id in ("day 14", "day 15", "deferred")
    ]
    assert payouts == [(200, 0), (0, 150), (0, 200)]
    assert entries["deferred"].fortnight_remark == "Not Consider - Laundry Plan"


def test_underclaim_yields_negative_wrong_rate(entries):
    assert (entries["day 15"].wrong_rate, entries["day 15"].monthly_remark) == (
        -50,
        "Wrong Rate",
    )
    assert entries["day 14"].monthly_remark == "Verified"


def test_grace_period_applies_to_date_check_but_not_settlement_check(entries):
    checks = [
        (entries[invoice_id].date_check, entries[invoice_id].past_settlement)
        for invoice_id in ("in grace", "past grace")
    ]
    assert checks == [("Match", True), ("Mismatch", True)]


def test_claim_past_settlement_is_disallowed_once(entries):
    assert (
        entries["past grace"].settlement_disallowance,
        entries["past grace"].return_disallowance,
    ) == (150, 0)


def test_claim_past_clawback_window_enters_ledger_without_disallowance(entries):
    february_entry = entries["from february"]
    assert (
        february_entry.period,
        february_entry.second_payout,
        february_entry.return_disallowance,
    ) == ("202404", 0, 0)
    assert february_entry.monthly_remark == "Sales return excluding partial return"


def test_unapproved_scheme_is_withheld_without_deducting_returns(plan):
    unapproved_df = plan.scheme_summary.where("scheme_code = 'LOOSE'")
    columns = (
        "status",
        "second_payout",
        "not_approved",
        "return_cm",
        "total_disallowance",
    )
    assert collect_rows(unapproved_df, *columns) == [("MISSING IN CS", 0, 155, 0, 5)]


@pytest.mark.parametrize(
    ("strict", "expected"), [(False, (75 + 80, 75 + 80)), (True, (75 + 80, 0))]
)
def test_second_half_returns_count_in_both_months_unless_strict(plan, strict, expected):
    rules = replace(plan.rules, strict_return_months=strict)
    site_summary_df = summaries.site_summary(
        plan.scheme_summary, plan.claim_ledger, plan.inputs.branches, plan.window, rules
    )
    assert collect_rows(site_summary_df, "return_cm", "return_pm") == [expected]


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return AuditPlan(Inputs(spark, messy_dir))


def test_ledger_has_one_row_and_at_most_one_payout_per_claim(messy):
    ledger_df = messy.written("claim_ledger")
    current_period_df = ledger_df.where("period = date_format(ship_date, 'yyyyMM')")
    assert collect_rows(current_period_df, *AUDIT_KEY, "amount") == collect_rows(
        messy.claims, *AUDIT_KEY, "amount"
    )
    assert ledger_df.count() == ledger_df.select(AUDIT_KEY).distinct().count()
    assert ledger_df.where(
        "first_payout != 0 AND second_payout != 0 OR return_disallowance < 0"
    ).isEmpty()


def test_site_total_equals_sum_of_paid_excluded_and_withheld(messy):
    assert messy.site_summary.where(
        "overall != considered + not_considered + not_approved"
    ).isEmpty()


def test_mid_month_ledger_ignores_rows_after_cutoff(spark, messy, messy_dir):
    date_columns = {
        "claims": "ship_date",
        "invoice_lines": "invoice_date",
        "document_lines": "document_date",
    }
    tables_at_cutoff = {
        name: getattr(messy.inputs, name).where(f"{date_column} <= '2024-03-14'")
        for name, date_column in date_columns.items()
    }
    plan_at_cutoff = AuditPlan(
        Inputs(spark, messy_dir, **tables_at_cutoff),
        RunWindow.between("2024-03-01", "2024-03-14"),
    )
    assert_tables_equal(
        messy.first_half.claim_ledger.where("period = '202403'"),
        plan_at_cutoff.claim_ledger.toArrow(),
    )
