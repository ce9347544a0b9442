"""Tests for the distributor statement, site summaries and payout reconciliation on one hand-calculated month."""

import csv
from pathlib import Path

import pytest

from claimsieve import AuditPlan, Inputs, RunWindow
from claimsieve.operators import statement
from claimsieve.plans import jobs
from claimsieve.queries import payouts
from claimsieve.session import run_concurrently
from tests.builders import SCHEME_CODE, collect_rows, write_tables
from tests.worked_month import build_worked_example_tables

# Expected (first_half, second_half) for lines 1 to 22. Second-half laundry claims have a remark that maps to no line.
LINES = [
    (21520, 2991),
    *[(1000, 100), (2000, 200), (3000, 300), (4000, 400), (5000, 0), (6000, 600)],
    *[(-10, -1), (-20, -2), (-30, -3), (-40, -4), (-50, 0), (-60, -6)],
    *[(-200, -300), (-95, -30), (0, -75), (-11, -13), (-17, -19), (-3, -4)],
    *[(727, 1922), (0, 0), (727, 1922)],
]
NUMBERED_LINES = [(line_no, *amounts) for line_no, amounts in enumerate(LINES, start=1)]
HALF_MONTH_COLUMNS = ("line_no", "first_half", "second_half")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("month"), **build_worked_example_tables()
    )


@pytest.fixture(scope="module")
def plan(spark, folder):
    return AuditPlan(Inputs(spark, folder))


def test_all_statement_lines_match_expected_amounts(plan):
    assert collect_rows(plan.distributor_statement, *HALF_MONTH_COLUMNS, "total") == [
        (*row, row[1] + row[2]) for row in NUMBERED_LINES
    ]


def test_statement_components_match_expected_amounts(plan):
    claim_lines = statement.statement_claim_lines(
        plan.remarked_claims, plan.window, plan.rules
    )
    assert collect_rows(claim_lines, *HALF_MONTH_COLUMNS) == NUMBERED_LINES[:13]
    assert (
        collect_rows(plan.statement_audit_lines, *HALF_MONTH_COLUMNS)
        == NUMBERED_LINES[13:18]
    )
    assert collect_rows(
        statement.untagged_returns(plan.inputs.document_lines, plan.window)
    ) == [("202404", "D1", -3, -4)]


def test_mid_month_site_summary(plan):
    claim_totals = (21520, 723, 20797, 0)
    deductions = (95, 11, 200, 17, 0, 0)
    assert collect_rows(plan.first_half.site_summary) == [
        ("202404", "D1", None, None, *claim_totals, *deductions, 323, 400)
    ]


def test_payout_reconciliation_itemises_every_difference(plan):
    assert plan.payout_reconciliation.first().asDict() == {
        **{"period": "202404", "distributor_id": "D1", "statement_payment": 2649},
        **{
            "excluded_but_released": 4950 + 5940,
            "released_twice": 0,
            "not_released": 7,
            "untagged_returns": -7,
        },
        **{
            "not_approved": 0,
            "claim_faults": 685,
            "further_returns": 75,
            "net_payable": 12779,
        },
    }


def test_advice_itemises_deductions_and_is_overwritten_by_empty_rerun(
    spark, plan, warehouse, tmp_path
):
    advice = jobs.ADVICE.run(plan, warehouse)
    assert collect_rows(
        advice, "cycle", "invoice_id", "cause", "deducted", "reason"
    ) == [
        ("fortnight", "channel early", "wrong_channel", 200, None),
        ("fortnight", "date early", "wrong_date", 17, None),
        ("fortnight", "free early", "free_goods", 11, None),
        ("fortnight", "rate early", "wrong_rate", 95, "NA"),
        ("monthly", "channel late", "wrong_channel", 300, None),
        ("monthly", "date late", "wrong_date", 19, None),
        ("monthly", "free late", "free_goods", 13, None),
        ("monthly", "rate late", "wrong_rate", 30, "NA"),
        ("monthly", "returned", "return_cm", 75, "back"),
        ("monthly", "returned", "return_pm", 75, "back"),
    ]

    def read_report_distributor_ids() -> list[str]:
        files = Path(warehouse.root).glob(
            "reports/deductions/month=202404/distributor=D1/*.csv"
        )
        return [
            row["distributor id"]
            for path in files
            for row in csv.DictReader(path.read_text().splitlines())
        ]

    assert read_report_distributor_ids() == ["D1"] * 10
    payouts.deduction_advice(
        spark,
        write_tables(tmp_path / "empty"),
        RunWindow(months=("202404",)),
        warehouse.root,
    )
    assert read_report_distributor_ids() == []


def test_readiness_check_reports_missing_reference_data(plan):
    gaps = collect_rows(
        plan.readiness_check.where(
            f"scheme_code IN ('X9', 'LFG1', 'LAPSED', '{SCHEME_CODE}')"
        )
    )
    assert [(gap, code, kind, amount) for _, gap, code, _, _, kind, amount in gaps] == [
        ("no_approval", "LFG1", "Normal", 24),
        ("no_approval", "X9", "Sitecode", 7),
        ("no_mapping", "LAPSED", "Normal", 36),
        ("no_mapping", "X9", "Sitecode", 7),
        ("no_master", "LAPSED", "Normal", 36),
        ("no_master", "LFG1", "Normal", 24),
        ("no_master", "X9", "Sitecode", 7),
        ("no_rule", "X9", "Sitecode", 7),
    ]


def test_statement_for_date_range_counts_each_finding_once(spark, folder):
    expected_deductions_by_range = {
        ("01", "14"): [(14, -200, 0), (15, -95, 0)],
        ("08", "14"): [(14, -200, 0), (15, 0, 0)],
        ("01", "20"): [(14, -200, 0), (15, -95, -30)],
        ("18", "30"): [(14, 0, -300), (15, 0, -30)],
    }

    def collect_channel_and_rate_deductions(day_range: tuple[str, str]) -> list[tuple]:
        lines = payouts.distributor_statement(
            spark, folder, RunWindow.between(*(f"2024-04-{day}" for day in day_range))
        )
        return collect_rows(lines.where("line_no IN (14, 15)"), *HALF_MONTH_COLUMNS)

    assert run_concurrently(
        spark, collect_channel_and_rate_deductions, expected_deductions_by_range
    ) == list(expected_deductions_by_range.values())


def test_site_summaries_respect_cycle_and_start_date(spark, folder):
    window = RunWindow.between("2024-04-08", "2024-04-14")
    queries = (payouts.site_summary_fortnight, payouts.site_summary_monthly)
    fortnight, monthly = run_concurrently(
        spark, lambda query: query(spark, folder, window), queries
    )
    assert collect_rows(fortnight, "overall", "wrong_channel") == [(200, 200)]
    assert collect_rows(
        monthly, "overall", "considered", "wrong_channel", "return_pm"
    ) == [(200, 0, 0, 0)]


def test_job_rejects_plan_from_wrong_cycle(plan, warehouse):
    with pytest.raises(ValueError, match="other cycle"):
        jobs.MONTHLY_SITES.run(plan.first_half, warehouse)
