"""Tests for period closes: stored outputs, reruns, restarts and the CLI."""

import csv
import json
from decimal import Decimal
from pathlib import Path

import pytest

from claimsieve import AuditPlan, Inputs, RunWindow, Warehouse, cli
from claimsieve.plans import jobs
from tests.builders import collect_rows

MARCH = RunWindow.between("2024-03-01", "2024-03-31")
APRIL = RunWindow.between("2024-04-01", "2024-04-30")
MID_APRIL_OPTIONS = ("--start", "2024-04-01", "--end", "2024-04-14")


def list_warehouse_files(warehouse: Warehouse, pattern: str) -> list[Path]:
    files = sorted(Path(warehouse.root).glob(f"{pattern}/**/*.parquet"))
    assert files
    return files


@pytest.fixture(scope="module")
def inputs(spark, messy_dir):
    return Inputs(spark, messy_dir)


@pytest.fixture(scope="module")
def closed(spark, inputs, messy_dir, tmp_path_factory):
    """Return a warehouse populated by the March return audit and the April mid-month close."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("closed")))
    jobs.RETURN_AUDIT.run(AuditPlan(inputs, MARCH), warehouse)
    assert (
        cli.main(
            [
                "close",
                "--data",
                messy_dir,
                "--warehouse",
                warehouse.root,
                *MID_APRIL_OPTIONS,
            ]
        )
        == 0
    )
    return warehouse


def test_close_writes_report_per_gap_sorted_by_amount_descending(closed):
    reports_dir = Path(closed.root, "reports")
    report_names = {report_dir.name for report_dir in reports_dir.iterdir()}
    assert report_names >= {
        "no_rule",
        "no_master",
        "no_mapping",
        "no_approval",
        "sites_fortnight",
    }
    files = sorted(reports_dir.glob("no_rule/202404/*.csv"))
    amounts = [
        Decimal(row["amount"])
        for path in files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(amounts) > 1 and amounts == sorted(amounts, reverse=True)


def test_cli_reruns_single_job_with_custom_rules(closed, messy_dir, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"held_first_payouts": {"patterns": ["%"]}}))
    audit_files = list_warehouse_files(closed, "*_audit/*")
    options = ["--data", messy_dir, "--warehouse", closed.root, *MID_APRIL_OPTIONS]
    assert cli.main(["job", "claim_ledger", *options, "--rules", str(rules_path)]) == 0
    assert collect_rows(
        closed.table("claim_ledger").read().select("first_payout").distinct()
    ) == [(0,)]
    assert list_warehouse_files(closed, "*_audit/*") == audit_files
    assert cli.main(["job", "distributor_statement", *options]) == 1


def test_cli_writes_query_output(spark, messy_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "approval_overlap",
                "--data",
                messy_dir,
                "--output",
                str(tmp_path / "overlap"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "overlap")).count() > 0
