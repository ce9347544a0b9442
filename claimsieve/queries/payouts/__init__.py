"""Payout queries: summaries, the distributor statement and the close jobs that persist them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimsieve.config import AuditRules
from claimsieve.operators import reports, statement
from claimsieve.plans import jobs
from claimsieve.plans.audit import AuditPlan
from claimsieve.queries.ledger import FEBRUARY_HOLD
from claimsieve.queries.rates import PRICE_RESET_SCHEMES
from claimsieve.queries.returns import FEBRUARY_WAIVER
from claimsieve.run_window import RunWindow
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.warehouse import Warehouse

FEBRUARY_OVERRIDES = AuditRules(
    held_first_payouts=FEBRUARY_HOLD,
    waived_returns=FEBRUARY_WAIVER,
    second_half_disallowed=PRICE_RESET_SCHEMES,
)


def scheme_summary_fortnight(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Summarize claims, first payout and disallowances per distributor, site and scheme at mid-month."""
    return jobs.FORTNIGHT_SCHEMES.run_alone(spark, data_dir, window, warehouse, rules)


def scheme_summary_monthly(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Summarize claims, second payout and disallowances per distributor, site and scheme at month end."""
    return jobs.MONTHLY_SCHEMES.run_alone(spark, data_dir, window, warehouse, rules)


def site_summary_fortnight(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Compute the net amount payable to each site at mid-month."""
    return jobs.FORTNIGHT_SITES.run_alone(spark, data_dir, window, warehouse, rules)


def site_summary_monthly(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Compute the net amount payable to each site at month end."""
    return jobs.MONTHLY_SITES.run_alone(spark, data_dir, window, warehouse, rules)


def distributor_statement(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Build each distributor's monthly statement, sorted by the statement key."""
    return jobs.STATEMENT.run_alone(spark, data_dir, window, warehouse, rules).orderBy(
        statement.STATEMENT_KEY
    )


def deduction_advice(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Return deductions and their reasons per claim and payout, and write a report for each distributor."""
    return jobs.ADVICE.run_alone(spark, data_dir, window, warehouse, rules)


def export_site_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Write the month-end site summary as a rounded report with readable headers, and return its rows."""
    return reports.site_report(
        site_summary_monthly(spark, data_dir, warehouse=warehouse, rules=rules)
    )


def build_statement_claim_lines(
    spark: SparkSession, data_dir: str, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Build statement lines 1 to 13: each distributor's claims and the excluded programmes."""
    plan = AuditPlan(Inputs(spark, data_dir), rules=rules)
    return statement.statement_claim_lines(plan.remarked_claims, plan.window, rules)


def statement_audit_lines(
    spark: SparkSession, data_dir: str, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Build statement lines 14 to 18: the audit disallowances in each distributor's two payouts."""
    return AuditPlan(Inputs(spark, data_dir), rules=rules).statement_audit_lines


def payout_reconciliation(
    spark: SparkSession, data_dir: str, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Reconcile each distributor's final statement line with its site payouts, splitting the difference by cause."""
    return AuditPlan(Inputs(spark, data_dir), rules=rules).payout_reconciliation
