"""Queries for the claim ledger and its components. Each runs only the audits that its columns depend on."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.config import AuditRules, SchemeSelection
from claimsieve.operators import blind_spots, ledger
from claimsieve.operators.claims import AUDIT_KEY, SCHEME_KEY
from claimsieve.operators.relational import hint_shuffle_hash, lookup
from claimsieve.plans import jobs
from claimsieve.plans.audit import AuditPlan
from claimsieve.plans.invoice_feed import InvoiceFeed
from claimsieve.run_window import RunWindow
from claimsieve.session import run_concurrently
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.warehouse import Warehouse

FEBRUARY_HOLD = SchemeSelection(
    "202402",
    patterns=("%MRI",),
    exceptions=("LTR2401N00000108_MRI",),
    codes=("LTR2401N00000102", "LTT2401N00000104"),
)

_PAYOUTS = ("first_payout", "second_payout")


def ledger_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims in each month's ledger, enriched with outlet and invoice header columns."""
    plan = AuditPlan(Inputs(spark, data_dir))
    outlet_cols = (
        "distributor_id",
        "retailer_id",
        "retailer_name",
        "branch_id",
        "branch_name",
        "site",
    )
    scheme_cols = ("scheme_month", "scheme_name", "scheme_start", "scheme_end")
    header_cols = ("channel", "sub_channel", "invoice_date")
    return plan.located(plan.population).select(
        *AUDIT_KEY, *outlet_cols, *header_cols, *scheme_cols, "amount"
    )


def claim_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ledger claim against the approved dates and the settlement date."""
    plan = AuditPlan(Inputs(spark, data_dir))
    df = ledger.with_invoice_header(
        plan.population, plan.inputs.invoice_lines, plan.window
    )
    claimed_schemes = plan.claims.select(SCHEME_KEY).distinct()
    terms = ledger.approval_terms(
        claimed_schemes, plan.inputs.scheme_sheets, plan.inputs.scheme_mapping
    )
    checked = ledger.with_settlement(
        ledger.with_date_check(
            lookup(df, hint_shuffle_hash(terms), SCHEME_KEY), plan.rules
        )
    )
    return checked.select(
        *AUDIT_KEY,
        "presence",
        "date_check",
        "past_settlement",
        "settlement_disallowance"
    )


def release_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each ledger claim is paid at mid-month, at month end or not at all."""
    payouts = _build_claim_payouts(AuditPlan(Inputs(spark, data_dir)))
    return payouts.select(
        *AUDIT_KEY, "amount", "deferred", "late", *ledger.RELEASE_COLUMNS, *_PAYOUTS
    )


def hold_first_payout(
    spark: SparkSession, data_dir: str, hold: SchemeSelection = FEBRUARY_HOLD
) -> DataFrame:
    """Compute each ledger claim's payouts, withholding the mid-month payout for the schemes in `hold`."""
    payouts = _build_claim_payouts(
        AuditPlan(Inputs(spark, data_dir), rules=AuditRules(held_first_payouts=hold))
    )
    return payouts.select(*AUDIT_KEY, "amount", *_PAYOUTS, "held")


def claim_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remarks that explain how each ledger claim is treated in the two payouts."""
    return AuditPlan(Inputs(spark, data_dir)).remarked_claims.select(
        *AUDIT_KEY, "fortnight_remark", "monthly_remark"
    )


def claim_ledger(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Build the ledger of all claims with their outlets, audit results, payouts, disallowances and remarks."""
    return jobs.LEDGER.run_alone(spark, data_dir, window, warehouse, rules)


def ledger_from_feed(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-04-01",
    end: str = "2024-04-30",
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Load missing invoice feed periods into the warehouse, then build one ledger from the stored headers."""
    store = Warehouse(spark, warehouse)
    InvoiceFeed(store).deliver_missing(Inputs(spark, data_dir).invoice_lines)
    return claim_ledger(
        spark, data_dir, RunWindow.between(start, end), store.root, rules
    )


def fortnight_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as of each mid-month payout. The month-end run replaces this version."""
    return AuditPlan(Inputs(spark, data_dir), RunWindow().first_half()).claim_ledger


def disallowance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each ledger claim's disallowance by cause."""
    plan = AuditPlan(Inputs(spark, data_dir))
    faults = plan.ledger_extract(["invoice_id", *ledger.FAULT_COLUMNS])
    return ledger.with_components(faults, plan.window).select(
        *AUDIT_KEY, "amount", *ledger.COMPONENTS
    )


def missed_return_disallowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clawbacks on first-half claims that neither the mid-month nor the month-end summary deducts."""
    plan = AuditPlan(Inputs(spark, data_dir))
    monthly, fortnight = run_concurrently(
        spark, _build_settlement_checks, [plan, plan.first_half]
    )
    return blind_spots.missed_return_disallowance(monthly, fortnight, plan.window)


def _build_claim_payouts(plan: AuditPlan) -> DataFrame:
    terms, _ = plan.all_written("release_terms", "return_audit")
    return ledger.with_payouts(
        lookup(plan.population, hint_shuffle_hash(terms), SCHEME_KEY), plan.rules
    )


def _build_settlement_checks(plan: AuditPlan) -> DataFrame:
    terms, _ = plan.all_written("payout_terms", "return_audit")
    return ledger.with_settlement(
        lookup(
            plan.population.where("clawback > 0"), hint_shuffle_hash(terms), SCHEME_KEY
        )
    )
