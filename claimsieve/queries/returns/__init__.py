"""Queries for the return audit, its intermediate steps and the returns that it does not cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.config import AuditRules, SchemeSelection
from claimsieve.functions.money import total
from claimsieve.operators import blind_spots, lines, return_chains, returns, statement
from claimsieve.operators.claims import AUDIT_KEY
from claimsieve.plans import jobs
from claimsieve.plans.audit import AuditPlan
from claimsieve.plans.line_feeds import DocumentFeed
from claimsieve.run_window import RunWindow
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.warehouse import Warehouse

FEBRUARY_WAIVER = SchemeSelection(
    "202402", patterns=("%MRI",), codes=("LTR2401N00000101", "LSS2401N00000103_K2")
)


def returned_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each negative claim to its original invoice and the promoted products that were returned."""
    return AuditPlan(Inputs(spark, data_dir)).returned_goods


def remaining_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's invoice baskets net of a month's returns."""
    return AuditPlan(Inputs(spark, data_dir)).remaining_baskets.drop("original_amount")


def reprice_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the discount on the products that remain after returns."""
    return AuditPlan(Inputs(spark, data_dir)).reprice_remaining


def compute_return_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate return documents and reversals per original claim, and compute the pro rata reversal."""
    return returns.return_totals(AuditPlan(Inputs(spark, data_dir)).return_links).drop(
        "returns_itself"
    )


def variety_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each group still meets its minimum distinct product count after returns."""
    return AuditPlan(Inputs(spark, data_dir)).variety_check


def return_audit(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Compute the discount to claw back because the remaining products no longer qualify for it."""
    return jobs.RETURN_AUDIT.run_alone(spark, data_dir, window, warehouse, rules)


def audit_returns_from_feed(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-04-01",
    end: str = "2024-04-30",
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Load missing document feed periods into the warehouse, then audit one month's returns from the aggregates."""
    store = Warehouse(spark, warehouse)
    DocumentFeed(store).deliver_missing(Inputs(spark, data_dir).document_lines)
    return return_audit(
        spark, data_dir, RunWindow.between(start, end), store.root, rules
    )


def waive_return_disallowance(
    spark: SparkSession,
    data_dir: str,
    waiver: SchemeSelection = FEBRUARY_WAIVER,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the return audit table, then update it to waive the clawback for the schemes in `waiver`."""
    store = Warehouse(spark, warehouse)
    jobs.RETURN_AUDIT.run(AuditPlan(Inputs(spark, data_dir)), store)
    return jobs.waive_stored_returns(store, waiver).select(
        *AUDIT_KEY, "return_kind", "disallowance", "waived"
    )


def find_unreversed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns of promoted products for which the distributor never reversed the claim."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return blind_spots.unreversed_returns(
        plan.eligible_baskets, plan.inputs.document_lines, plan.inputs.claims
    )


def find_over_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose returned quantity exceeds the invoiced quantity."""
    return blind_spots.over_returned_goods(Inputs(spark, data_dir).document_lines)


def find_orphan_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative claims that the return audit cannot match to an original claim, with the reason for each."""
    plan = AuditPlan(Inputs(spark, data_dir))
    links = plan.written("return_links")
    return blind_spots.orphan_reversals(
        plan.claims, links, plan.inputs.document_lines, plan.inputs.claims, plan.window
    )


def untagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount on saleable returns that reference themselves instead of an original invoice."""
    return statement.untagged_returns(
        Inputs(spark, data_dir).document_lines, RunWindow()
    )


def delete_self_returns(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the document lines table, delete self-referencing lines, and profile the remaining rows."""
    table = Warehouse(spark, warehouse).table("document_lines").by_file()
    table.replace(Inputs(spark, data_dir).document_lines)
    table.delete_where(F.expr("original_invoice_id = document_id"))
    return (
        table.read()
        .groupBy("period", "txn_type")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT document_id) AS documents"),
            total("gross"),
        )
    )


def resolve_return_subchannels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each claimed return's sub-channel, falling back to its original invoice when missing."""
    inputs = Inputs(spark, data_dir)
    return lines.return_subchannels(
        inputs.claims, inputs.invoice_lines, inputs.document_lines
    )


def resolve_return_chain_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each return to its original invoice through any intermediate returns, and detect cycles."""
    return return_chains.return_chain_origins(Inputs(spark, data_dir).document_lines)
