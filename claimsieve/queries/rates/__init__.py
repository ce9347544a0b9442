"""Queries for the rate audit and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.config import AuditRules, SchemeSelection
from claimsieve.operators import blind_spots, lines, pricing, rates
from claimsieve.operators.reports import require_same_totals
from claimsieve.plans import jobs
from claimsieve.plans.audit import AuditPlan
from claimsieve.run_window import RunWindow
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.staging import materialize

PRICE_RESET_SCHEMES = SchemeSelection(patterns=(r"%\_MRI",))


def enrich_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product hierarchy to invoice lines, and validate that the row count and gross total are unchanged."""
    inputs = Inputs(spark, data_dir)
    enriched = lines.enrich_invoice_lines(
        inputs.invoice_lines, inputs.document_lines, inputs.products
    )
    enriched = materialize(enriched, "enriched-lines")
    require_same_totals(inputs.invoice_lines, enriched, "gross")
    return enriched


def eligible_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket of eligible invoice products for each claim and scheme group."""
    return AuditPlan(Inputs(spark, data_dir)).eligible_baskets.select(
        *pricing.BASKET_KEY, "qty", "gross", "net"
    )


def match_slabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each claim's groups to slabs (purchase bands) and compute the resulting discount."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return pricing.match_slabs(plan.eligible_baskets, plan.rate_terms)


def compute_retailer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per month on which each retailer used a usage-limited scheme, and compare with the limit."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return rates.retailer_usage(plan.claims, plan.rate_terms)


def expected_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's expected discount, adjusted for shared products, the usage limit and the cap."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return rates.expected_discount(rates.add_use_number(plan.priced_claims), plan.rules)


def rate_audit(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Find claims made at an incorrect rate."""
    return jobs.RATE_AUDIT.run_alone(spark, data_dir, window, warehouse, rules)


def audit_rates_with_listed_schemes(
    spark: SparkSession, data_dir: str, listed: SchemeSelection = PRICE_RESET_SCHEMES
) -> DataFrame:
    """Run the month-end rate audit, fully disallowing second-half claims for the schemes in `listed`."""
    return AuditPlan(
        Inputs(spark, data_dir), rules=AuditRules(second_half_disallowed=listed)
    ).rate_audit


def find_unpriced_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that the rate audit does not price, with the reason for each."""
    plan = AuditPlan(Inputs(spark, data_dir))
    baskets = plan.eligible_baskets
    return blind_spots.unpriced_claims(
        plan.claims, baskets, plan.inputs.invoice_lines, plan.rate_terms, plan.window
    )


def find_stacked_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of schemes claimed on the same products of an invoice."""
    return blind_spots.stacked_schemes(
        AuditPlan(Inputs(spark, data_dir)).written("eligible_baskets")
    )
