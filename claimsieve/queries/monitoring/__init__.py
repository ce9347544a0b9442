"""Monitoring queries over the audited claims: compliance KPIs, trends, approximate statistics and models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.operators import blind_spots, compliance, risk, segments
from claimsieve.operators.claims import CLAIM_KEY
from claimsieve.operators.ledger import FAULT_COLUMNS
from claimsieve.plans.audit import AuditPlan
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.staging import materialize
from claimsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def compliance_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approved and disallowed share of each scheme's claims, and flag schemes to investigate."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return compliance.compliance_kpis(
        plan.ledger_extract(FAULT_COLUMNS), plan.window, plan.rules
    )


def disallowance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's month-over-month disallowed share and its rank."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return compliance.disallowance_trend(
        plan.ledger_extract(["distributor_id", *FAULT_COLUMNS]), plan.window
    )


def top_disallowed_retailers(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top retailers by rate and return disallowance for each distributor and month."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return compliance.top_disallowed_retailers(
        *plan.all_written("claims", "rate_audit", "return_audit"), places
    )


def strict_rules_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additional disallowance if the all-groups rule and the variety rule were enforced."""
    plan = AuditPlan(Inputs(spark, data_dir))
    expected_discount, return_audit = plan.all_built(
        "expected_discount", "return_audit"
    )
    return blind_spots.strict_rules_impact(
        expected_discount, return_audit, plan.variety_check, plan.rules
    )


def claims_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up claimed and reversed amounts with subtotals by month, distributor, site and branch."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return compliance.claims_rollup(plan.claims, plan.inputs.branches)


def late_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount that each distributor claims after the payout window has ended."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return compliance.late_claims(plan.claims, plan.window)


def approx_scheme_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of retailers and invoices per scheme."""
    return compliance.approx_scheme_reach(Inputs(spark, data_dir).claims)


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of claim amounts per distributor and month."""
    return compliance.approx_claim_quantiles(Inputs(spark, data_dir).claims)


def predict_overclaim_risk(
    spark: SparkSession,
    data_dir: str,
    first_new_period: str = "202404",
    warehouse: str | None = None,
) -> DataFrame:
    """Train an overclaim risk model on audits before `first_new_period` and score claims from that period on.

    The model is saved as `wrong_rate_model` and can be loaded with `RiskModel.load` to score further claims.
    """
    plan = AuditPlan(Inputs(spark, data_dir))
    labelled = risk.label_claims(*plan.all_written("claims", "rate_audit"))
    is_new = F.col("period") >= first_new_period
    model = risk.RiskModel.fit(labelled.where(~is_new), plan.rate_terms)
    model.save(Warehouse(spark, warehouse).path("wrong_rate_model"))
    scored = model.score(labelled.where(is_new), plan.rate_terms).select(
        *CLAIM_KEY, "overclaimed", "risk", "baseline"
    )
    scored = materialize(scored, "risk")
    for score_col, auc in risk.area_under_roc(scored, "risk", "baseline").collect():
        log.info("Area under the ROC curve of %s: %s", score_col, auc)
    return scored.drop("baseline")


def segment_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group retailers into five segments by how much they claim and reverse."""
    profiles = materialize(
        segments.retailer_profiles(AuditPlan(Inputs(spark, data_dir)).claims),
        "retailer-profiles",
    )
    segmented = segments.segment_retailers(profiles)
    for segment in sorted(segments.describe_segments(segmented).collect()):
        log.info("Retailer segment: %s", segment.asDict())
    return segmented
