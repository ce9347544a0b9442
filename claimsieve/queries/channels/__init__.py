"""Queries for the channel audit and its upstream steps."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.config import AuditRules
from claimsieve.operators import channels
from claimsieve.plans import jobs
from claimsieve.plans.audit import AuditPlan
from claimsieve.run_window import RunWindow
from claimsieve.sources.inputs import Inputs


def allowed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels and sub-channels that each approval sheet allows for a scheme."""
    return channels.allowed_channels(Inputs(spark, data_dir).scheme_sheets)


def claim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each claim's channel and sub-channel from the claim and the two line feeds."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return channels.claim_channels(plan.claims, plan.invoice_channels, plan.window)


def channel_audit(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Check whether each claim's sales channel or sub-channel is allowed by its approval."""
    return jobs.CHANNEL_AUDIT.run_alone(spark, data_dir, window, warehouse, rules)
