"""Queries for the terms, rules, classifications, mappings and approvals of claimed schemes."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.config import AuditRules
from claimsieve.operators import (
    approved_terms,
    classification,
    mapping,
    master,
    release_rules,
    sheets,
)
from claimsieve.operators.claims import SCHEME_KEY, filter_keyed_rows
from claimsieve.plans import jobs
from claimsieve.plans.audit import AuditPlan
from claimsieve.run_window import RunWindow
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.warehouse import Warehouse


def readiness_check(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Find claimed schemes that are missing a rule, terms, a mapping or an approval, with the amount affected."""
    return jobs.READINESS.run_alone(spark, data_dir, window, warehouse, rules)


def resolve_release_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the release rule that determines which payouts include each claimed scheme."""
    return release_rules.resolve_release_rules(
        AuditPlan(Inputs(spark, data_dir)).rule_matches
    )


def propose_site_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose release rules for site codes that match no existing rule."""
    return release_rules.propose_site_rules(resolve_release_rules(spark, data_dir))


def resolve_effective_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective terms of each claimed scheme, one row per member."""
    return master.effective_master(AuditPlan(Inputs(spark, data_dir)).master)


def summarize_scheme_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the groups, levels and limits of each claimed scheme."""
    return master.scheme_structure(AuditPlan(Inputs(spark, data_dir)).master)


def find_slab_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slab overlaps and gaps, which cause a purchase to be priced twice or not at all."""
    return master.slab_conflicts(Inputs(spark, data_dir).scheme_master)


def compare_master_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schemes whose members, slabs or limits differ between the main and fallback master feeds."""
    return master.master_feed_differences(Inputs(spark, data_dir).scheme_master)


def map_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized product hierarchy with each brand mapped to its family."""
    inputs = Inputs(spark, data_dir)
    return classification.product_families(inputs.products, inputs.brand_map)


def scheme_brand_sets(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite and return the snapshot of the brand families that each trade plan promotes."""
    brand_sets = classification.format_brand_sets(
        AuditPlan(Inputs(spark, data_dir)).brand_sets
    )
    return Warehouse(spark, warehouse).snapshot("scheme_brand_sets").replace(brand_sets)


def classify_schemes(
    spark: SparkSession,
    data_dir: str,
    window: RunWindow = RunWindow(),
    warehouse: str | None = None,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Identify laundry and multi-brand schemes, which are paid only at month end."""
    return jobs.CLASSES.run_alone(spark, data_dir, window, warehouse, rules)


def schemes_without_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade plans that cannot be classified because none of their brands is in the brand map."""
    return classification.schemes_without_family(
        AuditPlan(Inputs(spark, data_dir)).brand_sets
    )


def match_most_specific_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the members of each claimed scheme to the most specific brand names that they contain."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return classification.most_specific_brand_match(plan.master, plan.inputs.brand_map)


def classify_scheme_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mapping of a claimed scheme as distributor, branch or retailer level."""
    inputs = Inputs(spark, data_dir)
    return mapping.scheme_scope(
        inputs.scheme_mapping, inputs.scheme_sheets, inputs.claims
    )


def find_claims_outside_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims made by a distributor, branch or retailer that the scheme is not mapped to."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return mapping.claims_outside_mapping(plan.claims, plan.inputs.scheme_mapping)


def get_approval_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claimed scheme's status per payout: approved, missing, or approved with a different usage count."""
    inputs = Inputs(spark, data_dir)
    claimed_schemes = filter_keyed_rows(inputs.claims).select(SCHEME_KEY).distinct()
    return sheets.approval_status(
        claimed_schemes, inputs.scheme_sheets, inputs.scheme_master
    )


def compute_release_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claimed schemes that each release rule matches and is selected for, to identify unused rules."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return release_rules.release_rule_usage(
        plan.written("rule_matches"), plan.inputs.release_rules
    )


def audit_approved_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rate, product, level and date mismatches between the approval sheets and the master for claimed schemes."""
    plan = AuditPlan(Inputs(spark, data_dir))
    return approved_terms.approved_terms_audit(
        plan.claims, plan.written("master"), plan.sheets
    )


def approval_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schemes that appear on both approval sheets for the same month."""
    return sheets.approval_overlap(Inputs(spark, data_dir).scheme_sheets)


def find_misplaced_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schemes on the secondary sheet that are not mapped at retailer level."""
    inputs = Inputs(spark, data_dir)
    return mapping.misplaced_approvals(inputs.scheme_mapping, inputs.scheme_sheets)
