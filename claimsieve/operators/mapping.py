"""The scheme mapping: which distributors, branches and retailers are eligible for a scheme. Null is a wildcard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.codes import NATIONAL_PLAN_CODE_PATTERN
from claimsieve.functions.text import folded
from claimsieve.operators.claims import AUDIT_KEY, SCHEME_KEY
from claimsieve.operators.relational import flag_exists, lookup
from claimsieve.operators.sheets import PRIMARY, SECONDARY, filter_by_sheet

EXTRACTED = "Extracted schemes from retailer in CS"
BRANCH_LEVEL = "Branch Level Scheme"
RETAILER_LEVEL = "Retailer Level Scheme"
DISTRIBUTOR_LEVEL = "Distributor Level Scheme"
CHANNEL_LEVEL = "Channel Level Scheme"

OUTLET_IDS = ("distributor_id", "branch_id", "retailer_id")

# Length of the code prefix shared by schemes derived from the same national plan.
_PLAN_CODE_LENGTH = 16


def mapping_scopes(scheme_mapping: DataFrame, scheme_sheets: DataFrame) -> DataFrame:
    """Classify each distinct mapping row by `scope`, the level at which it grants the scheme."""
    plan_code = F.substring(folded("scheme_code"), 1, _PLAN_CODE_LENGTH)
    approved_plans = filter_by_sheet(scheme_sheets, PRIMARY).select(
        plan_code.alias("plan_code")
    )
    grants = flag_exists(
        scheme_mapping.select("scheme_code", *OUTLET_IDS)
        .distinct()
        .withColumn("plan_code", plan_code),
        approved_plans.where(F.col("plan_code").like(NATIONAL_PLAN_CODE_PATTERN)),
        ["plan_code"],
        "from_approved_plan",
    )
    has_all_ids = " AND ".join(f"{column} IS NOT NULL" for column in OUTLET_IDS)
    scope_sql = f"""CASE WHEN {has_all_ids} THEN IF(from_approved_plan, '{EXTRACTED}', '{RETAILER_LEVEL}')
        WHEN retailer_id IS NULL THEN IF(branch_id IS NULL, '{DISTRIBUTOR_LEVEL}', '{BRANCH_LEVEL}') END"""
    return grants.selectExpr("scheme_code", *OUTLET_IDS, f"{scope_sql} AS scope")


def scheme_levels(scheme_mapping: DataFrame) -> DataFrame:
    """Return each mapped scheme's `scheme_level`: retailer level only if every row has a `retailer_id`."""
    level_sql = (
        f"IF(bool_or(retailer_id IS NULL), '{CHANNEL_LEVEL}', '{RETAILER_LEVEL}')"
    )
    return scheme_mapping.groupBy("scheme_code").agg(
        F.expr(f"{level_sql} AS scheme_level")
    )


def scheme_scope(
    scheme_mapping: DataFrame, scheme_sheets: DataFrame, claim_rows: DataFrame
) -> DataFrame:
    """Return the mapping rows for claimed schemes, with their `scope` and `scheme_level`."""
    levels = scheme_levels(scheme_mapping).join(
        claim_rows.select("scheme_code").distinct(), "scheme_code"
    )
    return lookup(
        mapping_scopes(scheme_mapping, scheme_sheets), levels, "scheme_code", "inner"
    )


def misplaced_approvals(
    scheme_mapping: DataFrame, scheme_sheets: DataFrame
) -> DataFrame:
    """Return scheme codes on the secondary sheet that lack the retailer-level mapping expected for that sheet."""
    mapped_schemes = (
        mapping_scopes(scheme_mapping, scheme_sheets)
        .groupBy("scheme_code")
        .agg(
            F.bool_or(F.col("scope").eqNullSafe(RETAILER_LEVEL)).alias("retailer_level")
        )
    )
    secondary_schemes = (
        filter_by_sheet(scheme_sheets, SECONDARY)
        .where("scheme_code IS NOT NULL")
        .select(SCHEME_KEY)
        .distinct()
    )
    return (
        secondary_schemes.join(mapped_schemes, "scheme_code", "left")
        .where("retailer_level IS NOT TRUE")
        .selectExpr(*SCHEME_KEY, "retailer_level IS NOT NULL AS mapped")
    )


def claims_outside_mapping(claims: DataFrame, scheme_mapping: DataFrame) -> DataFrame:
    """Return claims on mapped schemes that match no mapping row, with the failing level in `failed_at`.

    Comparing each claim with all rows of its scheme would be quadratic for a nationwide scheme.
    Instead, each row is exploded into grants for its first one, two and three IDs. A claim's IDs are
    masked with each of its scheme's few wildcard patterns, then matched with a null-safe equi-join.
    """
    grants = (
        scheme_mapping.withColumn("depth", F.expr("explode(array(1, 2, 3))"))
        .selectExpr(
            "scheme_code",
            "depth",
            "distributor_id AS granted_distributor",
            "IF(depth > 1, branch_id, NULL) AS granted_branch",
            "IF(depth > 2, retailer_id, NULL) AS granted_retailer",
        )
        .groupBy(
            "scheme_code", "granted_distributor", "granted_branch", "granted_retailer"
        )
        .agg(F.expr("max(depth) AS depth"))
    )
    levels = ("distributor", "branch", "retailer")
    wildcard_patterns = grants.selectExpr(
        "scheme_code", *[f"granted_{level} IS NULL AS any_{level}" for level in levels]
    )
    ids_match = " AND ".join(
        f"IF(any_{level}, NULL, {level}_id) <=> granted_{level}" for level in levels
    )
    columns = [*AUDIT_KEY, *OUTLET_IDS, "amount"]
    return (
        lookup(claims, wildcard_patterns.distinct(), "scheme_code", "inner")
        .join(
            grants.withColumnRenamed("scheme_code", "code"),
            F.expr(f"scheme_code = code AND {ids_match}"),
            "left",
        )
        .groupBy(columns)
        .agg(F.expr("coalesce(max(depth), 0) AS depth"))
        .select(*columns, F.get(F.lit(list(levels)), "depth").alias("failed_at"))
        .where("failed_at IS NOT NULL")
    )
