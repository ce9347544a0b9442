"""Rate audit: compare each claimed amount with the discount its invoice qualifies for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.config import AuditRules
from claimsieve.functions.codes import is_free_goods
from claimsieve.functions.money import to_money
from claimsieve.operators.claims import AUDIT_KEY
from claimsieve.operators.master import SALTED_SCHEME_KEY, SchemeTerms
from claimsieve.operators.overrides import with_override
from claimsieve.operators.pricing import price_baskets, with_levels
from claimsieve.operators.relational import (
    hint_shuffle_hash,
    lookup,
    build_membership_filter,
    add_row_number,
    estimate_range_partitions,
    union_by_name,
)
from claimsieve.run_window import RunWindow
from claimsieve.sources.staging import materialize

USAGE_KEY = ["period", "scheme_code", "retailer_id"]
# Aggregates one month's claim ship dates into a bitmask with one bit per day.
DAYS_USED = "bit_or(shiftleft(1L, day(ship_date)))"

OVER_LIMIT = "Retailer Apply count issue"
GROUPS_MISSING = "All groups not satisfied"
CAPPED = "Slab max limit applied"
NO_REASON = "NA"


def filter_active_claims(claims: DataFrame, window: RunWindow) -> DataFrame:
    """Keep claims whose scheme ends on or after the first day of their run window."""
    return claims.where(F.col("scheme_end") >= window.first_day("ship_date"))


def claims_to_price(
    claims: DataFrame, terms: SchemeTerms, window: RunWindow
) -> DataFrame:
    """Return active claims with their retailer and amount, ready to be joined to their goods."""
    return with_levels(
        filter_active_claims(claims, window).select(
            *AUDIT_KEY, "retailer_id", "amount"
        ),
        terms,
    )


def retailer_usage(claims: DataFrame, terms: SchemeTerms) -> DataFrame:
    """Count the days per period on which each retailer used a usage-limited scheme, and flag usage over the limit."""
    limits = terms.usage_limits()
    candidates = claims.where("amount > 0 AND retailer_id IS NOT NULL").where(
        build_membership_filter(limits, "scheme_code")
    )
    return (
        lookup(candidates, hint_shuffle_hash(limits), "scheme_code", "inner")
        .groupBy(*USAGE_KEY, "usage_limit")
        .agg(F.expr(f"bigint(bit_count({DAYS_USED})) AS use_days"))
        .withColumn("over_used", F.expr("use_days > usage_limit"))
    )


def price_claims(baskets: DataFrame, usage: DataFrame, terms: SchemeTerms) -> DataFrame:
    """Compute each claim's slab price and attach the `cap` and the retailer's `usage_limit` without applying them.

    Claims with no eligible product or no matching slab are dropped. The prices are materialized, and
    only rows for usage-limited schemes are shuffled for the join with `usage`.
    """
    priced_df = price_baskets(baskets, terms, keep=["retailer_id", "amount"]).where(
        "priced IS NOT NULL"
    )
    priced_df = priced_df.join(
        hint_shuffle_hash(terms.schemes(per_lane=True)), SALTED_SCHEME_KEY
    ).selectExpr(
        *AUDIT_KEY,
        "retailer_id",
        "amount AS claimed",
        "priced",
        "groups_bought < group_count AS groups_missing",
        "cap",
        "(usage_limit > 0) IS TRUE AS limited",
    )
    priced_df = materialize(priced_df, "slab-prices")
    limited_df = lookup(
        priced_df.where("limited"),
        hint_shuffle_hash(usage.select(*USAGE_KEY, "usage_limit")),
        USAGE_KEY,
    )
    return union_by_name(
        priced_df.where("NOT limited"), materialize(limited_df, "limited-prices")
    ).drop("limited")


def add_use_number(priced_df: DataFrame) -> DataFrame:
    """Add `use_number`, the chronological row number of each priced claim per period, scheme and retailer."""
    num_partitions = max(
        estimate_range_partitions(priced_df),
        priced_df.sparkSession.sparkContext.defaultParallelism,
    )
    return add_row_number(
        priced_df, USAGE_KEY, ["ship_date", "invoice_id"], "use_number", num_partitions
    )


def add_limited_use_number(priced_df: DataFrame) -> DataFrame:
    """Apply `add_use_number` only to the few claims that have a usage limit. All others get a null `use_number`."""
    return union_by_name(
        add_use_number(priced_df.where("usage_limit IS NOT NULL")),
        priced_df.where("usage_limit IS NULL"),
    )


def expected_discount(numbered_df: DataFrame, rules: AuditRules) -> DataFrame:
    """Compute each claim's expected discount: its slab price up to the cap, or zero if it exceeds the usage limit.

    If `rules.enforce_all_groups` is set, claims with missing groups also get zero.
    """
    ineligible_condition = (
        "over_limit OR groups_missing" if rules.enforce_all_groups else "over_limit"
    )
    return numbered_df.selectExpr(
        "*",
        "(use_number > usage_limit) IS TRUE AS over_limit",
        f"IF({ineligible_condition}, 0, priced) AS earned",
        "(cap < earned) IS TRUE AS capped",
        "least(earned, cap) AS expected",
    ).drop("earned", "cap", "usage_limit")


def rate_audit(
    expected_df: DataFrame,
    window: RunWindow,
    rules: AuditRules,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Return the claims that differ from their expected discount by more than the tolerance, with a reason.

    In month-end runs, schemes listed in `rules` or `overrides` pass in the first half of the month and are
    fully disallowed in the second. Free goods are settled separately, so their difference is reported as zero.
    """
    if window.fortnight:
        flagged_df = expected_df.withColumn("listed", F.lit(False))
    else:
        flagged_df = with_override(
            expected_df, "listed", rules.second_half_disallowed, overrides
        )
    flagged_df = flagged_df.withColumns(
        {
            "free_goods": is_free_goods(F.upper("scheme_code")),
            "difference": F.expr("abs(expected - claimed)"),
        }
    )
    exceeds_tolerance = F.col("difference") > rules.rate_tolerance
    reason_sql = f"""CASE WHEN over_limit AND NOT listed THEN '{OVER_LIMIT}'
        WHEN groups_missing AND NOT listed THEN '{GROUPS_MISSING}'
        WHEN capped THEN '{CAPPED}' ELSE '{NO_REASON}' END"""
    return flagged_df.where(
        F.when(F.col("listed"), ~window.in_first_half("ship_date")).otherwise(
            exceeds_tolerance
        )
    ).select(
        *AUDIT_KEY,
        to_money(
            "CASE WHEN free_goods THEN claimed WHEN listed THEN 0 ELSE expected END"
        ).alias("expected"),
        "claimed",
        to_money("IF(free_goods, 0, difference)").alias("difference"),
        F.expr(f"{reason_sql} AS reason"),
    )
