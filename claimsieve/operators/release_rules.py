"""Release rules use code patterns and keywords to determine which of the two payouts includes a scheme."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.codes import is_site_code
from claimsieve.functions.text import folded
from claimsieve.operators.claims import SCHEME_KEY, filter_keyed_rows
from claimsieve.operators.patterns import pattern_join
from claimsieve.operators.relational import keep_first_per_key, union_by_name

CONSIDER = "Consider"
NOT_CONSIDER = "Not Consider"
SITE_PLAN_REMARK = "Not Consider - Site Plan"

RULE_COLUMNS = (
    "pattern",
    "use_keyword",
    "keyword",
    "brand_type",
    "fortnight_flag",
    "monthly_flag",
    "fortnight_remark",
    "monthly_remark",
)


def match_rules(claim_rows: DataFrame, release_rules: DataFrame) -> DataFrame:
    """Join each period's claimed scheme codes to every matching rule, and also emit them with null rule columns.

    A rule matches when the code starts with its pattern and, if it uses a keyword, one of the code's
    scheme names contains that keyword. Backslashes in patterns are treated as literals.
    """
    rules = release_rules.selectExpr(
        *RULE_COLUMNS, r"replace(pattern, '\\', '\\\\') || '%' AS whole_code"
    )
    claimed_codes = (
        filter_keyed_rows(claim_rows).select(*SCHEME_KEY, "scheme_name").distinct()
    )
    keyword_condition = "use_keyword = 'No' OR use_keyword = 'Yes' AND contains(lower(scheme_name), lower(keyword))"
    matches = pattern_join(claimed_codes, rules, "scheme_code", "whole_code").where(
        f"pattern IS NULL OR {keyword_condition}"
    )
    return matches.select(*SCHEME_KEY, *RULE_COLUMNS)


def resolve_release_rules(rule_matches: DataFrame) -> DataFrame:
    """Return the effective rule for each period and claimed code, with null rule columns if none matches.

    Rules that exclude a scheme from the mid-month payout take priority, so conflicts never cause an early payment.
    """
    return _select_top_priority_rules(rule_matches).select(
        *SCHEME_KEY,
        "pattern",
        "brand_type",
        _normalize_flag("fortnight_flag").alias("fortnight_flag"),
        _normalize_flag("monthly_flag").alias("monthly_flag"),
        F.expr("fortnight_remark AS fortnight_rule_remark"),
        F.expr("monthly_remark AS monthly_rule_remark"),
    )


def release_rule_usage(rule_matches: DataFrame, release_rules: DataFrame) -> DataFrame:
    """For each distinct rule, count the claimed (period, scheme) pairs it `matched` and was applied to (`decided`).

    A rule with no matches is unused. A rule that matches but is never applied is shadowed by higher-priority rules.
    """
    matches = rule_matches.where("pattern IS NOT NULL").distinct()
    flagged_dfs = (
        matches.withColumn("matched", F.lit(1)),
        _select_top_priority_rules(matches).withColumn("decided", F.lit(1)),
    )
    count_exprs = [F.count(name).alias(name) for name in ("matched", "decided")]
    return (
        union_by_name(release_rules.select(*RULE_COLUMNS), *flagged_dfs)
        .groupBy(*RULE_COLUMNS)
        .agg(*count_exprs)
    )


def unmatched_codes(resolved_rules: DataFrame) -> DataFrame:
    """Return the claimed (period, scheme code) pairs with no matching rule."""
    return resolved_rules.where("pattern IS NULL").select(SCHEME_KEY)


def propose_site_rules(resolved_rules: DataFrame) -> DataFrame:
    """Generate a rule for each unmatched site code. Sites fund their own schemes, so these are never paid out."""
    site_codes = (
        unmatched_codes(resolved_rules)
        .where(is_site_code("scheme_code"))
        .select("scheme_code")
        .distinct()
    )
    rule_values = (
        "No",
        "No",
        "Site",
        NOT_CONSIDER,
        NOT_CONSIDER,
        SITE_PLAN_REMARK,
        SITE_PLAN_REMARK,
    )
    return site_codes.select("scheme_code", *map(F.lit, rule_values)).toDF(
        *RULE_COLUMNS
    )


def _select_top_priority_rules(rule_matches: DataFrame) -> DataFrame:
    excludes_mid_month = _normalize_flag("fortnight_flag").eqNullSafe(NOT_CONSIDER)
    priority_order = [
        excludes_mid_month.desc(),
        *[F.asc_nulls_last(column) for column in RULE_COLUMNS],
    ]
    return keep_first_per_key(rule_matches, SCHEME_KEY, priority_order)


def _normalize_flag(column: str) -> Column:
    normalized = folded(column)
    return F.when(normalized == CONSIDER.upper(), CONSIDER).when(
        normalized == NOT_CONSIDER.upper(), NOT_CONSIDER
    )
