"""Classify schemes as laundry or multi-brand by their promoted brands. Both classes are paid only at month end."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.config import AuditRules
from claimsieve.functions.codes import TRADE_PLAN_PREFIXES
from claimsieve.functions.text import join_comma_list, folded, normalize_text
from claimsieve.operators.claims import SCHEME_KEY
from claimsieve.operators.master import PRODUCT_LEVELS, explode_members
from claimsieve.operators.relational import hint_shuffle_hash, lookup

LAUNDRY = "Laundry Scheme"
MULTI_BRAND = "Multi Brand Scheme"

# Placeholder values that the product master uses for an unknown brand.
UNKNOWN_BRANDS = ("UNKNOWN", "UNKNOWN ER", "UNKNOWN SUBD")


def product_families(products: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Return the normalized hierarchy of each branded product, with one row per brand `family`."""
    levels = ["product_id", "category", "brand", "brandform", "sub_brandform"]
    branded_products = _select_normalized(
        products.where(~F.col("brand").isin(*UNKNOWN_BRANDS)), levels
    ).where("brand != ''")
    families = _select_normalized(brand_map, ["brand", "family"])
    return (
        branded_products.join(families, "brand", "left")
        .select(*levels, "family")
        .distinct()
    )


def classification_candidates(rule_matches: DataFrame) -> DataFrame:
    """Return the distinct period and scheme code pairs that match any trade plan rule."""
    is_trade_plan_rule = F.col("pattern").rlike(f"^({'|'.join(TRADE_PLAN_PREFIXES)})")
    return rule_matches.where(is_trade_plan_rule).select(SCHEME_KEY).distinct()


def scheme_brand_sets(
    candidates: DataFrame, master: DataFrame, families: DataFrame
) -> DataFrame:
    """Collect the array of brand `families` for each candidate scheme whose members match a product.

    A category-level first group is excluded: it only makes all goods eligible and carries no brand
    information. Members are joined to the distinct families at each level, not to individual products.
    """
    brand_specific_rows = master.where(
        (folded("group_name") != "GROUP_LEVEL1") | (folded("level_type") != "CATEGORY")
    )
    members = explode_members(
        brand_specific_rows.selectExpr(
            "scheme_code", "upper(level_type) AS level", "feed", "members"
        ).distinct()
    ).withColumn("member", normalize_text("member"))
    level_cols = [
        F.col(column).alias(level) for level, column in PRODUCT_LEVELS.items()
    ]
    family_lookup = families.unpivot("family", level_cols, "level", "member").distinct()
    matched_members = lookup(
        members, hint_shuffle_hash(family_lookup), ["level", "member"], "inner"
    )
    brand_sets = matched_members.groupBy("scheme_code").agg(
        F.collect_set("family").alias("families")
    )
    return candidates.join(hint_shuffle_hash(brand_sets), "scheme_code").select(
        *SCHEME_KEY, "families"
    )


def format_brand_sets(brand_sets: DataFrame) -> DataFrame:
    """Format each brand set for storage as a sorted, comma-separated list and a family count."""
    return brand_sets.select(
        *SCHEME_KEY,
        join_comma_list("families").alias("families"),
        F.size("families").alias("family_count"),
    )


def classify_schemes(brand_sets: DataFrame, rules: AuditRules) -> DataFrame:
    """Return the `scheme_class` of each scheme deferred to month end. Other schemes are excluded."""
    non_placeholder_families = F.array_remove("families", rules.placeholder_family)
    counted_families = (
        non_placeholder_families
        if rules.ignore_placeholder_family
        else F.col("families")
    )
    is_multi_brand = F.size(counted_families) > 1
    for single_brand_set in rules.single_brand_sets:
        is_multi_brand &= F.sort_array(non_placeholder_families) != F.lit(
            sorted(single_brand_set)
        )
    is_laundry = (
        F.size(F.array_except(F.lit(list(rules.laundry_families)), "families")) == 0
    )
    scheme_class = F.when(is_laundry, LAUNDRY).when(is_multi_brand, MULTI_BRAND)
    return brand_sets.select(*SCHEME_KEY, scheme_class.alias("scheme_class")).where(
        "scheme_class IS NOT NULL"
    )


def schemes_without_family(brand_sets: DataFrame) -> DataFrame:
    """Return schemes that cannot be classified because all of their products have unmapped brands."""
    return brand_sets.where("size(families) = 0").select(SCHEME_KEY)


def most_specific_brand_match(master: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Return the brands that appear as whole words in each scheme's members, with their families.

    If one of a member's matches is a substring of another (e.g. 'velmiq' and 'velmiq plus'), only the
    longer is kept. Each member is compared only with brands whose first word it contains.
    """
    brands = (
        _select_normalized(brand_map, ["brand", "family"])
        .where("brand != ''")
        .distinct()
    )
    members = explode_members(master).select("scheme_code", "member").distinct()
    member_words = members.withColumn("member", normalize_text("member")).withColumn(
        "word", F.expr("explode(array_distinct(split(member, ' ')))")
    )
    brand_matches = (
        lookup(
            member_words,
            brands.withColumn("word", F.substring_index("brand", " ", 1)),
            "word",
            "inner",
        )
        .where("contains(' ' || member || ' ', ' ' || brand || ' ')")
        .groupBy("scheme_code", "member")
        .agg(F.collect_set(F.struct("brand", "family")).alias("found"))
    )

    def is_most_specific(candidate: Column) -> Column:
        return ~F.exists(
            "found",
            lambda other: (other.brand != candidate.brand)
            & other.brand.contains(candidate.brand),
        )

    return brand_matches.select(
        "scheme_code", F.inline(F.filter("found", is_most_specific))
    ).distinct()


def _select_normalized(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select([normalize_text(column).alias(column) for column in columns])
