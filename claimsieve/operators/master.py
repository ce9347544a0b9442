"""Scheme master transformations: the products each scheme targets and the discounts it pays.

A scheme consists of groups. Each group has members, which identify products at a level of the product
hierarchy, and slabs, which are purchase ranges with an associated discount.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.codes import (
    UNPRICED_CODE_PATTERN,
    base_code,
    is_free_goods,
    is_site_code,
)
from claimsieve.functions.text import folded
from claimsieve.operators.relational import (
    hint_shuffle_hash,
    lookup,
    union_with_fallback,
    union_by_name,
)
from claimsieve.sources.buckets import compute_bucket_count

# Maps each level type to its product column.
PRODUCT_LEVELS = {
    "CATEGORY": "category",
    "BRAND": "brand",
    "BRANDFORM": "brandform",
    "SUB-BRANDFORM": "sub_brandform",
    "SKU": "product_id",
}

# `lane` is a salt that bounds the number of claims per key. A scheme's terms are replicated for each salt value.
SALTED_SCHEME_KEY = ["scheme_code", "lane"]
_CLAIMS_PER_LANE = 2000

_BY_QUANTITY = "upper(scheme_type) <=> 'QUANTITY'"


def value_at_level() -> Column:
    """Return the value of the product column selected by the row's `level`."""
    cases = " ".join(
        f"WHEN '{level}' THEN {column}" for level, column in PRODUCT_LEVELS.items()
    )
    return F.expr(f"CASE level {cases} END")


def resolve_master_rows(scheme_master: DataFrame) -> DataFrame:
    """Return the effective master rows for each scheme, preferring the main feed over the fallback."""
    priced_df = scheme_master.where(~F.col("scheme_code").like(UNPRICED_CODE_PATTERN))
    return union_with_fallback(
        priced_df.where("feed = 'main' AND members IS NOT NULL"),
        priced_df.where("feed = 'fallback'"),
        "scheme_code",
    )


def get_claimed_master_rows(
    scheme_master: DataFrame, claim_rows: DataFrame
) -> DataFrame:
    """Return the effective master rows for claimed schemes, with a salt count (`lanes`) based on claim volume."""
    salt_counts = claim_rows.groupBy("scheme_code").agg(
        F.expr(f"int(ceil(count(*) / {_CLAIMS_PER_LANE})) AS lanes")
    )
    return lookup(
        resolve_master_rows(scheme_master),
        hint_shuffle_hash(salt_counts),
        "scheme_code",
        "inner",
    )


def member_bloom_bits() -> Column:
    """Return the two bits that a normalized `member` sets in the Bloom filter (`screen`) for its scheme and level."""
    return F.expr(
        "shiftleft(1L, hash(member) & 63) | shiftleft(1L, shiftright(hash(member), 6) & 63)"
    )


def member_list() -> Column:
    """Return a master row's members as an array. Only the main feed has multiple members per row."""
    return F.expr("IF(feed = 'main', split(members, '[|]'), array(members))")


def explode_members(master: DataFrame) -> DataFrame:
    """Explode `members` into one row per `member`."""
    return master.withColumn("member", F.explode(member_list())).drop("members")


def effective_master(master: DataFrame) -> DataFrame:
    """Return the distinct effective terms, with one row per member and slab."""
    scheme_cols = ("scheme_code", "feed", "scheme_type", "valid_from", "valid_to")
    slab_cols = ("slab_name", "buy_min", "buy_max", "get_type", "rate")
    limit_cols = ("cap", "usage_limit", "min_variety")
    return (
        explode_members(master)
        .select(
            *scheme_cols, "group_name", "level_type", "member", *slab_cols, *limit_cols
        )
        .distinct()
    )


def scheme_structure(master: DataFrame) -> DataFrame:
    """Summarize each effective scheme's size, limits and the attributes derived from its code."""
    scheme_stats = (
        explode_members(master)
        .groupBy("scheme_code", "feed")
        .agg(
            F.expr("count(DISTINCT group_name) AS group_count"),
            F.expr("count(DISTINCT level_type) AS level_count"),
            F.expr("count(DISTINCT member) AS member_count"),
            F.expr("group_count > 1 AND level_count > 1 AS mixed_levels"),
            F.expr("min(cap) AS cap"),
            F.expr("min(usage_limit) AS usage_limit"),
        )
    )
    return scheme_stats.withColumns(
        {
            "base_code": base_code("scheme_code"),
            "is_free_goods": is_free_goods("scheme_code"),
            "is_site_code": is_site_code("scheme_code"),
        }
    )


@dataclass(frozen=True)
class SchemeTerms:
    """The master rows an audit uses for pricing, with views at scheme, group, member and slab grain.

    Members and slabs are kept separate so that joins never fan out a sales line by the number of slabs.
    The salted keys of all schemes are distributed across `buckets` partitions.
    """

    rows: DataFrame
    buckets: int | None = None

    @classmethod
    def for_rates(cls, master: DataFrame, buckets: int | None = None) -> SchemeTerms:
        """Build the terms for the rate audit, using only complete rows from either feed."""
        return cls(
            master.dropna(
                subset=["scheme_type", "valid_from", "valid_to", "group_name"]
            ),
            buckets,
        )

    @classmethod
    def for_returns(cls, master: DataFrame, buckets: int | None = None) -> SchemeTerms:
        """Build the terms for the return audit, using only the main feed."""
        return cls(master.where("feed = 'main' AND group_name IS NOT NULL"), buckets)

    def by_lane(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by the salted scheme key. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(
            self.buckets or compute_bucket_count(df.sparkSession), *SALTED_SCHEME_KEY
        )

    def lanes(self) -> DataFrame:
        """Return each scheme's salt count (`lanes`)."""
        return self.rows.select("scheme_code", self._lanes()).distinct()

    def schemes(self, per_lane: bool = False) -> DataFrame:
        """Return each scheme's `group_count` and its minimum `cap` and `usage_limit`."""
        df = (
            self._per_lane("group_name", "cap", "usage_limit")
            if per_lane
            else self.rows
        )
        return df.groupBy(SALTED_SCHEME_KEY if per_lane else "scheme_code").agg(
            F.expr("count(DISTINCT group_name) AS group_count"),
            F.expr("min(cap) AS cap"),
            F.expr("min(usage_limit) AS usage_limit"),
        )

    def usage_limits(self) -> DataFrame:
        """Return the schemes that have a monthly `usage_limit` per retailer."""
        return (
            self.schemes().where("usage_limit > 0").select("scheme_code", "usage_limit")
        )

    def levels(self) -> DataFrame:
        """Return each scheme's product levels (at most five), each with a Bloom filter (`screen`) of its members."""
        members = _explode_product_members(
            self.rows.select(
                "scheme_code", self._lanes(), "level_type", "feed", "members"
            )
        )
        return members.groupBy("scheme_code", "lanes", "level").agg(
            F.bit_or(member_bloom_bits()).alias("screen")
        )

    def groups(self) -> DataFrame:
        """Return each group's `min_variety`."""
        return self.rows.groupBy("scheme_code", "group_name").agg(
            F.expr("max(min_variety) AS min_variety")
        )

    def members(self) -> DataFrame:
        """Return each group's distinct normalized `members` per salt value, formatted as 'LEVEL:MEMBER'."""
        members = _explode_product_members(
            self._per_lane("group_name", "level_type", "feed", "members")
        )
        return members.groupBy(*SALTED_SCHEME_KEY, "group_name").agg(
            F.expr("collect_set(level || ':' || member) AS members")
        )

    def slabs(self) -> DataFrame:
        """Return each group's distinct slabs per salt value.

        `by_quantity` marks slabs measured in units, and `per_unit` marks slabs that pay their rate per unit.
        """
        return self._per_lane(
            "group_name",
            f"{_BY_QUANTITY} AS by_quantity",
            "buy_min",
            "buy_max",
            "lower(get_type) <=> 'discount every' AS per_unit",
            "CAST(coalesce(rate, 0) AS decimal(9,4)) AS rate",
        )

    def _lanes(self) -> Column:
        return (
            F.col("lanes") if "lanes" in self.rows.columns else F.lit(1).alias("lanes")
        )

    def _per_lane(self, *columns: str) -> DataFrame:
        replicated_df = self.rows.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), self._lanes() - 1))
        )
        return self.by_lane(
            replicated_df.selectExpr(*SALTED_SCHEME_KEY, *columns)
        ).distinct()


def _explode_product_members(master: DataFrame) -> DataFrame:
    """Return one row per normalized `member`, keeping only rows with a known product `level`."""
    known_level_df = master.withColumn("level", F.upper("level_type")).where(
        F.col("level").isin(*PRODUCT_LEVELS)
    )
    return explode_members(known_level_df).withColumn("member", folded("member"))


def slab_conflicts(scheme_master: DataFrame) -> DataFrame:
    """Find slab ranges that overlap a preceding range in their group or leave a gap after all preceding ranges."""
    group_key = ["feed", "scheme_code", "group_name"]
    group_window = Window.partitionBy(group_key)
    preceding_window = group_window.orderBy("buy_min", "buy_max").rowsBetween(
        Window.unboundedPreceding, -1
    )
    conflict_sql = "CASE WHEN buy_min <= reached THEN 'overlap' WHEN buy_min > reached + step THEN 'gap' END"
    return (
        scheme_master.dropna(subset=group_key)
        .groupBy(*group_key, "buy_min", "buy_max")
        .agg(F.expr(f"max(IF({_BY_QUANTITY}, 1, 0.01)) AS step"))
        .withColumn("step", F.max("step").over(group_window))
        .where("buy_min <= buy_max")
        .withColumn("reached", F.max("buy_max").over(preceding_window))
        .selectExpr(
            *group_key, "buy_min", "buy_max", "reached", f"{conflict_sql} AS conflict"
        )
        .where("conflict IS NOT NULL")
    )


def master_feed_differences(scheme_master: DataFrame) -> DataFrame:
    """For schemes present in both feeds, count the members, slabs and limits that appear in only one feed.

    Audits price from the main feed while approvals are checked against the fallback, so the two
    should agree. The slab comparison includes whether a slab measures quantity or value. Rows without
    members still contribute their slab and limits.
    """
    master_df = scheme_master.where("scheme_code IS NOT NULL")
    feed_flags = [
        F.expr(f"bool_or(feed = '{feed}') AS in_{feed}")
        for feed in ("main", "fallback")
    ]

    def select_terms(df: DataFrame, aspect: str, *fields: str) -> DataFrame:
        fields_sql = ", ".join(f"string({field})" for field in fields)
        return df.selectExpr(
            "scheme_code",
            "feed",
            f"'{aspect}' AS aspect",
            f"array({fields_sql}) AS term",
        )

    members = explode_members(master_df).where("member IS NOT NULL")
    differences = (
        union_by_name(
            select_terms(
                members,
                "members",
                "group_name",
                "upper(level_type)",
                "upper(trim(member))",
            ),
            select_terms(
                master_df,
                "slabs",
                "group_name",
                _BY_QUANTITY,
                "buy_min",
                "buy_max",
                "lower(get_type)",
                "rate",
            ),
            select_terms(master_df, "limits", "cap", "usage_limit", "min_variety"),
        )
        .groupBy("scheme_code", "aspect", "term")
        .agg(*feed_flags)
        .where("in_main != in_fallback")
        .groupBy("scheme_code", "aspect")
        .agg(
            F.expr("count_if(in_main) AS main_only"),
            F.expr("count_if(in_fallback) AS fallback_only"),
        )
    )
    common_schemes = (
        master_df.groupBy("scheme_code")
        .agg(*feed_flags)
        .where("in_main AND in_fallback")
    )
    return differences.join(common_schemes, "scheme_code", "left_semi")
