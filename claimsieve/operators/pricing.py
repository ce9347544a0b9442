"""Slab pricing, shared by the rate audit and the return audit.

A basket row aggregates the goods for one claim, group and sub-brandform. Goods are pre-aggregated by
product, so the rows per claim are bounded by the catalogue size regardless of repeated lines.

Goods are shuffled once, by their claim's scheme and salt (`lane`). Each salted key has a bounded number of
claims and a replica of the scheme's terms, so subsequent joins, aggregations and windows need no further
shuffle, and a nationwide scheme is still distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.money import goods_totals, to_money
from claimsieve.functions.text import folded
from claimsieve.operators.claims import AUDIT_KEY, claim_window_spec
from claimsieve.operators.lines import DOCUMENT_KEY, with_product_levels
from claimsieve.operators.master import (
    SALTED_SCHEME_KEY,
    SchemeTerms,
    member_bloom_bits,
    value_at_level,
)
from claimsieve.operators.relational import hint_shuffle_hash, lookup, hint_no_broadcast

BASKET_KEY = [*AUDIT_KEY, "group_name", "sub_brandform"]

_LEVEL_COLUMNS = ("level", "screen")
_SLAB_COLUMNS = ("by_quantity", "buy_min", "buy_max", "per_unit", "rate")


def with_levels(claims: DataFrame, terms: SchemeTerms) -> DataFrame:
    """Return one row per claim and product `level` used by its scheme, with the member Bloom filter (`screen`)."""
    return _with_salt(claims, terms.levels(), "inner")


def join_eligible_goods(
    claims: DataFrame, goods: DataFrame, products: DataFrame, terms: SchemeTerms
) -> DataFrame:
    """Join each claim to the `goods` on its document that are eligible for its scheme, once per `group_name`.

    `claims` must come from `with_levels`. Products are compared only at those levels, and the Bloom filter
    drops most non-members before the shuffle and the exact comparison. A side that is bucketed by
    `DOCUMENT_KEY` is joined without a shuffle.
    """
    candidates = with_product_levels(
        claims.join(hint_no_broadcast(goods), DOCUMENT_KEY), products
    )
    candidates = candidates.withColumn("member", folded(value_at_level()))
    output_cols = [
        *claims.drop(*_LEVEL_COLUMNS).columns,
        *goods.drop(*DOCUMENT_KEY).columns,
        "group_name",
    ]
    return (
        terms.by_lane(
            candidates.where(
                F.col("screen").bitwiseOR(member_bloom_bits()) == F.col("screen")
            )
        )
        .join(hint_shuffle_hash(terms.members()), SALTED_SCHEME_KEY)
        .where("array_contains(members, level || ':' || member)")
        .selectExpr(*output_cols)
        .distinct()
    )


def build_baskets(
    claims: DataFrame, goods: DataFrame, products: DataFrame, terms: SchemeTerms
) -> DataFrame:
    """Build basket rows for claims from `with_levels`, keeping their other columns. Null sub-brandforms become ''."""
    eligible_df = join_eligible_goods(claims, goods, products, terms).fillna(
        "", "sub_brandform"
    )
    return eligible_df.groupBy(
        *claims.drop(*_LEVEL_COLUMNS).columns, "group_name", "sub_brandform"
    ).agg(*goods_totals())


def match_slabs(
    baskets: DataFrame, terms: SchemeTerms, how: str = "inner"
) -> DataFrame:
    """Return every matching slab for each claim and group, with the qualifying `measure` and the `discount`.

    If `how` is 'left', a group with no matching slab keeps one row with null slab columns.
    """
    group_totals = (
        _partition_by_salt(baskets, terms)
        .groupBy(*AUDIT_KEY, "lane", "group_name")
        .agg(
            *[
                F.sum(measure).alias(f"group_{measure}")
                for measure in ("qty", "gross", "net")
            ]
        )
    )
    return _join_slabs(group_totals, terms, how).select(
        *AUDIT_KEY, "group_name", *_SLAB_COLUMNS, "measure", "discount"
    )


def price_baskets(
    baskets: DataFrame,
    terms: SchemeTerms,
    keep: Sequence[str] = (),
    group_order: Sequence[Column] = (),
) -> DataFrame:
    """Compute the discount for each claim's baskets, counting each sub-brandform once.

    Slab eligibility is based on all goods in a group. A sub-brandform that appears in multiple groups or
    slabs is paid in the one ranked first by `group_order`, with ties broken by the highest discount.

    Returns one row per claim, with its salt (`lane`), the claim-level columns in `keep` and:
        priced: The discount, or null if no group matched a slab.
        groups_bought: The number of groups with goods.
        groups_kept: The number of groups that matched a slab and have goods with a non-zero quantity.
    """
    group_window = claim_window_spec("lane", "group_name")
    group_sums = {
        f"group_{measure}": F.sum(measure).over(group_window)
        for measure in ("qty", "gross", "net")
    }
    candidates = _join_slabs(
        _partition_by_salt(baskets, terms).withColumns(group_sums), terms, "left"
    )

    priority_window = claim_window_spec("lane", "sub_brandform").orderBy(
        F.isnull("rate"),
        *group_order,
        F.desc("discount"),
        "group_name",
        F.desc("rate"),
        F.desc("per_unit"),
    )
    group_totals = (
        candidates.drop("buy_min", "buy_max")
        .withColumn("paid_here", F.row_number().over(priority_window) == 1)
        .groupBy(*AUDIT_KEY, "lane", *keep, "group_name")
        .agg(
            *goods_totals(where="paid_here"),
            F.expr("max(rate) FILTER (WHERE paid_here) AS rate"),
            F.expr("max(per_unit) FILTER (WHERE paid_here) AS per_unit"),
            F.expr("bool_or(rate IS NOT NULL AND qty != 0) AS kept"),
        )
    )
    return (
        group_totals.withColumn("discount", _discount("qty", "gross"))
        .groupBy(*AUDIT_KEY, "lane", *keep)
        .agg(
            to_money("sum(discount)").alias("priced"),
            F.expr("count(*) AS groups_bought"),
            F.expr("count_if(kept) AS groups_kept"),
        )
    )


def _with_salt(df: DataFrame, schemes: DataFrame, how: str) -> DataFrame:
    """Join `schemes` and assign each claim a hash-based salt (`lane`) using its scheme's salt count (`lanes`)."""
    salt = F.expr("int(pmod(xxhash64(invoice_id, ship_date), coalesce(lanes, 1)))")
    return (
        lookup(df, hint_shuffle_hash(schemes), "scheme_code", how)
        .withColumn("lane", salt)
        .drop("lanes")
    )


def _partition_by_salt(baskets: DataFrame, terms: SchemeTerms) -> DataFrame:
    return terms.by_lane(
        baskets
        if "lane" in baskets.columns
        else _with_salt(baskets, terms.lanes(), "left")
    )


def _join_slabs(group_totals: DataFrame, terms: SchemeTerms, how: str) -> DataFrame:
    """Join the slabs whose range contains the group's quantity or net value."""
    slabs = terms.slabs().withColumnsRenamed(
        {name: f"slab_{name}" for name in (*SALTED_SCHEME_KEY, "group_name")}
    )
    measure_sql = "abs(IF(by_quantity, group_qty, group_net))"
    # Compare `group_name` with BETWEEN: an equality would become part of the join key and trigger another shuffle.
    join_condition = f"""scheme_code = slab_scheme_code AND lane = slab_lane
        AND group_name BETWEEN slab_group_name AND slab_group_name AND {measure_sql} BETWEEN buy_min AND buy_max"""
    return group_totals.join(
        hint_shuffle_hash(slabs), F.expr(join_condition), how
    ).withColumns(
        {
            "measure": to_money(measure_sql),
            "discount": _discount("group_qty", "group_gross"),
        }
    )


def _discount(qty_col: str, gross_col: str) -> Column:
    return to_money(
        f"IF(per_unit, {qty_col} * rate, CAST({gross_col} AS decimal(22,6)) * rate * 0.01)"
    )
