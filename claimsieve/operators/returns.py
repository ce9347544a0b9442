"""Return audit: check whether the goods remaining after a return still qualify for the retained discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.config import AuditRules
from claimsieve.functions.dates import to_period
from claimsieve.functions.money import (
    MONEY_TYPE,
    amount_if,
    goods_totals,
    to_money,
    total,
)
from claimsieve.functions.text import join_comma_list, folded
from claimsieve.operators.claims import AUDIT_KEY, filter_keyed_rows, claim_window_spec
from claimsieve.operators.lines import DOCUMENT_KEY
from claimsieve.operators.master import SALTED_SCHEME_KEY, SchemeTerms
from claimsieve.operators.overrides import with_override
from claimsieve.operators.pricing import (
    BASKET_KEY,
    build_baskets,
    price_baskets,
    join_eligible_goods,
    with_levels,
)
from claimsieve.operators.relational import (
    hint_shuffle_hash,
    lookup,
    build_membership_filter,
    hint_no_broadcast,
)
from claimsieve.run_window import RunWindow

FULL_RETURN = "Full Return"
PARTIAL_RETURN = "Partial Return"

# Group priority order for allocating a shared product after a return.
GROUP_PRIORITY = ("GROUP_LEVEL1", "GROUP_LEVEL2", "GROUP_LEVEL3", "GROUP_LEVEL4")

_GOODS_KEY = [*DOCUMENT_KEY, "product_id", "sub_brandform"]
_RETURNED_KEY = ["period", "invoice_id", "scheme_code", "sub_brandform"]


def returned_goods(
    claims: DataFrame,
    document_lines: DataFrame,
    products: DataFrame,
    terms: SchemeTerms,
) -> DataFrame:
    """Aggregate the promoted goods returned with each negative claim, by original invoice and sub-brandform.

    Damaged goods are treated as not returned: they link the reversal to its invoice but are excluded from the sums.
    """
    booked_in_period = F.col("period") == to_period("document_date")
    goods = (
        _with_claim_keys(
            document_lines.where("original_invoice_id != ''").where(booked_in_period)
        )
        .groupBy(*DOCUMENT_KEY, "original_invoice_id", "product_id", "sub_brandform")
        .agg(
            *goods_totals(
                where="upper(trim(txn_type)) IS DISTINCT FROM 'DAMAGED RETURN'"
            )
        )
    )
    reversals = claims.where("amount < 0").selectExpr(
        *AUDIT_KEY, "retailer_id", "amount AS reversal"
    )
    return (
        join_eligible_goods(with_levels(reversals, terms), goods, products, terms)
        .drop("group_name")
        .distinct()
        .fillna("", "sub_brandform")
        .groupBy(*AUDIT_KEY, "lane", "original_invoice_id", "sub_brandform", "reversal")
        .agg(*goods_totals())
        .drop("lane")
        .withColumnsRenamed({"invoice_id": "return_id", "ship_date": "return_date"})
    )


def original_claims(
    returned: DataFrame, history: DataFrame, window: RunWindow
) -> DataFrame:
    """Find the claims in `history` that each period's returns reverse, within the lookback window."""
    referenced_claims = returned.select(
        "period",
        F.expr("original_invoice_id AS invoice_id"),
        "scheme_code",
        window.lookback_start("return_date").alias("earliest"),
        window.last_day("return_date").alias("latest"),
    ).distinct()
    return (
        history.drop("period")
        .join(hint_shuffle_hash(referenced_claims), ["invoice_id", "scheme_code"])
        .where("ship_date BETWEEN earliest AND latest")
        .selectExpr(*AUDIT_KEY, "retailer_id", "amount AS original_amount")
    )


def find_affected_periods(
    claim_rows: DataFrame, document_lines: DataFrame, window: RunWindow
) -> DataFrame:
    """Find each `period` whose audits depend on `claim_rows`: a claim's own and those of its invoice's returns.

    A return is included if the claim is in the lookback window of either payout. Periods are not deduplicated.
    """
    shipped = filter_keyed_rows(claim_rows).select("period", "invoice_id", "ship_date")
    returns = document_lines.where("original_invoice_id != ''").selectExpr(
        "original_invoice_id AS invoice_id", "trunc(document_date, 'month') AS month"
    )
    in_lookback = F.col("ship_date").between(
        window.first_half().lookback_start("month"), F.last_day("month")
    )
    returned = shipped.join(hint_shuffle_hash(returns.distinct()), "invoice_id").where(
        in_lookback
    )
    return shipped.select("period").union(
        returned.select(to_period("month").alias("period"))
    )


def original_goods(document_lines: DataFrame, returned: DataFrame) -> DataFrame:
    """Aggregate the document lines of each returned invoice to one row per product, with claim key columns."""
    returned_invoices = (
        _key_by_original_invoice(returned).select("invoice_id").distinct()
    )
    sold = _with_claim_keys(document_lines).where(
        build_membership_filter(_key_by_original_invoice(returned), "invoice_id")
    )
    return (
        lookup(sold, hint_shuffle_hash(returned_invoices), "invoice_id", "left_semi")
        .groupBy(_GOODS_KEY)
        .agg(*goods_totals())
    )


def document_goods(document_lines: DataFrame) -> DataFrame:
    """Aggregate document lines by period, document and product, with claim key columns."""
    return (
        _with_claim_keys(document_lines)
        .groupBy("period", *_GOODS_KEY)
        .agg(*goods_totals())
    )


def original_goods_from_sums(
    goods: DataFrame, originals: DataFrame, extra_goods: DataFrame | None = None
) -> DataFrame:
    """Compute `original_goods` for the claims in `originals` from stored `document_goods` and optional `extra_goods`.

    Each task builds a hash table of its bucket's join keys, so the stored goods need no shuffle or sort.
    """
    join_keys = originals.select(DOCUMENT_KEY).hint("shuffle_hash")
    matched = goods.join(join_keys, DOCUMENT_KEY, "left_semi")
    if extra_goods is not None:
        matched = matched.unionByName(
            extra_goods.join(join_keys, DOCUMENT_KEY, "left_semi")
        ).repartition(*_GOODS_KEY)
    return matched.groupBy(_GOODS_KEY).agg(*goods_totals())


def remaining_baskets(
    originals: DataFrame,
    returned: DataFrame,
    goods: DataFrame,
    products: DataFrame,
    terms: SchemeTerms,
) -> DataFrame:
    """Build the original claims' baskets of `goods` net of the period's returns, excluding claims with no returns."""
    returned_totals = (
        _key_by_original_invoice(returned)
        .groupBy(_RETURNED_KEY)
        .agg(
            *[
                F.expr(f"sum({measure}) AS returned_{measure}")
                for measure in ("qty", "gross", "net")
            ]
        )
    )
    return (
        build_baskets(with_levels(originals, terms), goods, products, terms)
        .join(hint_shuffle_hash(returned_totals), _RETURNED_KEY, "left")
        .withColumn("returned_rows", F.count("returned_qty").over(claim_window_spec()))
        .where("returned_rows > 0")
        .select(
            *BASKET_KEY,
            F.expr("gross AS original_gross"),
            F.expr("qty + coalesce(returned_qty, 0) AS qty"),
            to_money("gross + coalesce(returned_gross, 0)").alias("gross"),
            to_money("net + coalesce(returned_net, 0)").alias("net"),
            "original_amount",
        )
    )


def reprice_remaining(remaining: DataFrame, terms: SchemeTerms) -> DataFrame:
    """Recompute the discount entitlement of the remaining goods. It is 0 if any scheme group has no goods left."""
    priority = F.nullif(
        F.array_position(F.lit(list(GROUP_PRIORITY)), F.upper("group_name")), F.lit(0)
    )
    priced = price_baskets(remaining, terms, group_order=[priority.asc_nulls_last()])
    return priced.join(
        hint_shuffle_hash(terms.schemes(per_lane=True)), SALTED_SCHEME_KEY
    ).selectExpr(
        *AUDIT_KEY,
        "coalesce(priced, 0) AS repriced",
        "groups_kept",
        "IF(groups_kept < group_count, 0, repriced) AS entitlement",
        "least(entitlement, cap) AS capped_entitlement",
    )


def variety_check(remaining: DataFrame, terms: SchemeTerms) -> DataFrame:
    """Check that each group still has its minimum number of sub-brandforms. A claim passes if all its groups do."""
    group_counts = remaining.groupBy(*AUDIT_KEY, "group_name").agg(
        F.expr("count_if(sub_brandform != '' AND qty != 0) AS kept_variety")
    )
    return (
        lookup(
            group_counts,
            hint_shuffle_hash(terms.groups()),
            ["scheme_code", "group_name"],
        )
        .selectExpr(
            *group_counts.columns,
            "min_variety",
            "(kept_variety >= min_variety) IS NOT FALSE AS group_passes",
        )
        .withColumn(
            "claim_passes", F.bool_and("group_passes").over(claim_window_spec())
        )
    )


def return_links(remaining: DataFrame, returned: DataFrame) -> DataFrame:
    """Link each original claim to the reversals that returned any of its promoted goods, one row per pair."""
    purchases = (
        remaining.repartition(*AUDIT_KEY)
        .groupBy(*AUDIT_KEY, "original_amount", "sub_brandform")
        .agg(F.expr("max(original_gross) AS original_gross"))
        .withColumn("original_gross", F.sum("original_gross").over(claim_window_spec()))
    )
    return (
        purchases.join(
            hint_no_broadcast(_key_by_original_invoice(returned)), _RETURNED_KEY
        )
        .groupBy(
            *AUDIT_KEY,
            "original_amount",
            "original_gross",
            "return_id",
            "return_date",
            "reversal",
        )
        .agg(F.expr("sum(gross) AS returned_gross"))
    )


def return_totals(links: DataFrame) -> DataFrame:
    """Aggregate returns per original claim, with the reversed amount and the pro rata reversal for the goods."""
    returned_gross = f"CAST(sum(returned_gross) AS {MONEY_TYPE})"
    prorata = f"try_divide(double(max(original_amount) * {returned_gross}), double(max(original_gross)))"
    return links.groupBy(AUDIT_KEY).agg(
        join_comma_list(F.collect_set("return_id")).alias("return_ids"),
        F.expr("max(return_date) AS last_return_date"),
        F.expr("max(original_amount) AS original_amount"),
        total("reversed", of="reversal", as_type=MONEY_TYPE),
        total("distinct_reversed", of="DISTINCT reversal", as_type=MONEY_TYPE),
        F.expr(f"{prorata} AS prorata_reversal"),
        F.expr("bool_or(return_id = invoice_id) AS returns_itself"),
    )


def enforce_variety(repriced: DataFrame, variety: DataFrame) -> DataFrame:
    """Set the entitlement to 0 for claims that fail the variety check."""
    check_results = variety.select(*AUDIT_KEY, "claim_passes").distinct()
    entitlements = {
        name: amount_if(F.col("claim_passes"), name)
        for name in ("entitlement", "capped_entitlement")
    }
    return (
        repriced.join(hint_shuffle_hash(check_results), AUDIT_KEY)
        .withColumns(entitlements)
        .drop("claim_passes")
    )


def return_audit(
    totals: DataFrame,
    repriced: DataFrame,
    rules: AuditRules,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Compute each returned claim's `disallowance`: the retained discount in excess of the remaining entitlement.

    The disallowance is 0 for schemes waived by `rules` or `overrides`. A document that references itself
    as its original is not a return against a claim and produces no row.
    """
    clawback_applies = F.expr("retained != 0 AND NOT waived")
    return (
        totals.where("NOT returns_itself")
        .join(hint_shuffle_hash(repriced), AUDIT_KEY)
        .transform(with_override, "waived", rules.waived_returns, overrides)
        .withColumn("retained", F.expr("original_amount + reversed"))
        .withColumn("excess", to_money("greatest(retained - capped_entitlement, 0)"))
        .withColumn("disallowance", amount_if(clawback_applies, "excess"))
        .selectExpr(
            *AUDIT_KEY,
            "return_ids",
            "last_return_date",
            "original_amount",
            "reversed",
            "prorata_reversal",
            "entitlement",
            "capped_entitlement",
            "disallowance",
            f"IF(retained = 0, '{FULL_RETURN}', '{PARTIAL_RETURN}') AS return_kind",
        )
    )


def _with_claim_keys(document_lines: DataFrame) -> DataFrame:
    keyed = document_lines.withColumnsRenamed(
        {"document_id": "invoice_id", "document_date": "ship_date"}
    )
    return keyed.withColumn("sub_brandform", folded("sub_brandform"))


def _key_by_original_invoice(returned: DataFrame) -> DataFrame:
    return returned.withColumnRenamed("original_invoice_id", "invoice_id")
