"""Audit coverage gaps: amounts that are never checked, or are disallowed but never deducted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.config import AuditRules
from claimsieve.functions.codes import is_free_goods
from claimsieve.functions.dates import to_period
from claimsieve.functions.money import MONEY_TYPE, amount_if, to_money, total
from claimsieve.functions.text import folded
from claimsieve.operators.claims import AUDIT_KEY, CLAIM_KEY
from claimsieve.operators.ledger import RELEASED_MID_MONTH
from claimsieve.operators.master import SchemeTerms
from claimsieve.operators.pricing import DOCUMENT_KEY, match_slabs
from claimsieve.operators.relational import flag_exists, lookup
from claimsieve.run_window import RunWindow


def unpriced_claims(
    claims: DataFrame,
    baskets: DataFrame,
    invoice_lines: DataFrame,
    terms: SchemeTerms,
    window: RunWindow,
) -> DataFrame:
    """Return claims that the rate audit skips because it cannot price them, with the `reason`."""
    slab_status = (
        match_slabs(baskets, terms, "left")
        .groupBy(AUDIT_KEY)
        .agg(F.expr("count(discount) > 0 AS reached_slab"))
    )
    reason = """CASE WHEN live IS NOT TRUE THEN 'scheme_ended'
        WHEN NOT has_terms THEN 'no_terms'
        WHEN NOT has_lines THEN 'no_lines'
        WHEN reached_slab IS NULL THEN 'no_eligible_product'
        ELSE 'no_slab' END"""
    return (
        claims.join(slab_status, AUDIT_KEY, "left")
        .where("reached_slab IS NOT TRUE")
        .withColumn("live", F.col("scheme_end") >= window.first_day("ship_date"))
        .transform(flag_exists, terms.rows, ["scheme_code"], "has_terms")
        .transform(
            flag_exists,
            invoice_lines.withColumnRenamed("invoice_date", "ship_date"),
            DOCUMENT_KEY,
            "has_lines",
        )
        .selectExpr(*AUDIT_KEY, "distributor_id", "amount", f"{reason} AS reason")
    )


def unreversed_returns(
    baskets: DataFrame, document_lines: DataFrame, claim_rows: DataFrame
) -> DataFrame:
    """Find returns of a claim's promoted goods for which the distributor submitted no reversal (negative claim)."""
    returns = (
        document_lines.where(
            "qty < 0 AND original_invoice_id != '' AND original_invoice_id != document_id"
        )
        .groupBy(
            F.expr("original_invoice_id AS invoice_id"),
            folded("sub_brandform").alias("sub_brandform"),
            F.expr("document_id AS return_id"),
            "document_date",
        )
        .agg(total("gross"))
    )
    reversals = (
        claim_rows.where("amount < 0")
        .selectExpr("invoice_id AS return_id", "scheme_code")
        .distinct()
    )
    return (
        lookup(
            returns,
            _get_promoted_goods(baskets),
            ["invoice_id", "sub_brandform"],
            "inner",
        )
        .where("ship_date <= document_date")
        .join(reversals, ["return_id", "scheme_code"], "left_anti")
        .groupBy(*CLAIM_KEY, "return_id")
        .agg(
            F.expr("min(document_date) AS return_date"),
            total("returned_gross", of="gross", as_type=MONEY_TYPE),
            F.expr("max(amount) AS amount"),
        )
    )


def over_returned_goods(document_lines: DataFrame) -> DataFrame:
    """Find products whose returned quantity, summed across all months, exceeds the invoiced quantity.

    The return audit nets each month's returns separately and prices the absolute balance, so it
    treats excess returns as retained goods. A product missing from a known invoice has a
    `sold_qty` of 0. `unnamed_goods` flags invoices that have a sales line with a null product ID, which
    may explain the excess. Returns against invoices with no lines cannot be validated and are excluded.
    """
    is_return = "coalesce(qty < 0 AND original_invoice_id != '' AND original_invoice_id != document_id, false)"
    lines = document_lines.where(f"coalesce(qty, 0) >= 0 OR {is_return}").selectExpr(
        f"IF({is_return}, original_invoice_id, document_id) AS invoice_id",
        "trim(product_id) AS product_id",
        *("qty", "document_date"),
    )
    invoices = (
        lines.where("coalesce(qty, 0) >= 0")
        .groupBy("invoice_id")
        .agg(F.expr("bool_or(product_id IS NULL) AS unnamed_goods"))
    )
    balances = lines.groupBy("invoice_id", "product_id").agg(
        total("sold_qty", of="qty", where="qty > 0", as_type="bigint"),
        total("returned_qty", of="-qty", where="qty < 0", as_type="bigint"),
        F.expr("max(document_date) FILTER (WHERE qty < 0) AS last_return_date"),
    )
    return lookup(
        balances.where("returned_qty > sold_qty"), invoices, "invoice_id", "inner"
    )


def orphan_reversals(
    claims: DataFrame,
    links: DataFrame,
    document_lines: DataFrame,
    claim_rows: DataFrame,
    window: RunWindow,
) -> DataFrame:
    """Return negative claims that the return audit cannot match to an original claim, with the `reason`."""
    audited_links = links.join(
        links.where("return_id = invoice_id").select(AUDIT_KEY), AUDIT_KEY, "left_anti"
    )
    matched_keys = audited_links.selectExpr(
        "period", "return_id AS invoice_id", "scheme_code"
    )
    documents = document_lines.selectExpr(
        "document_id AS invoice_id",
        "nullif(original_invoice_id, '') AS original_id",
        "true AS documented",
    ).distinct()
    originals = claim_rows.groupBy(
        F.expr("invoice_id AS original_id"), "scheme_code"
    ).agg(F.expr("max(ship_date) AS last_shipped"))
    reason = """CASE WHEN count(documented) = 0 THEN 'no_document'
        WHEN count(original_id) = 0 THEN 'no_original'
        WHEN bool_or(original_id = invoice_id) THEN 'self_return'
        WHEN count(last_shipped) = 0 THEN 'original_unclaimed'
        WHEN bool_and(last_shipped < earliest) THEN 'too_old'
        ELSE 'goods_unmatched' END"""
    orphans = claims.where("amount < 0").join(
        matched_keys.distinct(), matched_keys.columns, "left_anti"
    )
    return (
        lookup(
            orphans.join(documents, "invoice_id", "left"),
            originals,
            ["original_id", "scheme_code"],
        )
        .withColumn("earliest", window.lookback_start("ship_date"))
        .groupBy(*AUDIT_KEY, "distributor_id", "amount")
        .agg(F.expr(f"{reason} AS reason"))
    )


def missed_return_disallowance(
    monthly_ledger: DataFrame, fortnight_ledger: DataFrame, window: RunWindow
) -> DataFrame:
    """Find clawbacks on claims paid mid-month that are not deducted from any payout.

    The month-end summary applies deductions only to late claims, while the mid-month summary covers
    only first-half returns against claims from the same month.
    """
    paid_mid_month = F.expr(RELEASED_MID_MONTH) & window.in_first_half("ship_date")
    due = monthly_ledger.where(paid_mid_month).where("return_disallowance > 0")
    deducted = fortnight_ledger.where(
        paid_mid_month & (F.col("period") == to_period("ship_date"))
    )
    return (
        due.selectExpr(*AUDIT_KEY, "distributor_id", "return_disallowance AS due")
        .join(
            deducted.selectExpr(*AUDIT_KEY, "return_disallowance AS taken").where(
                "taken > 0"
            ),
            AUDIT_KEY,
            "left",
        )
        .withColumns(
            {
                "taken": to_money("coalesce(taken, 0)"),
                "missed": to_money("due - coalesce(taken, 0)"),
            }
        )
        .where("missed > 0")
    )


def strict_rules_impact(
    expected: DataFrame, return_audit: DataFrame, variety: DataFrame, rules: AuditRules
) -> DataFrame:
    """Compute the `extra` disallowance per claim if the all-groups rule or the variety rule were enforced."""
    all_groups_impact = (
        expected.where(F.col("groups_missing") & ~is_free_goods(F.upper("scheme_code")))
        .withColumn("excess", F.expr("claimed - expected"))
        .select(
            *AUDIT_KEY,
            F.lit("all_groups").alias("rule"),
            amount_if(F.abs("excess") > rules.rate_tolerance, "excess").alias(
                "current_amount"
            ),
            amount_if(F.abs("claimed") > rules.rate_tolerance, "claimed").alias(
                "strict_amount"
            ),
        )
    )
    variety_impact = return_audit.join(
        variety.where("NOT group_passes"), AUDIT_KEY, "left_semi"
    ).selectExpr(
        *AUDIT_KEY,
        "'variety' AS rule",
        "disallowance AS current_amount",
        "greatest(original_amount + reversed, 0) AS strict_amount",
    )
    amounts = {name: to_money(name) for name in ("current_amount", "strict_amount")}
    return (
        all_groups_impact.unionByName(variety_impact)
        .withColumns({**amounts, "extra": to_money("strict_amount - current_amount")})
        .where("extra != 0")
    )


def stacked_schemes(baskets: DataFrame) -> DataFrame:
    """Find pairs of schemes claimed on the same goods in an invoice.

    The self-join key includes the sub-brandform, so claims with no goods in common are never paired.
    """
    join_keys = ["period", "invoice_id", "ship_date", "sub_brandform"]
    promoted_goods = _get_promoted_goods(baskets)
    left, right = (
        promoted_goods.selectExpr(
            *join_keys, f"scheme_code AS scheme_{side}", f"amount AS amount_{side}"
        )
        for side in "ab"
    )
    return (
        left.join(right, join_keys)
        .where("scheme_a < scheme_b")
        .drop("sub_brandform")
        .distinct()
        .groupBy("period", "scheme_a", "scheme_b")
        .agg(F.expr("count(*) AS invoices"), total("amount_a"), total("amount_b"))
    )


def _get_promoted_goods(baskets: DataFrame) -> DataFrame:
    """Return the distinct, non-empty sub-brandforms for each positive claim."""
    return (
        baskets.where("amount > 0 AND sub_brandform != ''")
        .select(*AUDIT_KEY, "amount", "sub_brandform")
        .distinct()
    )
