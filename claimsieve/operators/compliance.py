"""Compliance metrics for schemes, distributors and retailers, and claim distribution statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.config import AuditRules
from claimsieve.functions.dates import to_period, period_start
from claimsieve.functions.money import percentage, total
from claimsieve.operators.claims import (
    AUDIT_KEY,
    CLAIM_KEY,
    SCHEME_KEY,
    filter_keyed_rows,
)
from claimsieve.operators.ledger import COMPONENTS, RELEASED, with_components
from claimsieve.operators.outlets import branch_sites
from claimsieve.operators.relational import lookup, union_by_name
from claimsieve.run_window import RunWindow


def compliance_kpis(
    ledger: DataFrame, window: RunWindow, rules: AuditRules
) -> DataFrame:
    """Compute approved and disallowed percentages of released claims per scheme, with an `investigate` flag."""
    exceeds_threshold = (
        F.col("disallowed") * 100 > F.col("claimed") * rules.investigate_above_pct
    )
    return (
        _aggregate_claimed_and_disallowed(ledger, window, SCHEME_KEY)
        .withColumn("approved", F.expr("claimed - disallowed"))
        .withColumns(
            {
                "approved_pct": percentage("approved", "claimed"),
                "disallowed_pct": percentage("disallowed", "claimed"),
                "investigate": F.expr("claimed > 0") & exceeds_threshold,
            }
        )
    )


def disallowance_trend(ledger: DataFrame, window: RunWindow) -> DataFrame:
    """Compute each distributor's current and prior-month disallowed percentage, running total and rank."""
    month_index = F.year(period_start()) * 12 + F.month(period_start())
    distributor_window = Window.partitionBy("distributor_id").orderBy(month_index)
    return (
        _aggregate_claimed_and_disallowed(
            ledger.where("distributor_id IS NOT NULL"),
            window,
            ["period", "distributor_id"],
        )
        .withColumn("disallowed_pct", percentage("disallowed", "claimed"))
        .withColumns(
            {
                "previous_pct": F.max("disallowed_pct").over(
                    distributor_window.rangeBetween(-1, -1)
                ),
                "disallowed_to_date": F.sum("disallowed").over(distributor_window),
                "place": F.rank().over(
                    Window.partitionBy("period").orderBy(F.desc("disallowed"))
                ),
            }
        )
    )


def top_disallowed_retailers(
    claims: DataFrame, rate_audit: DataFrame, return_audit: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` retailers per period and distributor by wrong-rate and return disallowances."""
    findings = union_by_name(
        rate_audit.selectExpr(*AUDIT_KEY, "claimed - expected AS wrong_rate"),
        return_audit.selectExpr(*AUDIT_KEY, "disallowance AS return_disallowance"),
    )
    claim_outlets = claims.select(*CLAIM_KEY, "distributor_id", "retailer_id").dropna()
    rank_window = Window.partitionBy("period", "distributor_id").orderBy(
        F.desc("total"), "retailer_id"
    )
    return (
        findings.join(claim_outlets, CLAIM_KEY)
        .groupBy("period", "distributor_id", "retailer_id")
        .agg(total("wrong_rate"), total("return_disallowance"))
        .withColumn("total", F.expr("wrong_rate + return_disallowance"))
        .where("total > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
    )


def claims_rollup(claims: DataFrame, branches: DataFrame) -> DataFrame:
    """Roll up claims with subtotals at each hierarchy `depth`: grand total, period, distributor, site, branch."""
    hierarchy = ["period", "distributor_id", "site", "branch_id"]
    per_retailer = claims.groupBy(
        "period", "distributor_id", "branch_id", "retailer_id"
    ).agg(
        F.expr("count(*) AS claim_count"),
        total("claimed", of="amount", where="amount > 0"),
        total("reversed", of="amount", where="amount < 0"),
    )
    return (
        lookup(per_retailer, branch_sites(branches), "branch_id")
        .rollup(hierarchy)
        .agg(
            F.expr(f"{len(hierarchy)} - bit_count(grouping_id()) AS depth"),
            F.expr("sum(claim_count) AS claim_count"),
            F.expr("count(DISTINCT retailer_id) AS retailer_count"),
            total("claimed"),
            total("reversed"),
        )
        .select(
            "depth", *hierarchy, "claim_count", "retailer_count", "claimed", "reversed"
        )
    )


def late_claims(claims: DataFrame, window: RunWindow) -> DataFrame:
    """Summarize each distributor's claims first uploaded after the end of the half-month they shipped in."""
    half_end_date = F.when(
        window.in_first_half("ship_date"), window.cutoff_date("ship_date")
    ).otherwise(F.last_day("ship_date"))
    return (
        claims.withColumn(
            "days_late", F.datediff(F.to_date("received_at"), half_end_date)
        )
        .groupBy("period", window.half("ship_date").alias("half"), "distributor_id")
        .agg(
            F.expr("count(*) AS claim_count"),
            F.expr("count_if(days_late > 0) AS late_count"),
            total("late_amount", of="amount", where="days_late > 0"),
            F.expr("greatest(max(days_late), 0) AS max_days_late"),
        )
    )


def approx_scheme_reach(claim_rows: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct retailer and invoice counts for each scheme, per period and overall (period 'all').

    Claims are scanned once to build HyperLogLog sketches with 2 ** `precision` buckets per scheme and
    period. The overall counts are computed by merging these sketches.
    """
    entities = ("retailer", "invoice")
    monthly_sketches = (
        filter_keyed_rows(claim_rows.where("amount > 0"))
        .groupBy(SCHEME_KEY)
        .agg(
            F.expr("count(*) AS row_count"),
            *[
                F.hll_sketch_agg(f"{name}_id", precision).alias(f"{name}_sketch")
                for name in entities
            ],
        )
    )
    return (
        monthly_sketches.withColumn("period", F.expr("explode(array(period, 'all'))"))
        .groupBy("scheme_code", "period")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *[
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg({name}_sketch)) AS {name}_count"
                )
                for name in entities
            ],
        )
    )


def approx_claim_quantiles(claim_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 claim amounts, with a relative rank error of at most 1 / `accuracy`.

    The sketch stores doubles, so a second pass recovers the exact amount for each estimate.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amounts = claim_rows.where("amount > 0 AND ship_date IS NOT NULL").select(
        F.struct(to_period("ship_date").alias("period"), "distributor_id").alias("key"),
        "amount",
    )
    amount_double = F.col("amount").cast("double")
    percentiles = F.percentile_approx(amount_double, list(quantiles.values()), accuracy)
    estimates = amounts.groupBy("key").agg(
        *[percentiles[i].alias(name) for i, name in enumerate(quantiles)]
    )
    exact_amounts = [
        F.max(F.when(amount_double == F.col(name), F.col("amount"))).alias(name)
        for name in quantiles
    ]
    return (
        lookup(amounts, estimates, "key")
        .groupBy("key.period", "key.distributor_id")
        .agg(
            F.expr("count(*) AS row_count"),
            *exact_amounts,
            F.expr("max(amount) AS max_amount"),
        )
    )


def _aggregate_claimed_and_disallowed(
    ledger: DataFrame, window: RunWindow, group_key: list[str]
) -> DataFrame:
    return (
        with_components(ledger.where(RELEASED), window)
        .groupBy(group_key)
        .agg(
            total("claimed", of="amount", where="current"),
            total("disallowed", of=" + ".join(COMPONENTS)),
        )
    )
