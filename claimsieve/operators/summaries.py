"""Payout summaries at scheme and site level."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.config import AuditRules
from claimsieve.functions.money import to_money, total
from claimsieve.operators.claims import AUDIT_KEY, CLAIM_KEY, SCHEME_KEY
from claimsieve.operators.ledger import (
    COMPONENTS,
    PRESENT,
    RELEASED,
    RELEASED_MID_MONTH,
    with_components,
)
from claimsieve.operators.mapping import scheme_levels
from claimsieve.operators.outlets import with_distributor_name
from claimsieve.operators.relational import (
    hint_shuffle_hash,
    lookup,
    build_membership_filter,
    union_by_name,
)
from claimsieve.operators.sheets import APPROVED, approval_status
from claimsieve.run_window import RunWindow
from claimsieve.sources.staging import materialize

SITE_KEY = ["period", "distributor_id", "site"]
CYCLE_KEY = ["period", "cycle", "distributor_id", "site"]
RETURNS = ("return_cm", "return_pm")
CLAIM_FAULTS = tuple(component for component in COMPONENTS if component not in RETURNS)

_SITE_COLUMNS = ("period", "distributor_id", "distributor_name", "site")


@dataclass(frozen=True)
class _PayoutConfig:
    """Columns and SQL predicates used to summarize one payout cycle.

    Attributes:
        cycle: Name of the cycle.
        amount: Ledger column that holds the payout amount.
        status: Column that holds the cycle's approval status.
        listed: Predicate for ledger rows included in the scheme summary.
        charged: Predicate for the `listed` rows whose disallowances are deducted.
        site_rows: Predicate for ledger rows included in a site's overall claims.
        site_returns: Predicate for the `site_rows` whose returns are deducted. These all satisfy `listed`.
        returns: Return components included in the site summary.
    """

    cycle: str
    amount: str
    status: str
    listed: str
    charged: str
    site_rows: str
    site_returns: str
    returns: tuple[str, ...]

    def deducted_returns(self, rules: AuditRules) -> dict[str, str]:
        """Map each return component of the site summary to the SQL expression for its per-row deduction."""
        in_both_months = (
            "false"
            if rules.strict_return_months
            else f"{RELEASED_MID_MONTH} AND NOT first_half"
        )
        is_deducted = f"{self.site_rows} AND {self.site_returns}"
        return {
            name: f"IF({is_deducted}, IF({in_both_months}, return_disallowance, {name}), 0)"
            for name in self.returns
        }


_MID_MONTH = _PayoutConfig(
    cycle="fortnight",
    amount="first_payout",
    status="fortnight_status",
    listed=f"current AND {RELEASED_MID_MONTH}",
    charged="true",
    site_rows="current AND first_half",
    site_returns=RELEASED_MID_MONTH,
    returns=("return_cm",),
)
_MONTH_END = _PayoutConfig(
    cycle="monthly",
    amount="second_payout",
    status="monthly_status",
    listed=RELEASED,
    charged="late",
    site_rows="true",
    site_returns="late",
    returns=RETURNS,
)


def scheme_profiles(
    resolved_rules: DataFrame,
    scheme_sheets: DataFrame,
    scheme_master: DataFrame,
    scheme_mapping: DataFrame,
) -> DataFrame:
    """Return the `brand_type`, `scheme_level` and both approval statuses for each period and scheme."""
    schemes = approval_status(
        resolved_rules.select(*SCHEME_KEY, "brand_type"), scheme_sheets, scheme_master
    )
    return schemes.join(
        hint_shuffle_hash(scheme_levels(scheme_mapping)), "scheme_code", "left"
    )


def scheme_summary(
    ledger: DataFrame, profiles: DataFrame, branches: DataFrame, window: RunWindow
) -> DataFrame:
    """Aggregate claims, payouts and disallowances by distributor, site and scheme for the window's cycle.

    The payout of a scheme without a valid approval moves to `not_approved`. Its returns are then
    not deducted, since there is no payout to claw them back from.
    """
    config = _MID_MONTH if window.fortnight else _MONTH_END
    totals = (
        with_components(ledger, window)
        .where(config.listed)
        .groupBy(*SITE_KEY, "scheme_code", "scheme_name")
        .agg(
            total("claimed", of="amount", where="current"),
            total("first_payout"),
            total("second_payout"),
            *[total(component, where=config.charged) for component in COMPONENTS],
        )
    )
    is_withheld = f"{config.status} != '{APPROVED}' AND {config.amount} > 0"
    adjusted_amounts = {
        name: F.expr(f"IF({is_withheld}, 0, {name})")
        for name in (config.amount, *RETURNS)
    }
    return (
        with_distributor_name(
            lookup(totals, hint_shuffle_hash(profiles), SCHEME_KEY), branches
        )
        .withColumns(
            {
                "not_approved": F.expr(f"IF({is_withheld}, {config.amount}, 0)"),
                **adjusted_amounts,
            }
        )
        .selectExpr(
            *_SITE_COLUMNS,
            *("scheme_code", "scheme_name", "scheme_level", "brand_type"),
            *("claimed", "first_payout", "second_payout", *COMPONENTS),
            f"{' + '.join(COMPONENTS)} AS total_disallowance",
            "not_approved",
            f"{config.status} AS status",
        )
    )


def site_summary(
    summary: DataFrame,
    ledger: DataFrame,
    branches: DataFrame,
    window: RunWindow,
    rules: AuditRules,
) -> DataFrame:
    """Compute the breakdown from overall claims to `net_payable` for each site in the scheme summary.

    Claim disallowances come from the scheme summary, for known schemes only. Returns come from
    the ledger, whether or not their scheme is approved. Unless `rules.strict_return_months` is set,
    a return on a second-half claim that is released mid-month is counted in both months.
    """
    config = _MID_MONTH if window.fortnight else _MONTH_END
    summary_amounts = summary.selectExpr(
        *SITE_KEY,
        "scheme_code",
        f"{config.amount} AS considered",
        "not_approved",
        *CLAIM_FAULTS,
    )
    ledger_amounts = (
        with_components(ledger, window)
        .where(config.site_rows)
        .selectExpr(
            *(*SITE_KEY, "scheme_code", "presence"),
            "IF(current, amount, 0) AS overall",
            f"overall - {config.amount} AS not_considered",
            *[
                f"{expr} AS {name}"
                for name, expr in config.deducted_returns(rules).items()
            ],
        )
    )
    deduction_columns = (*CLAIM_FAULTS, *config.returns)
    claim_columns = ("overall", "considered", "not_considered", "not_approved")
    site_totals = (
        union_by_name(summary_amounts, ledger_amounts)
        .groupBy(*SITE_KEY, "scheme_code")
        .agg(
            F.expr("count(considered) > 0 AS listed"),
            F.expr(f"bool_or(presence = '{PRESENT}') AS known"),
            *map(total, (*claim_columns, *deduction_columns)),
        )
        .groupBy(SITE_KEY)
        .agg(
            F.expr("bool_or(listed) AS listed"),
            *map(total, (*claim_columns, *config.returns)),
            *[total(component, where="known") for component in CLAIM_FAULTS],
        )
        .where("listed")
    )
    return with_distributor_name(site_totals, branches).selectExpr(
        *_SITE_COLUMNS,
        *claim_columns,
        *deduction_columns,
        f"{' + '.join(deduction_columns)} AS total_disallowance",
        "considered - total_disallowance AS net_payable",
    )


def union_site_payouts(
    fortnight_sites: DataFrame, monthly_sites: DataFrame
) -> DataFrame:
    """Union the amounts of both site summaries, keyed by `CYCLE_KEY`. Mid-month rows get a `return_pm` of 0."""
    amount_columns = monthly_sites.drop(*_SITE_COLUMNS).columns
    mid_month = fortnight_sites.withColumns(
        {"cycle": F.lit(_MID_MONTH.cycle), "return_pm": F.lit(0)}
    )
    month_end = monthly_sites.withColumn("cycle", F.lit(_MONTH_END.cycle))
    return mid_month.unionByName(month_end).select(*CYCLE_KEY, *amount_columns)


def scheme_payouts(
    fortnight_schemes: DataFrame, monthly_schemes: DataFrame
) -> DataFrame:
    """Union both scheme summaries, returning each row's scheme key, `cycle`, `payout` and `disallowed` amount."""

    def select_amounts(summary: DataFrame, config: _PayoutConfig) -> DataFrame:
        amount_exprs = (
            f"{config.amount} AS payout",
            "total_disallowance AS disallowed",
        )
        return summary.selectExpr(
            *SCHEME_KEY, f"'{config.cycle}' AS cycle", *amount_exprs
        )

    return select_amounts(fortnight_schemes, _MID_MONTH).union(
        select_amounts(monthly_schemes, _MONTH_END)
    )


def payout_adjustments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `union_site_payouts` results, returning `paid`, `due` and `adjustment` per site and cycle."""
    paid = before.selectExpr(*CYCLE_KEY, "net_payable AS paid")
    due = after.selectExpr(*CYCLE_KEY, "net_payable AS due")
    totals = (
        union_by_name(paid, due).groupBy(CYCLE_KEY).agg(total("paid"), total("due"))
    )
    return totals.withColumn("adjustment", F.expr("due - paid"))


def deduction_advice(
    ledger: DataFrame,
    summary: DataFrame,
    rate_audit: DataFrame,
    window: RunWindow,
    rules: AuditRules,
) -> DataFrame:
    """Itemize the `site_summary` deductions as one row per claim and `cause`, with the amount `deducted`.

    Each cause is a column of the site summary, and its rows sum to that column. The `reason` is the
    approval status, the rate audit finding, or the return document IDs.
    """
    config = _MID_MONTH if window.fortnight else _MONTH_END
    join_key = F.struct(*SITE_KEY, "scheme_code", "scheme_name").alias("summary_row")
    withheld = materialize(
        summary.where("not_approved > 0").select(join_key, "status"), "withheld"
    )
    is_charged = f"{config.charged} AND presence = '{PRESENT}'"
    audit_exprs = {
        **{name: f"IF({is_charged}, {name}, 0)" for name in CLAIM_FAULTS},
        **config.deducted_returns(rules),
    }
    deduction_exprs = {
        "not_approved": f"IF(status IS NOT NULL, {config.amount}, 0)",
        **audit_exprs,
    }
    # Most claims have no deductions, so filter them out before the first shuffle.
    has_disallowance = F.expr(
        " OR ".join(f"{expr} != 0" for expr in audit_exprs.values())
    )
    reason_expr = f"""CASE WHEN cause = 'not_approved' THEN status WHEN cause = 'wrong_rate' THEN reason
        WHEN cause IN {RETURNS} THEN return_ids END AS reason"""
    map_args = [
        arg
        for cause, expr in deduction_exprs.items()
        for arg in (F.lit(cause), to_money(expr))
    ]
    return (
        with_components(ledger, window)
        .where(config.listed)
        .where(
            has_disallowance
            | build_membership_filter(
                withheld.select("summary_row.scheme_code"), "scheme_code"
            )
        )
        .select("*", join_key)
        .transform(lookup, hint_shuffle_hash(withheld), "summary_row")
        .select("*", F.explode(F.create_map(*map_args)).alias("cause", "deducted"))
        .where("deducted != 0")
        .join(
            hint_shuffle_hash(rate_audit.select(*AUDIT_KEY, "reason")),
            AUDIT_KEY,
            "left",
        )
        .selectExpr(
            *("period", f"'{config.cycle}' AS cycle", *CLAIM_KEY, "cause"),
            *(
                "distributor_id",
                "site",
                "retailer_id",
                "amount",
                "deducted",
                reason_expr,
            ),
        )
    )
