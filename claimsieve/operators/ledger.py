"""The claim ledger: every claim in a period with its outlet, verdicts, payouts and disallowances.

The ledger is built in steps that each add columns and never add or drop rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.config import AuditRules
from claimsieve.functions.codes import ANY_CHANNEL_CODE_PATTERN, is_free_goods
from claimsieve.functions.dates import to_period, period_start
from claimsieve.functions.money import amount_if, to_money
from claimsieve.operators.channels import MISMATCH
from claimsieve.operators.claims import AUDIT_KEY, CLAIM_KEY, SCHEME_KEY
from claimsieve.operators.classification import LAUNDRY, MULTI_BRAND
from claimsieve.operators.overrides import with_override
from claimsieve.operators.relational import (
    flag_exists,
    hint_shuffle_hash,
    lookup,
    build_membership_filter,
    hint_no_broadcast,
)
from claimsieve.operators.release_rules import CONSIDER, NOT_CONSIDER
from claimsieve.operators.sheets import sheet_dates
from claimsieve.run_window import RunWindow
from claimsieve.sources.staging import materialize

PRESENT = "Present in CS / Mapping"
NOT_PRESENT = "Not Present In CS / Mapping"
DATE_MATCH = "Match"
DATE_MISMATCH = "Mismatch"

# The remarks that explain how a claim is treated.
LAUNDRY_PLAN = "Laundry Plan"
PAST_SETTLEMENT = "Settlement check Disallowance"
FREE_GOODS = "Free Goods"
NEGATIVE_CLAIM = "Negative Claim"
RETURNED_AND_MISRATED = "Sales return excluding partial return/ Wrong_Rate"
RETURNED = "Sales return excluding partial return"
MISRATED = "Wrong Rate"
VERIFIED = "Verified"
NO_REMARK = "#N/A"

COMPONENTS = (
    "wrong_rate",
    "free_goods",
    "wrong_channel",
    "wrong_date",
    "settlement",
    "return_cm",
    "return_pm",
)
RELEASE_COLUMNS = (
    "fortnight_flag",
    "monthly_flag",
    "fortnight_rule_remark",
    "monthly_rule_remark",
)
LEDGER_COLUMNS = (
    *AUDIT_KEY,
    *("return_ids", "last_return_date", "scheme_month", "scheme_name"),
    *(
        "distributor_id",
        "branch_id",
        "branch_name",
        "site",
        "retailer_id",
        "retailer_name",
        "channel",
        "sub_channel",
    ),
    *(
        "channel_verdict",
        "presence",
        "date_check",
        "amount",
        "first_payout",
        "second_payout",
    ),
    *(
        "wrong_rate",
        "return_disallowance",
        "past_settlement",
        "settlement_disallowance",
    ),
    *("fortnight_remark", "monthly_remark", *RELEASE_COLUMNS),
)

# Columns needed only in the detailed ledger, not by any summary or statement.
DETAIL_COLUMNS = (
    *(
        "last_return_date",
        "scheme_month",
        "branch_id",
        "branch_name",
        "retailer_name",
        "channel",
        "sub_channel",
    ),
    *("past_settlement", "fortnight_rule_remark", "monthly_rule_remark"),
)
AMOUNT_COLUMNS = tuple(
    column for column in LEDGER_COLUMNS if column not in DETAIL_COLUMNS
)
# Input columns required by `with_components`.
FAULT_COLUMNS = (
    *(
        "period",
        "scheme_code",
        "ship_date",
        "amount",
        "channel_verdict",
        "date_check",
        "wrong_rate",
    ),
    *(
        "return_disallowance",
        "settlement_disallowance",
        "fortnight_flag",
        "monthly_flag",
    ),
)

_END_DATE_MISMATCH = (
    "scheme_end != primary_dates.end_date AND scheme_end != secondary_dates.end_date"
)
_DATE_CHECK_INPUTS = (
    *("period", "invoice_id", "retailer_id", "amount", "scheme_start", "scheme_end"),
    *("primary_dates", "secondary_dates", "settlement_dates"),
)

RELEASED_MID_MONTH = f"fortnight_flag <=> '{CONSIDER}'"
RELEASED = f"({RELEASED_MID_MONTH} OR monthly_flag <=> '{CONSIDER}')"


def release_terms(resolved_rules: DataFrame, scheme_classes: DataFrame) -> DataFrame:
    """Return each claimed scheme's final flags and rule remarks. Classified schemes are `deferred` to month end."""
    label = f"IF(scheme_class = '{LAUNDRY}', '{LAUNDRY_PLAN}', '{MULTI_BRAND}')"
    return resolved_rules.join(
        hint_shuffle_hash(scheme_classes), SCHEME_KEY, "left"
    ).selectExpr(
        *SCHEME_KEY,
        "scheme_class IS NOT NULL AS deferred",
        f"IF(deferred, '{NOT_CONSIDER}', fortnight_flag) AS fortnight_flag",
        f"IF(deferred, '{CONSIDER}', monthly_flag) AS monthly_flag",
        f"IF(deferred, '{NOT_CONSIDER} - ' || {label}, fortnight_rule_remark) AS fortnight_rule_remark",
        f"IF(deferred, {label}, monthly_rule_remark) AS monthly_rule_remark",
    )


def approval_terms(
    claimed_schemes: DataFrame, scheme_sheets: DataFrame, scheme_mapping: DataFrame
) -> DataFrame:
    """Add `presence` and the dates from all three sheets. Expects one row per period and scheme code."""
    schemes_with_dates = claimed_schemes.join(
        hint_shuffle_hash(sheet_dates(scheme_sheets)), SCHEME_KEY, "left"
    )
    is_present = "mapped OR primary_dates IS NOT NULL OR secondary_dates IS NOT NULL"
    return (
        flag_exists(
            schemes_with_dates,
            hint_shuffle_hash(scheme_mapping),
            ["scheme_code"],
            "mapped",
        )
        .withColumn(
            "presence", F.expr(f"IF({is_present}, '{PRESENT}', '{NOT_PRESENT}')")
        )
        .drop("mapped")
    )


def select_ledger_claims(
    claims: DataFrame,
    history: DataFrame,
    return_audit: DataFrame,
    window: RunWindow,
    transforms: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Union each run's claims with the earlier claims from `history` that were returned during the run.

    The `transforms` add columns to each side before the union, so claims bucketed by `AUDIT_KEY` are not shuffled.
    """
    shipped_in_run = (F.col("period") == to_period("ship_date")) & window.covers(
        "ship_date"
    )
    prior_claim_keys = return_audit.where(~shipped_in_run).select(AUDIT_KEY)
    returned_claims = history.drop("period").join(
        hint_shuffle_hash(prior_claim_keys), CLAIM_KEY
    )
    for transform in transforms:
        claims = transform(claims)
        returned_claims = transform(returned_claims)
    return claims.unionByName(returned_claims)


def with_outlet(rows: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add the retailer's name and site, and replace the claim's branch with the one from `outlets`."""
    enriched = lookup(
        rows.drop("branch_id"), hint_shuffle_hash(outlets), ["period", "retailer_id"]
    )
    return enriched.withColumn("scheme_month", F.expr("left(scheme_name, 6)"))


def with_invoice_header(
    rows: DataFrame, invoice_lines: DataFrame, window: RunWindow
) -> DataFrame:
    """Add `invoice_date` and `sub_channel` from the billing feed, and fill in `channel` where it is null."""
    join_key = ["invoice_id", "retailer_id"]
    fields = {
        "invoice_date": "invoice_date",
        "sub_channel": "txn_customer_type",
        "line_channel": "channel",
    }
    min_aggs = [F.expr(f"min({source}) AS {name}") for name, source in fields.items()]
    if window.fortnight:
        # Each period includes only the lines up to its cut-off, so keep one partial header per
        # invoice for each period in which new lines become visible.
        next_month = F.add_months("invoice_date", 1)
        visible_from = to_period(
            F.when(
                window.in_first_half("invoice_date"), F.col("invoice_date")
            ).otherwise(next_month)
        )
        partial_headers = invoice_lines.groupBy(
            *join_key, visible_from.alias("seen_in")
        ).agg(*min_aggs)
        headers = partial_headers.groupBy(join_key).agg(
            F.collect_list(F.struct("seen_in", *fields)).alias("parts")
        )
        as_of_columns = {
            name: F.expr(
                f"array_min(filter(parts, part -> part.seen_in <= period).{name})"
            )
            for name in fields
        }
        rows = (
            rows.join(hint_no_broadcast(headers), join_key, "left")
            .withColumns(as_of_columns)
            .drop("parts")
        )
    else:
        rows = rows.join(
            hint_no_broadcast(invoice_lines.groupBy(join_key).agg(*min_aggs)),
            join_key,
            "left",
        )
    return rows.withColumn("channel", F.expr("coalesce(channel, line_channel)")).drop(
        "line_channel"
    )


def with_return_findings(rows: DataFrame, return_audit: DataFrame) -> DataFrame:
    """Add the claim's returns for the period, the `reversed` amount and the `clawback` rounded to cents."""
    findings = return_audit.selectExpr(
        *AUDIT_KEY,
        "return_ids",
        "last_return_date",
        "reversed",
        "round(disallowance, 2) AS clawback",
    )
    return rows.join(hint_shuffle_hash(findings), AUDIT_KEY, "left")


def with_rate_findings(rows: DataFrame, rate_audit: DataFrame) -> DataFrame:
    """Add the `wrong_rate` amount. It is signed, so an underclaim increases the payout."""
    findings = rate_audit.selectExpr(*AUDIT_KEY, "claimed - expected AS wrong_rate")
    rows = rows.join(hint_shuffle_hash(findings), AUDIT_KEY, "left")
    return rows.withColumn("wrong_rate", to_money("coalesce(wrong_rate, 0)"))


def channel_mismatches(channel_audit: DataFrame) -> DataFrame:
    """Return the distinct period, scheme and invoice combinations with a channel mismatch at any outlet."""
    mismatches = channel_audit.where(F.col("verdict") == MISMATCH)
    return mismatches.selectExpr(
        *SCHEME_KEY, "invoice_id", "verdict AS channel_verdict"
    ).distinct()


def with_channel_findings(rows: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Add `channel_verdict`, which is null unless there is a mismatch.

    The lookup shuffles only the claim keys, prefiltered to invoices that may have a mismatch.
    """
    candidate_keys = rows.select(AUDIT_KEY).where(
        build_membership_filter(mismatches, "invoice_id")
    )
    findings = lookup(
        candidate_keys,
        hint_shuffle_hash(mismatches),
        [*SCHEME_KEY, "invoice_id"],
        "inner",
    )
    return rows.join(hint_shuffle_hash(findings.distinct()), AUDIT_KEY, "left")


def with_period_flags(rows: DataFrame, window: RunWindow) -> DataFrame:
    """Flag whether the claim shipped in the `current` period, the `previous` period, and a month's `first_half`."""
    ship_month = F.trunc("ship_date", "month")
    period_month = period_start()
    return rows.withColumns(
        {
            "current": ship_month == period_month,
            "previous": F.add_months(ship_month, 1) == period_month,
            "first_half": window.in_first_half("ship_date"),
        }
    )


def with_settlement(rows: DataFrame) -> DataFrame:
    """Add `past_settlement`, `settlement_disallowance` and `return_disallowance`.

    A claim shipped after the settlement date is disallowed, net of its reversals, and then its
    return is not clawed back as well. Nor is that of a claim older than the month before.
    Needs the timing, the approval terms and the return findings.
    """
    rows = rows.withColumn(
        "past_settlement",
        F.expr("(amount > 0 AND ship_date > settlement_dates.end_date) IS TRUE"),
    )
    return rows.withColumns(
        {
            "settlement_disallowance": to_money(
                "IF(past_settlement, amount + coalesce(reversed, 0), 0)"
            ),
            "return_disallowance": to_money(
                "IF((current OR previous) AND NOT past_settlement, coalesce(clawback, 0), 0)"
            ),
        }
    )


def with_date_check(rows: DataFrame, rules: AuditRules) -> DataFrame:
    """Add `date_check` for positive claims. Requires the approval terms and invoice header.

    The distributor's scheme dates pass if they match either approval sheet. If the end date differs from
    both sheets, the invoice date must be no later than the settlement date plus the grace period.
    """
    date_check_sql = f"""CASE WHEN amount <= 0 THEN NULL
        WHEN scheme_start = primary_dates.start_date AND scheme_end = primary_dates.end_date
            OR scheme_start = secondary_dates.start_date AND scheme_end = secondary_dates.end_date
            THEN '{DATE_MATCH}'
        WHEN {_END_DATE_MISMATCH}
            THEN IF(datediff(invoice_date, settlement_dates.end_date) <= {rules.grace_days:d},
                '{DATE_MATCH}', '{DATE_MISMATCH}') END"""
    return rows.withColumn("date_check", F.expr(date_check_sql))


def extract_with_date_check(
    rows: DataFrame,
    columns: Sequence[str],
    invoice_lines: DataFrame,
    window: RunWindow,
    rules: AuditRules,
) -> DataFrame:
    """Compute `date_check` and materialize `columns` for ledger rows missing only that check and the invoice header.

    The rows are staged, and only those whose check depends on the invoice date are shuffled for the header
    join. As a result, `columns` may include `date_check` but no header fields.
    """
    pending_inputs = F.when(
        F.expr(f"amount > 0 AND {_END_DATE_MISMATCH}"), F.struct(*_DATE_CHECK_INPUTS)
    )
    checked = with_date_check(
        rows.withColumn("invoice_date", F.lit(None).cast("date")), rules
    )
    staged = materialize(
        checked.select(*columns, pending_inputs.alias("pending")), "ledger_amounts"
    )
    pending = staged.where("pending IS NOT NULL").drop(*_DATE_CHECK_INPUTS)
    pending = pending.selectExpr("*", "pending.*", "string(NULL) AS channel")
    resolved = with_invoice_header(
        pending,
        invoice_lines.where(build_membership_filter(pending, "invoice_id")),
        window,
    )
    resolved = materialize(
        with_date_check(resolved, rules).select(*columns), "dated_amounts"
    )
    return staged.where("pending IS NULL").drop("pending").unionByName(resolved)


def is_late() -> Column:
    """Return whether a claim belongs to the month-end payout. Requires the period flags and release terms."""
    month_end_only = (
        f"fortnight_flag <=> '{NOT_CONSIDER}' AND monthly_flag <=> '{CONSIDER}'"
    )
    return F.expr(f"{month_end_only} OR {RELEASED_MID_MONTH} AND NOT first_half")


def with_payouts(
    rows: DataFrame, rules: AuditRules, overrides: DataFrame | None = None
) -> DataFrame:
    """Add `late`, `held`, `first_payout` and `second_payout`. Requires the period flags and release terms.

    A payout held by `rules` or `overrides` is not deferred to month end.
    """
    rows = with_override(
        rows.withColumn("late", is_late()), "held", rules.held_first_payouts, overrides
    )
    return rows.withColumns(
        {
            "first_payout": to_money(
                f"IF(current AND first_half AND {RELEASED_MID_MONTH} AND NOT held, amount, 0)"
            ),
            "second_payout": to_money("IF(current AND late, amount, 0)"),
        }
    )


def with_remarks(rows: DataFrame) -> DataFrame:
    """Add `fortnight_remark` and `monthly_remark`. Requires the payouts, settlement columns and rate findings."""

    def build_remark_sql(
        cycle: str, reversal_condition: str, audit_condition: str
    ) -> str:
        return f"""CASE WHEN deferred THEN {cycle}_rule_remark
            WHEN free_goods THEN '{FREE_GOODS}'
            WHEN current AND {cycle}_flag = '{NOT_CONSIDER}' THEN {cycle}_rule_remark
            WHEN current AND amount < 0 AND {reversal_condition} THEN '{NEGATIVE_CLAIM}'
            WHEN {audit_condition} THEN finding ELSE '{NO_REMARK}' END"""

    finding_sql = f"""CASE WHEN clawback != 0 THEN IF(wrong_rate != 0, '{RETURNED_AND_MISRATED}', '{RETURNED}')
        WHEN wrong_rate != 0 THEN '{MISRATED}' WHEN current THEN '{VERIFIED}' ELSE '{NO_REMARK}' END"""
    fortnight_sql = build_remark_sql(
        "fortnight", RELEASED_MID_MONTH, RELEASED_MID_MONTH
    )
    monthly_sql = f"IF(past_settlement, '{PAST_SETTLEMENT}', {build_remark_sql('monthly', 'late', RELEASED)})"
    return (
        rows.withColumns(
            {
                "finding": F.expr(finding_sql),
                "free_goods": is_free_goods(F.upper("scheme_code")),
            }
        )
        .withColumns(
            {
                "fortnight_remark": F.expr(fortnight_sql),
                "monthly_remark": F.expr(monthly_sql),
            }
        )
        .drop("finding", "free_goods")
    )


def with_components(ledger: DataFrame, window: RunWindow) -> DataFrame:
    """Add the period flags, `late` and the disallowance `COMPONENTS` to completed ledger rows.

    Components are computed independently, so their sum can exceed the claim amount.
    """
    free_goods = is_free_goods("scheme_code")
    channel_exempt = free_goods | F.col("scheme_code").like(ANY_CHANNEL_CODE_PATTERN)
    return with_period_flags(ledger, window).withColumns(
        {
            "late": is_late(),
            "free_goods": amount_if(free_goods & F.col("current")),
            "wrong_channel": amount_if(
                F.expr("channel_verdict IS NOT NULL AND amount >= 0") & ~channel_exempt
            ),
            "wrong_date": to_money(f"IF(date_check = '{DATE_MISMATCH}', amount, 0)"),
            "settlement": F.col("settlement_disallowance"),
            "return_cm": to_money("IF(current, return_disallowance, 0)"),
            "return_pm": to_money("IF(previous, return_disallowance, 0)"),
        }
    )


def settlement_changes(old_ledger: DataFrame, new_ledger: DataFrame) -> DataFrame:
    """Return claims whose `past_settlement` differs between two ledgers, with their old and new disallowances."""
    amount_columns = ("settlement_disallowance", "return_disallowance")
    old_values = old_ledger.select(
        *AUDIT_KEY,
        *[
            F.col(name).alias(f"old_{name}")
            for name in ("past_settlement", *amount_columns)
        ],
    )
    return (
        new_ledger.join(hint_no_broadcast(old_values), AUDIT_KEY)
        .where("past_settlement != old_past_settlement")
        .select(
            *(*CLAIM_KEY, "distributor_id", "amount", "past_settlement"),
            *[f"{prefix}{name}" for name in amount_columns for prefix in ("old_", "")],
            "monthly_remark",
        )
    )
