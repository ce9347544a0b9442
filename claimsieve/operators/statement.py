"""Monthly distributor statements: 22 lines, from total claims to the final recovery or payment."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.config import AuditRules, ProgrammeRemarks
from claimsieve.functions.dates import to_period
from claimsieve.functions.money import total
from claimsieve.operators.claims import AUDIT_KEY
from claimsieve.operators.ledger import with_period_flags
from claimsieve.operators.outlets import with_distributor_name
from claimsieve.operators.relational import hint_no_broadcast, union_by_name
from claimsieve.operators.summaries import CLAIM_FAULTS
from claimsieve.run_window import RunWindow

STATEMENT_KEY = ["period", "distributor_id", "line_no"]

OVERALL = "Overall"
POSITIVE_EXCLUDED = "Positive-Excluded during claims process"
NEGATIVE_EXCLUDED = "Negative-Excluded during claims process"
VERIFICATION = "Performance Verification"
CALCULATIONS = "Calculations"


# Programmes paid outside the regular payouts, in statement line order. Each entry holds the
# `ProgrammeRemarks` field, the caption, and whether second-half claims are still paid at month end.
PROGRAMMES = (
    ("site", "Schemes set up by sites", False),
    ("account", "Account and damage programmes", False),
    ("corporate", "Corporate programmes", False),
    ("price_reset", "Price reset schemes", False),
    ("laundry", "Laundry schemes", True),
    ("multi_brand", "Multi-brand schemes", True),
)


@dataclass(frozen=True)
class StatementLine:
    """A statement line, with the sign applied to each half-month amount when computing the balance."""

    section: str
    details: str
    first_sign: int = 0
    second_sign: int = 0


STATEMENT_LINES = (
    StatementLine(OVERALL, "All claims", 1, 1),
    *(
        StatementLine(section, caption, -1, 0 if paid_at_month_end else -1)
        for section in (POSITIVE_EXCLUDED, NEGATIVE_EXCLUDED)
        for _, caption, paid_at_month_end in PROGRAMMES
    ),
    StatementLine(VERIFICATION, "Wrong channel"),
    StatementLine(VERIFICATION, "Wrong rate"),
    StatementLine(VERIFICATION, "Partial returns", 1, 1),
    StatementLine(VERIFICATION, "Free goods"),
    StatementLine(VERIFICATION, "Wrong date"),
    StatementLine(VERIFICATION, "Returns without an original invoice", 1, 1),
    StatementLine(CALCULATIONS, "Balance"),
    StatementLine(CALCULATIONS, "Adjustment"),
    StatementLine(CALCULATIONS, "Recovery or payment"),
)

# Line numbers mapped to scheme summary columns, followed by the other lines referenced by name.
_FAULT_LINES = {
    14: "wrong_channel",
    15: "wrong_rate",
    17: "free_goods",
    18: "wrong_date",
}
_RETURNS_LINE = 16
_UNTAGGED_LINE = 19
_BALANCE_LINE = 20
PAYMENT_LINE = 22


def statement_claim_lines(
    ledger: DataFrame, window: RunWindow, rules: AuditRules
) -> DataFrame:
    """Build lines 1 to 13: the period's total claims, then the positive and negative claims of each programme."""
    programme_index = _programme_number(rules.programme_remarks)
    section_start = F.when(F.col("amount") > 0, 2).otherwise(2 + len(PROGRAMMES))
    subtotals = (
        with_period_flags(ledger.where("distributor_id IS NOT NULL"), window)
        .groupBy(
            "period",
            "distributor_id",
            "first_half",
            (section_start + programme_index).alias("own_line"),
        )
        .agg(total("amount", where="current"))
    )
    return (
        subtotals.withColumn(
            "line_no", F.expr(f"explode(sequence(1, {1 + 2 * len(PROGRAMMES)}))")
        )
        .groupBy(STATEMENT_KEY)
        .agg(
            total(
                "first_half",
                of="amount",
                where="line_no IN (1, own_line) AND first_half",
            ),
            total(
                "second_half",
                of="amount",
                where="line_no IN (1, own_line) AND NOT first_half",
            ),
        )
    )


def statement_audit_lines(
    fortnight_summary: DataFrame, monthly_summary: DataFrame
) -> DataFrame:
    """Build lines 14 to 18: the negated audit disallowances of each payout."""

    def unpivot_summary(
        summary: DataFrame, half_col: str, returns_expr: str
    ) -> DataFrame:
        line_exprs = {**_FAULT_LINES, _RETURNS_LINE: returns_expr}
        map_entries = ", ".join(
            f"{line_no}, -({expr})" for line_no, expr in line_exprs.items()
        )
        return summary.selectExpr(
            "period",
            "distributor_id",
            f"explode(map({map_entries})) AS (line_no, {half_col})",
        )

    entries = union_by_name(
        unpivot_summary(fortnight_summary, "first_half", returns_expr="0"),
        unpivot_summary(
            monthly_summary, "second_half", returns_expr="return_cm + return_pm"
        ),
    )
    return (
        entries.where("distributor_id IS NOT NULL")
        .groupBy(STATEMENT_KEY)
        .agg(total("first_half"), total("second_half"))
    )


def untagged_returns(document_lines: DataFrame, window: RunWindow) -> DataFrame:
    """Sum the discount on saleable returns that reference themselves as their original, by half-month."""
    return (
        document_lines.where(window.covers("document_date"))
        .where(
            "original_invoice_id = document_id AND txn_type = 'Saleable RETURN' AND distributor_id IS NOT NULL"
        )
        .withColumns(
            {"period": to_period("document_date"), "half": window.half("document_date")}
        )
        .groupBy("period", "distributor_id")
        .agg(
            total("first_half", "discount", where="half = 1"),
            total("second_half", "discount", where="half = 2"),
        )
    )


def distributor_statement(
    claim_lines: DataFrame,
    audit_lines: DataFrame,
    untagged: DataFrame,
    branches: DataFrame,
) -> DataFrame:
    """Build all statement lines for every distributor, with 0 where nothing was posted.

    Each posted line is exploded across all line numbers. It contributes its full amount to its own line and
    its signed amount to the balance and payment lines, which are equal because there is no adjustment.
    """
    posted = union_by_name(
        claim_lines, audit_lines, untagged.withColumn("line_no", F.lit(_UNTAGGED_LINE))
    )

    def build_amount_expr(half: str) -> str:
        return f"""CASE WHEN line_no = posted_line THEN {half}_half
            WHEN line_no IN ({_BALANCE_LINE}, {PAYMENT_LINE}) THEN {half}_sign * {half}_half END"""

    lines = (
        posted.withColumns(
            {name: _get_line_attribute(name) for name in ("first_sign", "second_sign")}
        )
        .withColumnRenamed("line_no", "posted_line")
        .withColumn("line_no", F.expr(f"explode(sequence(1, {len(STATEMENT_LINES)}))"))
        .groupBy(STATEMENT_KEY)
        .agg(
            total("first_half", of=build_amount_expr("first")),
            total("second_half", of=build_amount_expr("second")),
        )
    )
    return (
        with_distributor_name(lines, branches)
        .withColumns(
            {name: _get_line_attribute(name) for name in ("section", "details")}
        )
        .selectExpr(
            *(
                "period",
                "distributor_id",
                "distributor_name",
                "line_no",
                "section",
                "details",
            ),
            *("first_half", "second_half", "first_half + second_half AS total"),
        )
    )


def release_differences(
    ledger: DataFrame, mid_month_ledger: DataFrame, window: RunWindow, rules: AuditRules
) -> DataFrame:
    """Sum the claim discrepancies between the statement and the two payouts, per distributor.

    not_released: Claims included in the statement but in neither payout.
    excluded_but_released: Claims excluded from the statement but included in a payout.
    released_twice: Claims included in both payouts because their scheme was deferred after mid-month.
    """
    programme_index = _programme_number(rules.programme_remarks)
    never_paid = programme_index.isin(
        [index for index, (*_, paid_later) in enumerate(PROGRAMMES) if not paid_later]
    )
    mid_month_payouts = mid_month_ledger.where("first_payout != 0").select(
        *AUDIT_KEY, "first_payout"
    )
    return (
        with_period_flags(ledger, window)
        .where("current")
        .drop("first_payout")
        .join(hint_no_broadcast(mid_month_payouts), AUDIT_KEY, "left")
        .withColumn(
            "excluded", programme_index.isNotNull() & (F.col("first_half") | never_paid)
        )
        .withColumn(
            "releases",
            F.expr("int(first_payout IS NOT NULL) + int(second_payout != 0)"),
        )
        .groupBy("period", "distributor_id")
        .agg(
            total("not_released", of="amount", where="NOT excluded AND releases = 0"),
            total(
                "excluded_but_released", of="amount", where="excluded AND releases > 0"
            ),
            total("released_twice", of="amount", where="releases = 2"),
        )
    )


def payout_reconciliation(
    statements: DataFrame, differences: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Reconcile each distributor's `statement_payment` to the `net_payable` of its sites across both payouts.

    Each reconciling item is summed from its source rows, never derived as a residual. `excluded_but_released` and
    `released_twice` from `release_differences` are added. `not_released` and the following are subtracted:
        untagged_returns: Returns that appear only on the statement.
        not_approved: Payouts withheld because approval is missing.
        claim_faults: Wrong rates, channels and dates, free goods and expired settlements.
        further_returns: Clawbacks charged to the sites in excess of those deducted on the statement.
    """
    return (
        union_by_name(statements.select(*STATEMENT_KEY, "total"), differences, payouts)
        .where("distributor_id IS NOT NULL")
        .groupBy("period", "distributor_id")
        .agg(
            total("statement_payment", of="total", where=f"line_no = {PAYMENT_LINE}"),
            *map(total, ("excluded_but_released", "released_twice", "not_released")),
            total("untagged_returns", of="total", where=f"line_no = {_UNTAGGED_LINE}"),
            total("not_approved"),
            total("claim_faults", of=" + ".join(CLAIM_FAULTS)),
            total(
                "further_returns",
                of=f"IF(line_no = {_RETURNS_LINE}, total, return_cm + return_pm)",
            ),
            total("net_payable"),
        )
    )


def _programme_number(remarks: ProgrammeRemarks) -> Column:
    """Return the index in `PROGRAMMES` of the programme matching a ledger row's remark, or null if none matches."""

    def matches(programme: str) -> Column:
        return F.when(
            F.col("first_half"),
            F.col("fortnight_remark").isin(*remarks.in_first_half(programme)),
        ).otherwise(F.col("monthly_remark").isin(*remarks.in_second_half(programme)))

    return F.coalesce(
        *[
            F.when(matches(programme), index)
            for index, (programme, _, _) in enumerate(PROGRAMMES)
        ]
    )


def _get_line_attribute(attribute: str) -> Column:
    return F.element_at(
        F.lit([getattr(line, attribute) for line in STATEMENT_LINES]), F.col("line_no")
    )
