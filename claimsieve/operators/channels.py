"""Channel audit: validate that each claimed sale was made through an approved channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.dates import to_period
from claimsieve.functions.text import join_comma_list, folded, split_comma_list
from claimsieve.operators.claims import AUDIT_KEY
from claimsieve.operators.rates import filter_active_claims
from claimsieve.operators.relational import (
    flag_exists,
    hint_shuffle_hash,
    lookup,
    union_by_name,
)
from claimsieve.operators.sheets import PRIMARY, SECONDARY, filter_by_sheet
from claimsieve.run_window import RunWindow

MATCHING = "CHANNEL/SUB-CHANNEL MATCHING"
MISMATCH = "CHANNEL/SUB-CHANNEL MISMATCH"
NOT_LISTED = "NOT IN CS/MAPPING"
ON_PRIMARY_SHEET = "CS-Approved"
NOT_ON_PRIMARY_SHEET = "Not in CS"

ALL_CUSTOMER_TYPES = "ALL CUSTOMER TYPES"


def allowed_channels(scheme_sheets: DataFrame) -> DataFrame:
    """Return comma-separated allowed `channels` and `sub_channels` per period, sheet and normalized scheme code."""
    allowed = _aggregate_allowed_channels(scheme_sheets, "sheet").withColumnRenamed(
        "code", "scheme_code"
    )
    return allowed.withColumns(
        {name: join_comma_list(name) for name in ("channels", "sub_channels")}
    )


def merge_allowed_channels(scheme_sheets: DataFrame) -> DataFrame:
    """Return arrays of the `channels` and `sub_channels` allowed by either sheet, per period and normalized `code`."""
    return _aggregate_allowed_channels(scheme_sheets)


def invoice_channels(invoice_lines: DataFrame, document_lines: DataFrame) -> DataFrame:
    """Derive the uppercase `line_channel` and `sub_channel` per period and invoice from its line items."""
    from_invoices = invoice_lines.selectExpr(
        "invoice_id",
        "invoice_date AS day",
        "channel",
        "txn_customer_type",
        "customer_type",
    )
    from_documents = document_lines.where("trim(sub_channel) != ''").selectExpr(
        "document_id AS invoice_id", "document_date AS day", "sub_channel"
    )
    sub_channel_exprs = ", ".join(
        f"max(upper({column}))"
        for column in ("txn_customer_type", "customer_type", "sub_channel")
    )
    return (
        union_by_name(from_invoices, from_documents)
        .groupBy("invoice_id", F.expr("trunc(day, 'month') AS month"))
        .agg(
            F.expr("max(upper(channel)) AS line_channel"),
            F.expr(f"coalesce({sub_channel_exprs}) AS sub_channel"),
        )
        .withColumn("period", to_period("month"))
        .drop("month")
    )


def claim_channels(
    claims: DataFrame, channels: DataFrame, window: RunWindow
) -> DataFrame:
    """Resolve the `channel` and `sub_channel` of each active claim using the output of `invoice_channels`."""
    return lookup(
        filter_active_claims(claims, window), channels, ["period", "invoice_id"]
    ).selectExpr(
        *AUDIT_KEY,
        "distributor_id",
        "branch_id",
        "coalesce(upper(channel), line_channel) AS channel",
        "sub_channel",
    )


def add_channel_verdict(sales: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Add a `verdict` to the output of `claim_channels`. For listed schemes, a null sub-channel counts as a match."""
    verdict = f"""CASE WHEN channels IS NULL THEN '{NOT_LISTED}'
        WHEN sub_channel IS NULL OR array_contains(channels, trim(channel))
            OR array_contains(sub_channels, trim(sub_channel)) THEN '{MATCHING}'
        ELSE '{MISMATCH}' END"""
    joined = lookup(
        sales.withColumn("code", folded("scheme_code")), allowlist, ["period", "code"]
    )
    return joined.selectExpr(*sales.columns, f"{verdict} AS verdict")


def channel_audit(sales: DataFrame, scheme_sheets: DataFrame) -> DataFrame:
    """Return the best `verdict` per invoice, scheme and outlet. `approval` flags schemes on any period's primary sheet."""
    key_cols = ["period", "invoice_id", "scheme_code", "distributor_id", "branch_id"]
    verdict_priority = F.lit([MATCHING, MISMATCH, NOT_LISTED])
    best_rank = F.min(F.array_position(verdict_priority, F.col("verdict"))).cast("int")
    verdicts = add_channel_verdict(
        sales, hint_shuffle_hash(merge_allowed_channels(scheme_sheets))
    )
    best_verdicts = verdicts.groupBy(key_cols).agg(
        F.element_at(verdict_priority, best_rank).alias("verdict")
    )
    return flag_exists(
        best_verdicts,
        hint_shuffle_hash(filter_by_sheet(scheme_sheets, PRIMARY)),
        ["scheme_code"],
        "approved",
    ).selectExpr(
        *key_cols,
        f"IF(approved, '{ON_PRIMARY_SHEET}', '{NOT_ON_PRIMARY_SHEET}') AS approval",
        "verdict",
    )


def _aggregate_allowed_channels(
    scheme_sheets: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """A row for all customer types allows the channels it is planned for, any other only its own types."""
    valid_rows = filter_by_sheet(scheme_sheets, PRIMARY, SECONDARY).where(
        f"scheme_code IS NOT NULL AND (sheet = '{PRIMARY}' OR plan_for != '' AND customer_type != '')"
    )
    return (
        valid_rows.withColumn(
            "by_channel", folded("customer_type") == ALL_CUSTOMER_TYPES
        )
        .withColumn(
            "item",
            F.explode_outer(
                split_comma_list(F.expr("IF(by_channel, plan_for, customer_type)"))
            ),
        )
        .groupBy("period", *extra_group_cols, folded("scheme_code").alias("code"))
        .agg(
            F.expr("collect_set(item) FILTER (WHERE by_channel) AS channels"),
            F.expr("collect_set(item) FILTER (WHERE NOT by_channel) AS sub_channels"),
        )
    )
