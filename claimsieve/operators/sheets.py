"""Monthly scheme sheets: two lists of approved schemes, and the settlement list of last payable dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.codes import NO_VARIANT_SUFFIX, base_code, is_free_goods
from claimsieve.functions.dates import parse_date, period_start
from claimsieve.functions.text import plain_number
from claimsieve.operators.claims import SCHEME_KEY
from claimsieve.operators.relational import hint_shuffle_hash

PRIMARY = "primary"
SECONDARY = "secondary"
SETTLEMENT = "settlement"

APPROVED = "SCHEME EXIST IN CS"
NOT_ON_SHEETS = "MISSING IN CS"
OTHER_USAGE_COUNT = "CHECK FAILED IN CS"


def filter_by_sheet(scheme_sheets: DataFrame, *sheet_names: str) -> DataFrame:
    """Return the rows that belong to the given sheets."""
    return scheme_sheets.where(F.col("sheet").isin(*sheet_names))


def repair_sheet_dates(scheme_sheets: DataFrame) -> DataFrame:
    """Parse `start_date` and `end_date` as dates, preserving the raw values in `start_text` and `end_text`."""
    if "start_text" not in scheme_sheets.columns:
        scheme_sheets = scheme_sheets.withColumnsRenamed(
            {"start_date": "start_text", "end_date": "end_text"}
        )
    return scheme_sheets.withColumns(
        {"start_date": parse_date("start_text"), "end_date": parse_date("end_text")}
    )


def collapse_percentages(sheet_rows: DataFrame) -> DataFrame:
    """Merge rows that differ only in `applicable_perc` and `sr_no`, listing their percentages in ascending order."""
    group_cols = [
        column
        for column in sheet_rows.columns
        if column not in ("applicable_perc", "sr_no")
    ]
    exploded = sheet_rows.select(
        "*",
        F.posexplode_outer(F.split("applicable_perc", ",")).alias("position", "piece"),
    )
    numeric_sort_key = "IF(number IS NULL, NULL, struct(instr(number, '.'), number))"
    return (
        exploded.withColumn("number", plain_number("piece"))
        .groupBy(group_cols)
        .agg(
            F.expr("min(sr_no) AS sr_no"),
            F.expr(
                f"array_join(sort_array(collect_set({numeric_sort_key})).number, ',') AS applicable_perc"
            ),
            F.expr("count_if(coalesce(position, 0) = 0) AS merged_rows"),
        )
    )


def approval_overlap(scheme_sheets: DataFrame) -> DataFrame:
    """Find the scheme codes listed on both approval sheets of a period, with their row count on each."""
    return (
        filter_by_sheet(scheme_sheets, PRIMARY, SECONDARY)
        .where("scheme_code IS NOT NULL")
        .groupBy(SCHEME_KEY)
        .agg(
            *[
                F.count_if(F.col("sheet") == sheet).alias(f"{sheet}_rows")
                for sheet in (PRIMARY, SECONDARY)
            ]
        )
        .where("primary_rows > 0 AND secondary_rows > 0")
    )


def sheet_dates(scheme_sheets: DataFrame) -> DataFrame:
    """Return the latest `end_date` and its `start_date` on each sheet, per period and scheme code.

    The dates are returned in the structs `primary_dates`, `secondary_dates` and `settlement_dates`,
    which are null if the sheet has no row for the code.
    """
    latest_dates = [
        F.expr(
            f"max(struct(end_date, start_date)) FILTER (WHERE sheet = '{sheet}') AS {sheet}_dates"
        )
        for sheet in (PRIMARY, SECONDARY, SETTLEMENT)
    ]
    return repair_sheet_dates(scheme_sheets).groupBy(SCHEME_KEY).agg(*latest_dates)


def approval_status(
    claimed_schemes: DataFrame, scheme_sheets: DataFrame, scheme_master: DataFrame
) -> DataFrame:
    """Add `fortnight_status` and `monthly_status` to rows that are unique by period and scheme code.

    The sheets are validated against the fallback master. A scheme fails if its approved usage count
    differs from the master's, and is missing if it is in the master but has no unexpired approval.
    """
    usage_limits = (
        scheme_master.where("feed = 'fallback'")
        .groupBy(F.expr("trim(scheme_code) AS code"))
        .agg(
            F.expr(
                "struct(min(usage_limit) AS least, max(usage_limit) AS greatest) AS limits"
            )
        )
    )
    active = (
        filter_by_sheet(scheme_sheets, PRIMARY, SECONDARY)
        .groupBy("period", F.expr("trim(scheme_code) AS code"), "disbursement_count")
        .agg(F.max(parse_date("end_date")).alias("end_date"))
        .where(F.col("end_date") >= period_start())
        .join(hint_shuffle_hash(usage_limits), "code", "left")
        .withColumns(
            {
                "base": base_code("code"),
                "count": F.expr("try_cast(disbursement_count AS decimal(38,12))"),
            }
        )
    )
    # Explode each sheet row into facts for up to three base codes, so a single join covers all checks.
    facts_expr = f"""inline(array(
        struct(code AS base, IF(count != limits.least OR count != limits.greatest, 'other count', NULL) AS fact),
        struct(base, 'listed monthly' AS fact),
        struct(IF(endswith(code, '{NO_VARIANT_SUFFIX}'), code, base) AS base, 'listed fortnight' AS fact)))"""
    facts = (
        active.selectExpr("period", facts_expr)
        .groupBy("period", "base")
        .agg(F.collect_set("fact").alias("facts"))
    )
    joined = (
        claimed_schemes.withColumns(
            {"code": F.trim("scheme_code"), "base": base_code("scheme_code")}
        )
        .join(hint_shuffle_hash(usage_limits), "code", "left")
        .join(hint_shuffle_hash(facts), ["period", "base"], "left")
    )
    status_by_cycle = {
        cycle: F.expr(
            f"""CASE WHEN array_contains(facts, 'other count') THEN '{OTHER_USAGE_COUNT}'
            WHEN limits IS NULL OR array_contains(facts, 'listed {cycle}') THEN '{APPROVED}'
            ELSE '{NOT_ON_SHEETS}' END"""
        )
        for cycle in ("fortnight", "monthly")
    }
    return joined.select(
        *claimed_schemes.columns,
        F.when(is_free_goods("code"), APPROVED)
        .otherwise(status_by_cycle["fortnight"])
        .alias("fortnight_status"),
        status_by_cycle["monthly"].alias("monthly_status"),
    )
