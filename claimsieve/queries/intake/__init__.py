"""Queries that ingest and validate delivered files and feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.dates import to_period
from claimsieve.operators import claims, deliveries, lines, reports, sheets
from claimsieve.operators.relational import union_by_name
from claimsieve.plans import loads
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.staging import materialize
from claimsieve.sources.warehouse import Warehouse
from claimsieve.sources.workbooks import (
    read_sheet_rows,
    explode_sheet_cells,
    find_unreadable_files,
)

log = logging.getLogger(__name__)


def discover_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered file by month and sheet kind, and log any kinds missing for a month."""
    files_df = deliveries.classify_files(Inputs(spark, data_dir).workbooks)
    for period, kind in sorted(deliveries.missing_deliveries(files_df).collect()):
        log.warning("No %s file was delivered for %s", kind, period)
    return files_df.selectExpr(
        "path", "period", "kind", "bigint(length(content)) AS size_bytes"
    )


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet kinds missing from each month folder."""
    return deliveries.missing_deliveries(
        deliveries.classify_files(Inputs(spark, data_dir).workbooks)
    )


def read_workbooks(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the text cells of all workbooks. Unreadable files are recorded in `unreadable_workbooks`."""
    sheet_rows_df = materialize(
        read_sheet_rows(Inputs(spark, data_dir).workbooks), "sheet-rows"
    )
    Warehouse(spark, warehouse).snapshot("unreadable_workbooks").replace(
        find_unreadable_files(sheet_rows_df)
    )
    return explode_sheet_cells(sheet_rows_df)


def clean_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize manually entered headers to column names and flag name collisions within a file."""
    return deliveries.clean_sheet_headers(
        explode_sheet_cells(read_sheet_rows(Inputs(spark, data_dir).workbooks))
    )


def refused_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months and sheet kinds that a load would reject, with the reason. Nothing is loaded."""
    files_df = deliveries.classify_files(Inputs(spark, data_dir).workbooks).where(
        F.col("kind") != deliveries.IGNORED
    )
    return deliveries.refused_deliveries(
        files_df, materialize(read_sheet_rows(files_df), "sheet-rows")
    )


def ingest_settlements(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the settlement workbooks and return the rows for the overwritten months."""
    return loads.load_settlements(
        *_prepare_load(spark, data_dir, warehouse, sheets.SETTLEMENT)
    ).rows


def ingest_secondary_approvals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the secondary approval workbooks and return the rows for the overwritten months."""
    return loads.load_secondary_approvals(
        *_prepare_load(spark, data_dir, warehouse, sheets.SECONDARY)
    ).rows


def ingest_primary_approvals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the primary approval workbooks and return the standard columns for the overwritten months."""
    result = loads.load_primary_approvals(
        *_prepare_load(spark, data_dir, warehouse, sheets.PRIMARY)
    )
    return result.rows.select("period", *deliveries.PRIMARY_COLUMNS)


def repair_sheet_dates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rewrite the stored sheets with parsed dates, and return those dates alongside the raw text."""
    repaired_df = sheets.repair_sheet_dates(Inputs(spark, data_dir).scheme_sheets)
    stored_df = Warehouse(spark, warehouse).table("scheme_sheets").replace(repaired_df)
    date_cols = ("start_text", "end_text", "start_date", "end_date")
    return stored_df.select(
        "scheme_code", "period", "sheet", "disbursement_count", *date_cols
    )


def collapse_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secondary approvals, merging rows that differ only in their percentage."""
    merged_df = sheets.collapse_percentages(
        sheets.filter_by_sheet(Inputs(spark, data_dir).scheme_sheets, sheets.SECONDARY)
    )
    group_cols = [
        column for column in deliveries.SECONDARY_COLUMNS if column != "applicable_perc"
    ]
    return merged_df.select("period", *group_cols, "applicable_perc", "merged_rows")


def validate_claims(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine the claim rows that fail a mandatory check and return them with their validation errors."""
    quarantined_df = loads.validate_and_store_claims(
        Inputs(spark, data_dir), Warehouse(spark, warehouse)
    )
    return quarantined_df.select(
        *claims.CLAIM_KEY, "distributor_id", "amount", "received_at", "problems"
    )


def consolidate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate claims to one row per invoice, scheme and ship date."""
    return claims.consolidate_claims(Inputs(spark, data_dir).claims)


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and control totals per feed and month, to detect duplicate or missing loads."""
    inputs = Inputs(spark, data_dir)
    profiles = {
        "claims": reports.period_profile(
            inputs.claims.withColumn("period", to_period("ship_date")), "amount"
        ),
        "invoice_lines": reports.period_profile(inputs.invoice_lines, "gross"),
        "document_lines": reports.period_profile(inputs.document_lines, "gross"),
        "scheme_sheets": reports.period_profile(inputs.scheme_sheets),
    }
    return union_by_name(
        *[
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in profiles.items()
        ]
    )


def line_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two sales line feeds and return the mismatched documents and products."""
    inputs = Inputs(spark, data_dir)
    return lines.reconcile_line_feeds(inputs.invoice_lines, inputs.document_lines)


def _prepare_load(
    spark: SparkSession, data_dir: str, root: str | None, kind: str
) -> tuple[DataFrame, Warehouse]:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    loads.init_sheet_table(inputs.scheme_sheets, warehouse, kind)
    return inputs.workbooks, warehouse
