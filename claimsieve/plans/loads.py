"""Load delivered files into the warehouse."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.dates import parse_date
from claimsieve.operators import deliveries
from claimsieve.operators.claims import validate_claims
from claimsieve.operators.relational import union_by_name
from claimsieve.operators.release_rules import (
    match_rules,
    resolve_release_rules,
    unmatched_codes,
)
from claimsieve.operators.sheets import (
    PRIMARY,
    SECONDARY,
    SETTLEMENT,
    collapse_percentages,
    filter_by_sheet,
)
from claimsieve.plans.invoice_feed import InvoiceFeed
from claimsieve.plans.line_feeds import DocumentFeed
from claimsieve.plans.register import OverrideRegister
from claimsieve.session import run_concurrently
from claimsieve.sources.csv_files import read_csv
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.schemas import SCHEMAS
from claimsieve.sources.staging import materialize
from claimsieve.sources.warehouse import Warehouse
from claimsieve.sources.workbooks import (
    format_month_folder,
    read_month_folder,
    read_sheet_rows,
)

log = logging.getLogger(__name__)

SHEET_TABLES = {
    SETTLEMENT: "settlements",
    SECONDARY: "secondary_approvals",
    PRIMARY: "primary_approvals",
}
LOADED = "loaded"
MISSING = "missing"
REFUSED = "refused"
SKIPPED = "skipped"


@dataclass(frozen=True)
class SheetLoadResult:
    """The result of a sheet load.

    Attributes:
        rows: The stored rows for the loaded periods.
        loaded: The periods that were overwritten.
        refused: The rejection reason for each period that failed validation and was left unchanged.
    """

    rows: DataFrame
    loaded: list[str]
    refused: dict[str, str]


class SheetLoadSummary(NamedTuple):
    """The load status and current stored row count for one month and sheet kind."""

    period: str
    kind: str
    status: str
    file_count: int
    stored_rows: int
    reason: str | None


class _Delivery:
    """The files of one sheet kind, read once and validated per period before anything is written."""

    def __init__(self, workbooks: DataFrame, layout: deliveries.SheetLayout) -> None:
        self.kind = layout.kind
        files_df = deliveries.classify_files(workbooks).where(
            F.col("kind") == layout.kind
        )
        sheet_rows_df = materialize(read_sheet_rows(files_df), f"{layout.kind}-rows")
        file_metadata_df = deliveries.add_file_metadata(files_df, sheet_rows_df, layout)
        rejection_reasons = dict(
            deliveries.validate_headers(file_metadata_df, layout, ["period"]).collect()
        )
        self.refused = {
            period: reason
            for period, reason in sorted(rejection_reasons.items())
            if reason
        }
        self.periods = sorted(rejection_reasons.keys() - self.refused.keys())
        self.files = file_metadata_df.where(F.col("period").isin(*self.periods))
        self.records = deliveries.extract_sheet_records(self.files, sheet_rows_df)

    def further_columns(self, known_columns: Sequence[str]) -> list[str]:
        """Return the columns of the valid files that are not in `known_columns`. These extend the table schema."""
        column_rows = self.files.select(F.explode("columns")).distinct().collect()
        return sorted({name for (name,) in column_rows} - set(known_columns))

    def store(self, df: DataFrame, warehouse: Warehouse) -> SheetLoadResult:
        """Overwrite the valid periods with `df` and log the rejected ones."""
        for period, reason in self.refused.items():
            log.warning("Refused the %s files of %s: %s", self.kind, period, reason)
        stored_df = warehouse.table(SHEET_TABLES[self.kind]).replace(df, self.periods)
        return SheetLoadResult(stored_df, self.periods, self.refused)


def load_settlements(workbooks: DataFrame, warehouse: Warehouse) -> SheetLoadResult:
    """Overwrite each delivered month in the settlements table."""
    delivery = _Delivery(workbooks, deliveries.SETTLEMENT_LAYOUT)
    return delivery.store(deliveries.build_settlement_list(delivery.records), warehouse)


def load_secondary_approvals(
    workbooks: DataFrame, warehouse: Warehouse, collapse: Sequence[str] = ()
) -> SheetLoadResult:
    """Overwrite each delivered month in the secondary approvals table.

    `collapse` lists the periods whose files have one row per percentage instead of a comma-separated list.
    """
    delivery = _Delivery(workbooks, deliveries.SECONDARY_LAYOUT)
    df = deliveries.build_secondary_list(delivery.records)
    if collapse:
        needs_collapse = F.col("period").isin(*collapse)
        df = df.where(~needs_collapse).unionByName(
            collapse_percentages(df.where(needs_collapse)).drop("merged_rows")
        )
    return delivery.store(df, warehouse)


def load_primary_approvals(
    workbooks: DataFrame, warehouse: Warehouse
) -> SheetLoadResult:
    """Overwrite each delivered month in the primary approvals table, adding any new columns to its schema."""
    delivery = _Delivery(workbooks, deliveries.PRIMARY_LAYOUT)
    for counts in sorted(deliveries.primary_row_counts(delivery.records).collect()):
        log.info("Primary rows of %s: %d rejected, %d duplicate, %d saved", *counts)
    columns = [
        *deliveries.PRIMARY_COLUMNS,
        *delivery.further_columns(deliveries.PRIMARY_COLUMNS),
    ]
    return delivery.store(
        deliveries.build_primary_list(delivery.records, columns), warehouse
    )


def init_sheet_table(sheets_df: DataFrame, warehouse: Warehouse, kind: str) -> None:
    """Seed the table for one sheet kind from `sheets_df` if the table does not exist yet."""
    table = warehouse.table(SHEET_TABLES[kind])
    if table.exists():
        return
    seed_df = filter_by_sheet(sheets_df, kind).drop("sheet")
    if kind == SECONDARY:
        seed_df = seed_df.select("period", *deliveries.SECONDARY_COLUMNS)
    elif kind == SETTLEMENT:
        seed_df = seed_df.select(
            "period",
            "scheme_code",
            F.lit("").alias("description"),
            F.col("details").alias("short_description"),
            parse_date("start_date").alias("current_valid_to"),
            parse_date("end_date").alias("required_valid_to"),
        )
    table.replace(seed_df)


def load_sheets(
    workbooks: DataFrame,
    sheets_df: DataFrame,
    warehouse: Warehouse,
    collapse: Sequence[str] = (),
) -> dict[str, SheetLoadResult]:
    """Load all three kinds of workbook. Tables that do not exist yet are seeded from `sheets_df`."""
    loaders = _get_loaders(collapse)

    def load_kind(kind: str) -> SheetLoadResult:
        init_sheet_table(sheets_df, warehouse, kind)
        return loaders[kind](workbooks, warehouse)

    return dict(zip(loaders, run_concurrently(warehouse.spark, load_kind, loaders)))


def load_month(
    delivery_root: str,
    start_date: date,
    sheets_df: DataFrame,
    warehouse: Warehouse,
    collapse: Sequence[str] = (),
) -> list[SheetLoadSummary]:
    """Load the settlement, secondary and primary workbooks for the month of `start_date`, in that order.

    Only that month's folder under `delivery_root` is scanned. The load stops at the first kind that is
    missing or rejected. Earlier kinds stay loaded, while that kind and later ones keep their existing rows.
    Tables that do not exist yet are seeded from `sheets_df`. The load is idempotent.
    """
    period = f"{start_date:%Y%m}"
    loaders = _get_loaders(collapse)
    files_df = deliveries.classify_files(
        read_month_folder(warehouse.spark, delivery_root, period)
    )
    files_df = files_df.where(F.col("period") == period)
    file_counts = dict(files_df.groupBy("kind").count().collect())
    summaries: list[SheetLoadSummary] = []
    for kind, loader in loaders.items():
        init_sheet_table(sheets_df, warehouse, kind)
        if summaries and summaries[-1].status != LOADED:
            status, reason = SKIPPED, None
        elif kind not in file_counts:
            status = MISSING
            reason = f"{format_month_folder(period)} has no such file"
        else:
            reason = loader(files_df, warehouse).refused.get(period)
            status = REFUSED if reason else LOADED
        if reason:
            log.warning(
                "The load of %s stopped at the %s sheet: %s", period, kind, reason
            )
        table = warehouse.table(SHEET_TABLES[kind])
        row_count = table.read([period]).count() if table.exists(period) else 0
        summaries.append(
            SheetLoadSummary(
                period, kind, status, file_counts.get(kind, 0), row_count, reason
            )
        )
    return summaries


def get_current_sheets(sheets_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return `sheets_df` with its rows replaced by the warehouse's for each stored sheet kind and month."""
    current_df = sheets_df
    for kind, table_name in SHEET_TABLES.items():
        table = warehouse.table(table_name)
        if not (periods := table.periods()):
            continue
        log.info("Taking %s from the warehouse", table_name)
        stored_df = table.read()
        if kind == SETTLEMENT:
            stored_df = stored_df.selectExpr(
                *("period", "scheme_code", "short_description AS details"),
                *(
                    "string(current_valid_to) AS start_date",
                    "string(required_valid_to) AS end_date",
                ),
            )
        unchanged_df = current_df.where(
            (F.col("sheet") != kind) | ~F.col("period").isin(periods)
        )
        current_df = union_by_name(
            unchanged_df, stored_df.withColumn("sheet", F.lit(kind))
        ).select(sheets_df.columns)
    return current_df


def get_current_inputs(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Return `inputs` overlaid with any sheets, products, release rules, overrides and sales lines in the warehouse."""
    master_tables = {
        name: warehouse.snapshot(name) for name in ("products", "release_rules")
    }
    stored_tables = {
        name: table.read() for name, table in master_tables.items() if table.exists()
    }
    for name in stored_tables:
        log.info("Taking %s from the warehouse", name)
    if any(warehouse.table(name).exists() for name in SHEET_TABLES.values()):
        stored_tables["scheme_sheets"] = get_current_sheets(
            inputs.scheme_sheets, warehouse
        )
    if (register := OverrideRegister(warehouse)).exists():
        stored_tables["overrides"] = register.entries()
    for feed in (InvoiceFeed(warehouse), DocumentFeed(warehouse)):
        if feed.exists():
            log.info("Taking %s from the warehouse", feed.name)
            stored_tables |= feed.input_tables(getattr(inputs, feed.name))
    return inputs.with_tables(**stored_tables)


def load_product_master(csv_path: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the product master with the delivered CSV files. Malformed input leaves it unchanged."""
    return warehouse.snapshot("products").replace(
        read_csv(warehouse.spark, csv_path, SCHEMAS["products"])
    )


def merge_release_rules(
    updates_df: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> DataFrame:
    """Upsert release rules by pattern and return the merged table, seeding it from `inputs` on first use.

    Claimed codes that still match no rule are written to `unmatched_codes`.
    """
    table = warehouse.snapshot("release_rules")
    if not table.exists():
        table.replace(inputs.release_rules)
    merged_df = table.upsert(updates_df, ["pattern"])
    warehouse.snapshot("unmatched_codes").replace(
        unmatched_codes(resolve_release_rules(match_rules(inputs.claims, merged_df)))
    )
    return merged_df


def validate_and_store_claims(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Store valid claims, quarantine invalid ones and return the quarantined rows."""
    inputs.verify("claims", "branches")
    outputs = dict(
        zip(
            ("accepted_claims", "quarantined_claims"),
            validate_claims(inputs.claims, inputs.branches),
        )
    )

    def write_snapshot(table_name: str) -> DataFrame:
        stored_df = warehouse.snapshot(table_name).replace(outputs[table_name])
        log.info("%s: %d rows", table_name, stored_df.count())
        return stored_df

    _, quarantined_df = run_concurrently(inputs.spark, write_snapshot, outputs)
    return quarantined_df


def _get_loaders(
    collapse: Sequence[str],
) -> dict[str, Callable[[DataFrame, Warehouse], SheetLoadResult]]:
    return {
        SETTLEMENT: load_settlements,
        SECONDARY: partial(load_secondary_approvals, collapse=collapse),
        PRIMARY: load_primary_approvals,
    }
