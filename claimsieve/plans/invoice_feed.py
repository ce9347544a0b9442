"""Load the billing feed into the warehouse and maintain one header per invoice and retailer.

The ledger derives an invoice's header from all its lines, regardless of date. Without stored headers,
closing a single month would require a full scan of every month's lines. The feed maintains three tables:

    invoice_lines      raw lines of each delivery, partitioned by period
    invoice_days       each delivery aggregated by invoice, retailer and date, partitioned by period
    invoice_headers    daily aggregates merged across periods, partitioned by the first period with lines

The last two share the same bucketing, so historical data is never shuffled when merging a delivery or
looking up invoices during a close. Raw lines from other periods are not read at all. See `line_feeds`
for the goods aggregates stored alongside these tables.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.invoice_headers import (
    KEY_HASH,
    invoice_days,
    merge_daily_headers,
    filter_by_key_hash,
)
from claimsieve.operators.lines import SALE_KEY, billed_goods
from claimsieve.plans.line_feeds import LineFeed, AggregateTable
from claimsieve.sources.buckets import BucketedTable
from claimsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class InvoiceFeed(LineFeed):
    """Warehouse tables for the billing feed."""

    name = "invoice_lines"
    sums = (AggregateTable("billed_goods", SALE_KEY, billed_goods),)

    def __init__(self, warehouse: Warehouse, buckets: int | None = None) -> None:
        super().__init__(warehouse, buckets)
        self._unmerged = warehouse.file("_invoice_feed/unmerged")

    def headers(self) -> DataFrame:
        """Read the stored invoice headers."""
        return self._headers.read().drop(KEY_HASH)

    def deliver(self, period: str, lines: DataFrame) -> list[str]:
        """Overwrite `period` with `lines` and return the periods whose headers were rewritten.

        Loads are idempotent, and periods can arrive in any order. A load containing a line from another
        period fails without overwriting anything. An interrupted load is completed by the next one.
        """
        self._accept(period, lines)
        unmerged_periods = self._note_unmerged(period)
        self._store_lines(period, lines)
        self._store_sums()

        loaded_periods = [p for p in unmerged_periods if self._lines.exists(p)]
        self._days.replace(
            invoice_days(self._lines.read(loaded_periods)), loaded_periods
        )
        daily_headers = self._days.read()
        affected_periods = self._note_unmerged(
            *self._periods_sharing_invoices(daily_headers, loaded_periods)
        )
        self._headers.replace(
            merge_daily_headers(
                filter_by_key_hash(
                    daily_headers,
                    daily_headers.where(F.col("period").isin(affected_periods)),
                )
            ),
            affected_periods,
        )
        self._unmerged.write_text("")
        log.info(
            "Stored the invoice lines of %s, and rewrote the headers of %s",
            period,
            ", ".join(affected_periods),
        )
        return affected_periods

    def input_tables(self, fallback_lines: DataFrame) -> dict[str, DataFrame]:
        """Return the tables for `Inputs`, using `fallback_lines` only for periods that were never loaded."""
        tables = super().input_tables(fallback_lines)
        if unmerged_periods := self._unmerged_periods():
            log.warning(
                "Not using the stored headers, since the delivery of %s stopped",
                ", ".join(unmerged_periods),
            )
            return tables
        header_tables = {
            "invoice_days": self._days.read(),
            "invoice_headers": self._headers.read(),
        }
        return (
            tables
            | header_tables
            | {"lines_without_header": self._undelivered(fallback_lines)}
        )

    def _periods_sharing_invoices(
        self, daily_headers: DataFrame, periods: list[str]
    ) -> list[str]:
        """Return all periods with lines for invoices that appear in `periods` now or did at the last header merge."""
        overlaps = F.exists(
            F.lit(periods),
            lambda period: period.between(F.col("first_period"), F.col("last_period")),
        )
        existing_headers = self._headers.read().where(
            (F.col("last_period") >= min(periods)) & overlaps
        )
        keys = (
            daily_headers.where(F.col("period").isin(periods))
            .select(KEY_HASH)
            .union(existing_headers.select(KEY_HASH))
        )
        return [
            period
            for (period,) in filter_by_key_hash(daily_headers, keys)
            .select("period")
            .distinct()
            .collect()
        ]

    def _unmerged_periods(self) -> list[str]:
        return self._unmerged.read_text().split() if self._unmerged.exists() else []

    def _note_unmerged(self, *periods: str) -> list[str]:
        """Mark the headers of `periods` as stale until a load completes, and return all unmerged periods."""
        unmerged_periods = sorted({*self._unmerged_periods(), *periods})
        self._unmerged.write_text(" ".join(unmerged_periods))
        return unmerged_periods

    @property
    def _days(self) -> BucketedTable:
        return self._bucketed("invoice_days", [KEY_HASH])

    @property
    def _headers(self) -> BucketedTable:
        return self._bucketed("invoice_headers", [KEY_HASH], "first_period")
