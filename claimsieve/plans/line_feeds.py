"""Sales line feeds in the warehouse, pre-aggregated and bucketed for the joins that run in every close.

Each delivery is aggregated and shuffled once, at ingestion:

    billed_goods      billing lines per invoice and product       bucketed by sale
    sale_forms        the sub-brandform of each product sold      bucketed by sale
    document_goods    document lines per document and product     bucketed by document

This lets a close use a bucketed join between the two feeds and look up returned invoices without shuffling months
of history. Both bucket keys include more than the invoice id, which avoids skew from invoices with many lines.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.lines import SALE_KEY, sale_forms
from claimsieve.operators.pricing import DOCUMENT_KEY
from claimsieve.operators.returns import document_goods
from claimsieve.session import run_concurrently
from claimsieve.sources.buckets import BucketedTable, BucketSpec, compute_bucket_count
from claimsieve.sources.schemas import OPTIONAL_SCHEMAS, validate_schema
from claimsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Marker set on a period's partition once all its aggregates are written. Overwriting the partition clears it.
_SUMMED = "summed"


class AggregateTable(NamedTuple):
    """An aggregate `table`, built by applying `of` to each period's lines and bucketed by `key`."""

    table: str
    key: Sequence[str]
    of: Callable[[DataFrame], DataFrame]


class LineFeed:
    """The input table `name`, ingested by period, and its aggregate tables (`sums`).

    The first delivery of any feed fixes the number of `buckets` for the warehouse, which defaults to the
    session's shuffle partition count. Size it so that each bucket holds at most a few million invoices per month.
    """

    name: str
    sums: Sequence[AggregateTable]

    def __init__(self, warehouse: Warehouse, buckets: int | None = None) -> None:
        self._warehouse = warehouse
        self._lines = warehouse.table(self.name)
        self._layout = warehouse.file("_invoice_feed/buckets")
        self._wanted_buckets = buckets or compute_bucket_count(warehouse.spark)

    def exists(self) -> bool:
        """Return whether any delivery has been stored."""
        return self._lines.exists()

    def deliver(self, period: str, lines_df: DataFrame) -> list[str]:
        """Overwrite the `period` partition with `lines_df` and return the periods whose aggregates were rebuilt.

        Loads are idempotent, and periods can arrive in any order. A delivery containing a line from another
        period fails without overwriting anything. An interrupted load is completed by the next one.
        """
        self._accept(period, lines_df)
        self._store_lines(period, lines_df)
        return self._store_sums()

    def deliver_missing(self, lines_df: DataFrame) -> None:
        """Sequentially backfill the periods in `lines_df` that are not stored yet."""
        periods = {
            period for (period,) in lines_df.select("period").distinct().collect()
        }
        for period in sorted(periods - set(self._lines.periods())):
            self.deliver(period, lines_df.where(F.col("period") == period))
        self._store_sums()

    def input_tables(self, fallback_df: DataFrame) -> dict[str, DataFrame]:
        """Return the tables for `Inputs`, using `fallback_df` only for periods that were never delivered."""
        undelivered_df = self._undelivered(fallback_df)
        tables = {
            self.name: self._lines.read()
            .select(fallback_df.columns)
            .union(undelivered_df)
        }
        if stale := self._unsummed_periods():
            log.warning(
                "Not using the stored sums of %s, which are out of date in %s",
                self.name,
                ", ".join(stale),
            )
            return tables
        aggregates = {
            spec.table: self._bucketed(spec.table, spec.key).read()
            for spec in self.sums
        }
        return tables | aggregates | {f"undelivered_{self.name}": undelivered_df}

    def _accept(self, period: str, lines_df: DataFrame) -> None:
        validate_schema(self.name, lines_df.schema)
        if not period.isalnum():
            raise ValueError(f"{period!r} is not a period")
        if not self._fixed_buckets():
            self._layout.write_text(str(self._wanted_buckets))

    def _store_lines(self, period: str, lines_df: DataFrame) -> None:
        mismatch_error = F.raise_error(
            F.lit(f"The delivery of {period} holds a line of another period")
        )
        validated_period = F.when(F.col("period") == period, F.col("period")).otherwise(
            mismatch_error
        )
        self._lines.replace(lines_df.withColumn("period", validated_period), [period])

    def _store_sums(self) -> list[str]:
        def write_aggregate(spec: AggregateTable) -> None:
            self._bucketed(spec.table, spec.key).replace(
                spec.of(self._lines.read(stale_periods)), stale_periods
            )

        if stale_periods := self._unsummed_periods():
            run_concurrently(self._warehouse.spark, write_aggregate, self.sums)
            log.info("Summed the %s of %s", self.name, ", ".join(stale_periods))
        for period in stale_periods:
            self._lines.set_mark(period, _SUMMED)
        return stale_periods

    def _unsummed_periods(self) -> list[str]:
        return [
            period
            for period in self._lines.periods()
            if self._lines.mark(period) != _SUMMED
        ]

    def _undelivered(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.where(~F.col("period").isin(self._lines.periods()))

    def _fixed_buckets(self) -> int:
        return int(self._layout.read_text() or 0) if self._layout.exists() else 0

    def _bucketed(
        self, name: str, bucket_key: Sequence[str], period: str = "period"
    ) -> BucketedTable:
        buckets = BucketSpec(bucket_key, self._fixed_buckets() or self._wanted_buckets)
        return BucketedTable(
            self._warehouse.spark,
            self._warehouse.path(name),
            OPTIONAL_SCHEMAS[name],
            buckets,
            period,
        )


class DocumentFeed(LineFeed):
    """The document line feed stored in a warehouse."""

    name = "document_lines"
    sums = (
        AggregateTable("sale_forms", SALE_KEY, sale_forms),
        AggregateTable("document_goods", DOCUMENT_KEY, document_goods),
    )
