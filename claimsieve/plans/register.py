"""The persistent override register, from which each close reads the overrides for its periods."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.overrides import Entry, is_valid_entry
from claimsieve.sources.schemas import OPTIONAL_SCHEMAS, create_literal_df
from claimsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_COLUMNS = ["period", "action", "kind", "value"]


class OverrideRegister:
    """The holds, waivers and listed schemes in a warehouse, partitioned by period.

    See `claimsieve.operators.overrides` for what an entry means. Entries are passed as a DataFrame or as
    tuples such as `("202402", "hold", "ending", "MRI")`. A change rewrites only the affected partitions.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._table = warehouse.table("overrides")

    def exists(self) -> bool:
        """Return whether any entry has ever been added."""
        return self._table.exists()

    def entries(self) -> DataFrame:
        """Return the distinct active entries."""
        return self._table.read() if self.exists() else self._as_rows([])

    def add(self, entries: DataFrame | Iterable[Entry]) -> list[str]:
        """Insert new entries and return the affected periods. Reject the whole batch if any entry is invalid."""
        entries = self._as_rows(entries)
        stored_df = self.entries()
        if invalid_entry := entries.where(~is_valid_entry()).first():
            raise ValueError(f"Not an override: {tuple(invalid_entry)}")
        return self._store(
            stored_df.union(entries).distinct(), changes=entries.subtract(stored_df)
        )

    def withdraw(self, entries: DataFrame | Iterable[Entry]) -> list[str]:
        """Delete the given entries if present and return the affected periods."""
        entries = self._as_rows(entries)
        stored_df = self.entries()
        return self._store(
            stored_df.subtract(entries), changes=stored_df.intersect(entries)
        )

    def digests(self, periods: Sequence[str]) -> dict[str, str]:
        """Return a change-detection checksum for each of `periods` that has entries."""
        if not self.exists():
            return {}
        digest = F.expr(
            "count(*) || ':' || hex(bit_xor(xxhash64(action, kind, value)))"
        )
        return dict(
            self.entries()
            .where(F.col("period").isin(*periods))
            .groupBy("period")
            .agg(digest)
            .collect()
        )

    def _store(self, entries: DataFrame, changes: DataFrame) -> list[str]:
        changed_periods = sorted(
            period for (period,) in changes.select("period").distinct().collect()
        )
        if changed_periods:
            self._table.replace(
                entries.where(F.col("period").isin(changed_periods)), changed_periods
            )
            log.info("Changed the overrides of %s", ", ".join(changed_periods))
        return changed_periods

    def _as_rows(self, entries: DataFrame | Iterable[Entry]) -> DataFrame:
        if isinstance(entries, DataFrame):
            return entries.select(_COLUMNS)
        return create_literal_df(self._spark, entries, OPTIONAL_SCHEMAS["overrides"])
