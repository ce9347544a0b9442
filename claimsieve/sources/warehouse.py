"""Result storage: plain Parquet tables under one root folder, and the write operations that jobs use on them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimsieve.session import run_concurrently
from claimsieve.sources.files import StoragePath
from claimsieve.sources.staging import make_scratch_path

log = logging.getLogger(__name__)

# An empty write creates a zero-row file in this period to preserve the table's schema.
_PLACEHOLDER_PERIOD = "000000"
# Optional integer column that splits each period into subpartitions ("parts"). It is hidden from readers.
PART_COLUMN = "table_part"
# The column and value of a snapshot table's only partition.
_SNAPSHOT_PARTITION = ("snapshot", "current")


@dataclass(frozen=True)
class PeriodTable:
    """A table partitioned by `period`, so each month can be modified independently."""

    spark: SparkSession
    path: str

    def folder(self, period: str) -> str:
        """Return the partition path for a period."""
        if not period.isalnum():
            raise ValueError(f"{period!r} is not a period")
        return f"{self.path}/period={period}"

    def exists(self, period: str | None = None) -> bool:
        """Return whether `period` (or any period, if omitted) has been written, even if it is empty."""
        if period:
            return StoragePath(self.spark, self.folder(period)).exists()
        return bool(self.periods())

    def periods(self) -> list[str]:
        """List the periods that have been written."""
        names = StoragePath(self.spark, self.path).names()
        return sorted(
            name.removeprefix("period=") for name in names if name.startswith("period=")
        )

    def months(self) -> list[str]:
        """List the `periods`, excluding the placeholder that preserves an empty table's schema."""
        return [period for period in self.periods() if period != _PLACEHOLDER_PERIOD]

    def read(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given periods, merging schemas. Columns missing from a period are null."""
        return self._read_with_parts(periods).drop(PART_COLUMN)

    def by_file(self) -> PeriodTable:
        """Enable one subpartition per file if the table is new, and return the table.

        Spark only overwrites whole partitions, so this layout lets a correction rewrite individual files.
        """
        if not self.exists():
            self._by_file.write_text("")
        return self

    def mark(self, period: str) -> str:
        """Return the marker text written by `set_mark`, or '' if the period's rows have changed since."""
        marker = self._mark(period)
        return marker.read_text() if marker.exists() else ""

    def set_mark(self, period: str, text: str) -> None:
        """Write a marker for the period's current rows."""
        self._mark(period).write_text(text)

    def append(self, df: DataFrame) -> None:
        """Append `df`, which may add columns, without rewriting any data. A `by_file` table gets new subpartitions."""
        df = self._in_parts(df, beside_others=True)
        if written_partitions := self._write(df, "append"):
            self._unmark(written_partitions)
        else:
            self._write_empty(df, _PLACEHOLDER_PERIOD)

    def replace(self, df: DataFrame, periods: Iterable[str] = ()) -> DataFrame:
        """Overwrite the periods present in `df`, and truncate any of `periods` that are absent from it.

        Existing rows remain until all new rows are written, so a failed job loses no data and `df`
        may be derived from this table. Returns the overwritten periods as stored. If `df` contains
        `PART_COLUMN`, only the subpartitions present in it are overwritten.
        """
        partitioned_df = self._in_parts(df)
        written_partitions = self._write(partitioned_df, "overwrite")
        written_periods = {
            partition.partition("/")[0] for partition in written_partitions
        }
        replaced_periods = written_periods.union(periods) or {_PLACEHOLDER_PERIOD}
        for period in replaced_periods - written_periods:
            self._write_empty(partitioned_df, period)
        if partitioned_df is not df:
            for period in written_periods:
                self.set_mark(period, "")
                self._clear(df, self._parts(period) - written_partitions)
        return self._read_as(df.drop(PART_COLUMN).schema, sorted(replaced_periods))

    def delete_where(self, condition: Column) -> int:
        """Delete rows where `condition` is true and return their count. Rows where it is null are kept.

        Only files with matching rows are rewritten in a `by_file` table; otherwise their whole periods are.
        """
        deleted_count = self._rewrite(
            condition, lambda df: df.where(~condition.eqNullSafe(True))
        )
        log.info("Deleted %d rows from %s", deleted_count, self.path)
        return deleted_count

    def update_where(self, condition: Column, updates: Mapping[str, Column]) -> int:
        """Update columns in rows where `condition` is true and return the number of matching rows.

        The rewrite scope is the same as for `delete_where`. The `period` column cannot be updated.
        """
        if "period" in updates:
            raise ValueError("An update cannot change the period")

        def apply_updates(df: DataFrame) -> DataFrame:
            cast_values = {
                name: value.cast(df.schema[name].dataType)
                for name, value in updates.items()
            }
            return df.withColumns(
                {
                    name: F.when(condition, cast_values[name]).otherwise(df[name])
                    for name in updates
                }
            )

        updated_count = self._rewrite(condition, apply_updates)
        log.info("Updated %d rows of %s", updated_count, self.path)
        return updated_count

    # The unit of overwrite is a leaf partition: a period such as '202401', or a subpartition such as '202401/7'.

    def _rewrite(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Apply `transform` to partitions with matching rows. They are swapped in once all have been written."""
        stored_df = self._read_with_parts(None)
        partition_key = F.concat_ws(
            "/", "period", *{PART_COLUMN}.intersection(stored_df.columns)
        )
        match_counts = dict(
            stored_df.where(condition).groupBy(partition_key).count().collect()
        )
        if match_counts:
            self._unmark(match_counts)
            written_partitions = self._write(
                transform(stored_df.where(partition_key.isin(*match_counts))),
                "overwrite",
            )
            self._clear(stored_df, match_counts.keys() - written_partitions)
        return sum(match_counts.values())

    def _write(self, df: DataFrame, mode: str) -> set[str]:
        return write_partitions(
            df, self.path, mode, *{PART_COLUMN}.intersection(df.columns)
        )

    def _clear(self, template_df: DataFrame, partitions: Iterable[str]) -> None:
        def truncate_partition(partition: str) -> None:
            period, _, part = partition.partition("/")
            folder = (
                f"{self.folder(period)}/{PART_COLUMN}={part}"
                if part
                else self.folder(period)
            )
            template_df.drop("period", PART_COLUMN).limit(0).write.parquet(
                folder, mode="overwrite"
            )

        run_concurrently(self.spark, truncate_partition, partitions)

    def _parts(self, period: str) -> set[str]:
        names = StoragePath(self.spark, self.folder(period)).names()
        return {
            f"{period}/{name.removeprefix(f'{PART_COLUMN}=')}"
            for name in names
            if name.startswith(f"{PART_COLUMN}=")
        }

    def _in_parts(self, df: DataFrame, beside_others: bool = False) -> DataFrame:
        if PART_COLUMN in df.columns or not self._by_file.exists():
            return df
        existing_parts = (
            [part for period in self.periods() for part in self._parts(period)]
            if beside_others
            else []
        )
        next_part_id = max(
            (int(part.partition("/")[2]) + 1 for part in existing_parts), default=0
        )
        return df.withColumn(PART_COLUMN, F.spark_partition_id() + next_part_id)

    def _unmark(self, partitions: Iterable[str]) -> None:
        for period in filter(
            self.mark, {partition.partition("/")[0] for partition in partitions}
        ):
            self.set_mark(period, "")

    @property
    def _by_file(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/_BY_FILE")

    def _mark(self, period: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder(period)}/_MARK")

    def _read_with_parts(self, periods: Sequence[str] | None) -> DataFrame:
        merged_schema = (
            self._scan(self.spark.read.option("mergeSchema", True), periods)
            .drop("period")
            .schema
        )
        return self._read_as(
            StructType([StructField("period", StringType()), *merged_schema]), periods
        )

    def _write_empty(self, template_df: DataFrame, period: str) -> None:
        empty_df = template_df.drop("period").limit(0)
        folder = self.folder(period)
        if PART_COLUMN in empty_df.columns:
            empty_df.write.partitionBy(PART_COLUMN).option(
                "partitionOverwriteMode", "static"
            ).parquet(folder, mode="overwrite")
            empty_df = empty_df.drop(PART_COLUMN)
            folder = f"{folder}/{PART_COLUMN}=0"
        empty_df.write.parquet(folder, mode="overwrite")

    def _read_as(self, schema: StructType, periods: Sequence[str] | None) -> DataFrame:
        return self._scan(self.spark.read.schema(schema), periods).select(*schema.names)

    def _scan(
        self, reader: DataFrameReader, periods: Sequence[str] | None
    ) -> DataFrame:
        if periods:
            return reader.option("basePath", self.path).parquet(
                *map(self.folder, periods)
            )
        df = reader.parquet(self.path)
        return df if periods is None else df.limit(0)


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is overwritten in full, such as master data or a report."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table has been written, either by `replace` or by a stream."""
        names = StoragePath(self.spark, self.path).names()
        return any(
            name == "=".join(_SNAPSHOT_PARTITION) or name.endswith(".parquet")
            for name in names
        )

    def read(self) -> DataFrame:
        """Read the stored rows."""
        return self.spark.read.parquet(
            self._current
            if StoragePath(self.spark, self._current).exists()
            else self.path
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored result.

        The data is staged and swapped in once complete, so a failed job leaves the existing rows
        intact and `df` may be derived from this table.
        """
        column, value = _SNAPSHOT_PARTITION
        observation = Observation()
        writer = (
            df.observe(observation, F.count("*").alias("rows"))
            .withColumn(column, F.lit(value))
            .write
        )
        writer.partitionBy(column).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        if not observation.get["rows"]:
            self.spark.createDataFrame([], df.schema).limit(0).write.parquet(
                self._current, mode="overwrite"
            )
        return self.spark.read.schema(df.schema).parquet(self._current)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `updates_df`, replacing all stored rows with matching keys. Null keys never match."""
        stored_df = self.read()
        unchanged_df = stored_df.join(
            updates_df.select(*keys), list(keys), "left_anti"
        ).select(*stored_df.columns)
        return self.replace(unchanged_df.unionByName(updates_df))

    def append_missing(self, df: DataFrame, condition: Column) -> None:
        """Idempotently append the distinct rows of `df` that are not yet stored. For append-only tables.

        `condition` must be true for every row of `df`; only stored rows that satisfy it are compared.
        """
        missing_df = (
            df.subtract(self.read().where(condition))
            if self.exists()
            else df.distinct()
        )
        missing_df.write.parquet(self.path, mode="append")

    @property
    def _current(self) -> str:
        return f"{self.path}/{'='.join(_SNAPSHOT_PARTITION)}"


class Warehouse:
    """A folder of stored tables. If `root` is omitted, an application-scoped scratch folder is used."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or make_scratch_path(spark, "warehouse")

    def path(self, name: str) -> str:
        """Return the path of the table or report `name`."""
        return f"{self.root}/{name}"

    def file(self, name: str) -> StoragePath:
        """Return a handle to the small file or folder `name`."""
        return StoragePath(self.spark, self.path(name))

    def table(self, name: str) -> PeriodTable:
        """Return the period-partitioned table `name`."""
        return PeriodTable(self.spark, self.path(name))

    def snapshot(self, name: str) -> SnapshotTable:
        """Return the snapshot table `name`."""
        return SnapshotTable(self.spark, self.path(name))


def write_partitions(
    df: DataFrame, path: str, mode: str, *subpartition_cols: str
) -> set[str]:
    """Append to or overwrite only the partitions present in `df`, and return their slash-separated values.

    The output is partitioned by period, then by `subpartition_cols`.
    """
    observation = Observation()
    partitions = F.collect_set(F.concat_ws("/", "period", *subpartition_cols)).alias(
        "places"
    )
    writer = df.observe(observation, partitions).write.partitionBy(
        "period", *subpartition_cols
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode=mode)
    return set(observation.get["places"])
