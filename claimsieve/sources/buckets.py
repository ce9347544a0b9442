"""Parquet tables bucketed by key.

Spark can aggregate and join a bucketed table on its bucket key without a shuffle, because each task reads
one bucket directly. Spark only gets bucketing metadata from its catalog, so each directory is registered
as a table just while it is written or opened. No persistent metastore is required.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.sources.files import StoragePath

_PARTITION_COLUMN = "of_period"
_ROWS_PER_BUCKET = 250_000


def compute_bucket_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the bucket count: the configured number of shuffle partitions, or the default parallelism if unset.

    If `n_rows` would exceed `_ROWS_PER_BUCKET` per bucket, return the smallest multiple of that count that fits.
    """
    min_buckets = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return min_buckets * max(1, math.ceil(n_rows / (min_buckets * _ROWS_PER_BUCKET)))


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets on the `key` columns. Aggregate or deduplicate rows first to avoid skew."""

    key: Sequence[str]
    count: int

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Write one file per bucket, either to a new directory or by overwriting the partitions present in `df`."""
        writer = df.repartition(self.count, *self.key).write.bucketBy(
            self.count, *self.key
        )
        options = {
            "path": StoragePath(df.sparkSession, path).qualified(),
            "partitionOverwriteMode": "dynamic",
        }
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", "overwrite", partition_by, **options
            )

    def read(self, spark: SparkSession, path: str, columns: str) -> DataFrame:
        """Recursively read the files under `path`, which must have been written with this bucket spec."""
        location = (
            StoragePath(spark, path)
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({columns}) USING parquet OPTIONS (recursiveFileLookup true)
                CLUSTERED BY ({", ".join(self.key)}) INTO {self.count} BUCKETS LOCATION '{location}'"""
            )
            return spark.table(table_name)


@dataclass(frozen=True)
class BucketedTable:
    """A table that is partitioned and overwritten by the `period` column, and read by bucket across all periods."""

    spark: SparkSession
    path: str
    columns: str
    buckets: BucketSpec
    period: str = "period"

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        if not StoragePath(self.spark, self.path).exists():
            return self.spark.createDataFrame([], self.columns).limit(0)
        return self.buckets.read(self.spark, self.path, self.columns)

    def replace(self, df: DataFrame, periods: Sequence[str]) -> None:
        """Overwrite only the partitions for `periods`, clearing any that have no rows in `df`."""
        partition_dirs = [
            f"{self.path}/{_PARTITION_COLUMN}={period}" for period in periods
        ]
        existing_files = {
            directory: set(StoragePath(self.spark, directory).names())
            for directory in partition_dirs
        }
        df = df.where(F.col(self.period).isin(*periods)).withColumn(
            _PARTITION_COLUMN, F.col(self.period)
        )
        self.buckets.write(df, self.path, _PARTITION_COLUMN)
        empty_writer = (
            df.limit(0)
            .write.partitionBy(_PARTITION_COLUMN)
            .option("partitionOverwriteMode", "static")
        )
        for directory, files in existing_files.items():
            if files and files == set(StoragePath(self.spark, directory).names()):
                empty_writer.parquet(directory, mode="overwrite")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table keeps its files, so DataFrames that read them remain valid.
    """
    table_name = f"claimsieve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
