"""Skew-resistant join and ranking helpers shared by the audits. None sends a hot key to a single task."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.sources.staging import materialize

_ALL_PARTITIONS = 2**31 - 1
_NUM_SALTS = 32
_MAX_FILTER_CELLS = 1 << 21
_KEYS_PER_CELL = 4
_ROWS_PER_RANGE = 250_000


def lookup(
    rows: DataFrame, table: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table on a potentially skewed key, such as a scheme or a retailer.

    Spark broadcasts the table if it is small enough, and otherwise splits the skewed join partitions.
    Skew join optimization requires both sides to come directly from a shuffle, but Spark skips that
    shuffle for a table that was just grouped by the key. The no-op coalesce discards the table's known
    partitioning to force the shuffle, and adds no cost when the table is broadcast.
    """
    return rows.join(table.coalesce(_ALL_PARTITIONS), key, how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    salt_by: str,
    how: str = "left",
    num_salts: int = _NUM_SALTS,
) -> DataFrame:
    """Perform a salted `lookup` for streaming queries, where Spark cannot handle skew automatically.

    The table is replicated once per salt value, and `rows` are salted by a hash of the `salt_by` column.
    """
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def build_membership_filter(keys: DataFrame, column: str) -> Column:
    """Build a Bloom filter predicate that matches every value of `column` in `keys`, with few false positives.

    Use it to prefilter a large table at scan time, before the shuffle for an exact join. The filter is
    capped at 16 MB; beyond roughly 20 million keys, its false positive rate simply increases. Keys are
    aggregated into the bitset on the executors, so the driver receives only a few bytes per key.
    """
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({column}), {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    (num_keys,) = keys.agg(F.approx_count_distinct(column, 0.1)).first()
    bitset = np.zeros(
        min(1 << (num_keys // _KEYS_PER_CELL).bit_length(), _MAX_FILTER_CELLS), np.int64
    )
    cell_index = F.expr(f"int(xxhash64({column}) & {len(bitset) - 1})")
    cell_masks = (
        keys.groupBy(cell_index.alias("cell"))
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    bloom_filter = keys.sparkSession.createDataFrame(
        pa.table({"cells": [bitset]})
    ).scalar()
    return F.get(bloom_filter, cell_index).bitwiseAND(F.expr(bitmask_sql)) == F.expr(
        bitmask_sql
    )


def hint_no_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a table with one row per sales line.

    Spark estimates size from compressed files and could otherwise broadcast millions of rows to every executor.
    """
    return table.hint("merge")


def hint_shuffle_hash(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table that has few rows per key but grows with schemes, retailers or findings.

    Each task builds a hash table from its own partition only. This avoids a broadcast through the driver,
    however small the table's files are, and avoids sorting the other side.
    """
    return table.hint("shuffle_hash")


def flag_exists(
    rows: DataFrame, others: DataFrame, key: list[str], name: str
) -> DataFrame:
    """Add the boolean column `name`, indicating whether the row's key exists in `others`."""
    existing_keys = others.select(*key).distinct().withColumn(name, F.lit(True))
    return lookup(rows, existing_keys, key).withColumn(name, F.isnotnull(name))


def union_with_fallback(primary: DataFrame, fallback: DataFrame, key: str) -> DataFrame:
    """Union `primary` with the `fallback` rows whose key is not in `primary`."""
    return primary.unionByName(
        lookup(
            fallback,
            hint_shuffle_hash(primary.select(key).distinct()),
            key,
            "left_anti",
        )
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in `order`. Spark shuffles only one row per key from each task."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def estimate_range_partitions(rows: DataFrame) -> int:
    """Return the number of range partitions needed to sort materialized `rows` with a bounded row count per task.

    To compute the range bounds, Spark samples about 100 rows per partition to the driver, even for small inputs.
    """
    return max(1, math.ceil(rows.count() / _ROWS_PER_RANGE))


def add_row_number(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the column `name` with a 1-based row number per non-null key, sorted by `order`."""
    return add_running_total(rows, key, order, F.lit(1), name, num_partitions)


def add_running_total(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the column `name` with the running total of `value` per non-null key, sorted by `order`.

    Rows are range-partitioned so that a hot key is spread across many tasks. Each partition computes a
    local running total, which is then offset by the key's total in the preceding partitions.
    `num_partitions` defaults to the session's number of shuffle partitions.
    """

    def cumulative_sum(window: Window, frame_end: int) -> Column:
        return F.sum("_value").over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    partitioned_df = (
        rows.repartitionByRange(num_partitions, *key, *order)
        if num_partitions
        else rows.repartitionByRange(*key, *order)
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()), name
    ).withColumn("_value", value)
    partition_key = [*key, "_range"]
    offsets = (
        partitioned_df.groupBy(partition_key)
        .agg(F.sum("_value").alias("_value"))
        .select(
            *partition_key,
            cumulative_sum(Window.partitionBy(*key).orderBy("_range"), -1).alias(
                "_before"
            ),
        )
        .where("_before IS NOT NULL")
    )
    return (
        partitioned_df.withColumn(
            name,
            cumulative_sum(
                Window.partitionBy(partition_key).orderBy(*order), Window.currentRow
            ),
        )
        .join(offsets, partition_key, "left")
        .selectExpr(*rows.columns, f"{name} + coalesce(_before, 0) AS {name}")
    )
