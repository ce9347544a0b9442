"""Read delivered spreadsheets into DataFrames. Files are parsed in parallel on the executors."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.sources import xlsx
from claimsieve.sources.files import StoragePath
from claimsieve.sources.schemas import SCHEMAS, create_literal_df

# Serialize the reader with the tasks so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)

_SHEET_ROW_SCHEMA = "path string, row_no int, cells map<int,string>, error string"
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in the month folders under `folder`, using the `workbooks` input schema.

    Each `path` is relative to `folder`, so a more deeply nested file cannot be mistaken for a monthly delivery.
    """
    return _read_files(spark, folder, [folder])


def format_month_folder(period: str) -> str:
    """Return the delivery folder name for a period, e.g. 'Apr-24' for 202404."""
    month = datetime.strptime(period, "%Y%m")
    return f"{_MONTHS[month.month - 1]}-{month:%y}"


def read_month_folder(spark: SparkSession, folder: str, period: str) -> DataFrame:
    """Read one period like `read_delivery_folder`, without listing or opening files from other months.

    The month folder is matched case-insensitively and may be missing. Spark's reader skips zero-byte files,
    so they are added explicitly: an interrupted upload should cause its load to be rejected, not go unnoticed.
    """
    months = [
        name
        for name in StoragePath(spark, folder).names()
        if name.lower() == format_month_folder(period).lower()
    ]
    empty_paths = [
        f"{month}/{name}"
        for month in months
        for name in StoragePath(spark, f"{folder}/{month}").empty_files()
    ]
    empty_files_df = create_literal_df(
        spark, [(path, None, b"") for path in empty_paths], SCHEMAS["workbooks"]
    )
    return (
        empty_files_df.union(
            _read_files(spark, folder, [f"{folder}/{month}" for month in months])
        )
        if months
        else empty_files_df
    )


def read_sheet_rows(workbooks_df: DataFrame) -> DataFrame:
    """Parse the first sheet of every .xlsx file into rows of `path`, `row_no`, `cells` and `error`.

    `cells` maps column numbers to non-empty strings. An unreadable file produces a single row
    with only `path` and `error` set, and does not affect the other files.
    """
    arrow_schema = pa.schema(
        {
            "path": pa.string(),
            "row_no": pa.int32(),
            "cells": pa.map_(pa.int32(), pa.string()),
            "error": pa.string(),
        }
    )

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    sheet = xlsx.read_first_sheet_rows(content.as_py())
                    rows = [
                        {"path": path, "row_no": row_no, "cells": cells}
                        for row_no, cells in sheet
                    ]
                except xlsx.READ_ERRORS as error:
                    rows = [{"path": path, "error": f"{type(error).__name__}: {error}"}]
                yield from pa.Table.from_pylist(rows, arrow_schema).to_batches(
                    max_chunksize=10_000
                )

    files_df = workbooks_df.where(F.lower("path").endswith(".xlsx")).select(
        "path", "content"
    )
    return files_df.hint("rebalance").mapInArrow(parse_workbooks, _SHEET_ROW_SCHEMA)


def explode_sheet_cells(sheet_rows_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with `path`, `row_no`, `col_no` and `value`."""
    return sheet_rows_df.select(
        "path", "row_no", F.explode("cells").alias("col_no", "value")
    )


def find_unreadable_files(sheet_rows_df: DataFrame) -> DataFrame:
    """Return the `path` and failure `reason` of each file that could not be read."""
    return sheet_rows_df.where("error IS NOT NULL").selectExpr(
        "path", "error AS reason"
    )


def _read_files(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    depth = StoragePath(spark, root).qualified().rstrip("/").count("/") + 1
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folders)
    )
    return files_df.select(
        F.split("path", "/", depth + 1)[depth].alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )
