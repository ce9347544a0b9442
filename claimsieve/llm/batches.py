"""Helpers for running NumPy code on executors over size-bounded slices of Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsieve.session import apply_defaults
from claimsieve.sources.files import StoragePath
from claimsieve.sources.staging import make_scratch_path

Columns = dict[str, Any]

# A slice's intermediate arrays are about 50 times the size of its text and should roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def prepare_executors(spark: SparkSession) -> None:
    """Make this library importable on the executors and limit the Arrow batch size."""
    apply_defaults(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already shipped.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = make_scratch_path(spark, "library") + ".zip"
    StoragePath(spark, zip_path).write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null id, replacing null text with an empty string."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), text
    )


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """The Arrow form of a column list such as `doc_id long, text string`."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of `batch` with about `SLICE_BYTES` of text each. Rows are never split."""
    row_sizes = np.full(batch.num_rows, 64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES, prepend=-1)
    )
    for start, end in pairwise([*slice_starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of slices and return the rows it yields."""
    prepare_executors(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(
            batch_slice for batch in batches for batch_slice in iter_slices(batch)
        ):
            yield pa.RecordBatch.from_pydict(result, schema)

    return df.mapInArrow(process_partition, schema_ddl)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each slice of `df` and return the resulting rows."""
    return map_partitions(df, lambda slices: map(func, slices), schema_ddl)


def add_text_columns(
    documents: DataFrame, func: Callable[[pa.Array], Columns], schema_ddl: str
) -> DataFrame:
    """Add the columns that `func` computes from `text`, replacing existing columns of the same name.

    Only the `text` column is sent to the Python workers, and `func` receives nulls as empty strings.
    """
    prepare_executors(documents.sparkSession)
    schema = arrow_schema(schema_ddl)

    def compute_columns(texts):
        slices = iter_slices(pa.record_batch({"text": texts.fill_null("")}))
        results = [
            pa.RecordBatch.from_pydict(
                func(batch_slice["text"]), schema
            ).to_struct_array()
            for batch_slice in slices
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    result = F.arrow_udf(compute_columns, StructType.fromDDL(schema_ddl))("text")
    return documents.withColumns({name: result[name] for name in schema.names})


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists with the lengths given by `counts`."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
