"""Staging of intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from claimsieve.session import release_unused_resources
from claimsieve.sources.buckets import BucketSpec, compute_bucket_count
from claimsieve.sources.files import StoragePath

_scoped_staging_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory. Data written there lasts until the application exits."""
    return f"{_get_application_dir(spark, get_checkpoint_dir(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, label: str, bucket_by: Sequence[str] = (), count: int | None = None
) -> DataFrame:
    """Compute `df` once, write it to staging and return a DataFrame that scans the result.

    Parquet is used instead of `checkpoint()` so that downstream steps benefit from column pruning and
    the planner has accurate sizes when choosing a join strategy. With `bucket_by`, the data is shuffled
    once up front into `count` buckets, so later joins on exactly those columns do not shuffle it again.
    """
    spark = df.sparkSession
    path = _make_staging_path(df.sparkSession, label)
    if not bucket_by:
        return _write_and_read_back(df, path)
    bucket_spec = BucketSpec(bucket_by, count or compute_bucket_count(spark))
    bucket_spec.write(df, path)
    return bucket_spec.read(spark, path, df.schema.toNullable().toDDL())


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_df`, then release its intermediate tables and memory."""
    path = _make_staging_path(spark, label)
    with temporary_staging(spark):
        result_df = _write_and_read_back(build_df(), path)
    release_unused_resources(spark)
    return result_df


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Redirect `materialize` output to a temporary directory that is deleted when the context exits."""
    staging_dir = make_scratch_path(spark, "block")
    token = _scoped_staging_dir.set(staging_dir)
    try:
        with StoragePath(spark, staging_dir).as_temporary_folder():
            yield
    finally:
        _scoped_staging_dir.reset(token)


def _make_staging_path(spark: SparkSession, label: str) -> str:
    staging_dir = _scoped_staging_dir.get()
    return (
        f"{staging_dir}/{label}-{uuid.uuid4().hex}"
        if staging_dir
        else make_scratch_path(spark, label)
    )


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _get_application_dir(spark: SparkSession, parent: str) -> str:
    application_dir = f"{parent.rstrip('/')}/claimsieve-{uuid.uuid4().hex}"
    StoragePath(spark, application_dir).make_temporary_folder()
    return application_dir
