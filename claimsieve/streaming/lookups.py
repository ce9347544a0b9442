"""A large static lookup table, partitioned so that each micro-batch reads only the buckets it needs."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.sources.staging import make_scratch_path


class BucketLookup:
    """A staged lookup table, unique by `period` and `key` and partitioned by period and hash bucket of the key."""

    def __init__(self, df: DataFrame, key: str, buckets: int) -> None:
        self._bucket = F.pmod(F.hash(key), buckets)
        path = make_scratch_path(df.sparkSession, "lookup")
        bucketed_df = df.withColumn("bucket", self._bucket)
        bucketed_df.hint("rebalance", "period", "bucket").write.partitionBy(
            "period", "bucket"
        ).parquet(path)
        self._rows = df.sparkSession.read.schema(bucketed_df.schema).parquet(path)

    def buckets_named(self, batch_df: DataFrame) -> dict[str, list[int]]:
        """Return the buckets that the keys in `batch_df` hash to, grouped by period."""
        return dict(
            batch_df.groupBy("period").agg(F.collect_set(self._bucket)).collect()
        )

    def read(self, buckets_by_period: Mapping[str, Sequence[int]]) -> DataFrame:
        """Read the given buckets, pruning all other partitions."""
        filters = [
            (F.col("period") == period) & F.col("bucket").isin(*buckets)
            for period, buckets in buckets_by_period.items()
        ]
        return self._rows.where(reduce(or_, filters, F.lit(False))).drop("bucket")
