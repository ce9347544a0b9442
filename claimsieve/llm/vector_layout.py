"""Assign vectors to index regions and determine which regions a query must search.

The number of regions to search depends on the data: one or two if the vectors are clustered, and nearly
all if they have no structure. It is therefore estimated by running an exact nearest-neighbour search on a
sample of queries. Input tables have the columns `vec_id`, `embedding` and `dims` (the embedding dimension).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.regions import Regions

_VISITS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class RegionLayout:
    """Index regions by embedding dimension. Vectors of any other dimension are assigned to region 0."""

    by_length: dict[int, Regions]

    @classmethod
    def fit(cls, vectors: DataFrame, n_regions: int, sample_size: int) -> RegionLayout:
        """Fit up to `n_regions` regions on a sample of at most `sample_size` vectors."""
        sample = _sample_vectors(vectors, sample_size)
        allocations = (
            (dims, rows, -(-n_regions * len(rows) // len(sample)))
            for dims, rows in _group_by_dims(sample)
        )
        return cls(
            {
                dims: Regions.fit(to_embedding_matrix(rows), count)
                for dims, rows, count in allocations
                if count > 1
            }
        )

    @property
    def n_regions(self) -> int:
        """The highest region id plus one."""
        return max(
            (len(regions.firsts) for regions in self.by_length.values()), default=1
        )

    def place(self, vectors: DataFrame, count: int = 1) -> DataFrame:
        """Assign each vector to its `count` nearest regions, returning one row per vector and `region`."""
        return vectors.mapInArrow(
            partial(self._place, count=count),
            vectors.withColumn("region", F.lit(0)).schema,
        )

    def regions_needed(
        self,
        indexed_vectors: DataFrame,
        queries: DataFrame,
        k: int,
        target_recall: float,
        sample_size: int,
    ) -> int:
        """Estimate how many of its nearest regions a query must search to reach `target_recall` on the top `k`.

        Uses at most `sample_size` queries and a single scan of `indexed_vectors`.
        """
        if self.n_regions == 1 or target_recall >= 1:
            return self.n_regions
        probes = {
            dims: rows
            for dims, rows in _group_by_dims(_sample_vectors(queries, sample_size))
            if dims in self.by_length
        }
        exact_search = partial(self._exact_best, probes=probes, k=k)
        candidates_df = indexed_vectors.select(
            "dims", "vec_id", "embedding", "region"
        ).mapInArrow(
            exact_search, "dims long, probe long, vec_id long, score double, visit long"
        )
        rank = F.row_number().over(
            Window.partitionBy("dims", "probe").orderBy(F.desc("score"), "vec_id")
        )
        top_k_df = candidates_df.withColumn("rank", rank).where(F.col("rank") <= k)
        n_required = top_k_df.selectExpr(
            f"percentile_disc({target_recall}) WITHIN GROUP (ORDER BY visit)"
        ).first()[0]
        return int(n_required or self.n_regions)

    def _place(
        self, batches: Iterator[pa.RecordBatch], count: int
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = max(_VISITS_PER_BATCH // count, 1)
        chunks = (
            pa.table(batch.slice(start, chunk_size))
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        for dims, rows in (
            group for chunk in chunks for group in _group_by_dims(chunk)
        ):
            regions = self.by_length.get(dims)
            region_ids = (
                regions.closest(to_embedding_matrix(rows), count)
                if regions
                else np.zeros((len(rows), 1))
            )
            replicated = rows.take(np.arange(len(rows)).repeat(region_ids.shape[1]))
            yield from replicated.append_column(
                "region", pa.array(region_ids.ravel().astype(np.int32))
            ).to_batches()

    def _exact_best(
        self, batches: Iterator[pa.RecordBatch], probes: dict[int, pa.Table], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each probe query's exact top `k` rows per batch. `visit` is the 1-based search rank of a row's region."""
        region_ranks = {
            dims: self.by_length[dims].closest(to_embedding_matrix(rows)).argsort() + 1
            for dims, rows in probes.items()
        }
        for dims, rows in (
            group for batch in batches for group in _group_by_dims(pa.table(batch))
        ):
            if dims not in probes:
                continue
            ids = rows["vec_id"].to_numpy()
            scores = (
                to_embedding_matrix(probes[dims]).astype(np.float64)
                @ to_embedding_matrix(rows).T
            )
            scores[probes[dims]["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            top_k = np.argpartition(-scores, min(k, len(ids)) - 1)[:, :k]
            probe_indices = np.arange(len(top_k)).repeat(top_k.shape[1])
            row_indices = top_k.ravel()
            candidates = {
                "dims": np.full(len(row_indices), dims),
                "probe": probe_indices,
                "vec_id": ids[row_indices],
                "score": scores[probe_indices, row_indices],
            }
            yield pa.record_batch(
                candidates
                | {
                    "visit": region_ranks[dims][
                        probe_indices, rows["region"].to_numpy()[row_indices]
                    ]
                }
            )


def to_embedding_matrix(table: pa.Table) -> np.ndarray:
    """Convert the `embedding` column to a matrix with one row per vector. All vectors must have the same dimension."""
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _group_by_dims(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    return (
        (dims, table.filter(pc.equal(table["dims"], dims)))
        for dims in table["dims"].unique().to_pylist()
    )


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    """Sample up to `size` rows by a hash of `vec_id`. A pre-filter limits total task output to about twice that."""
    normalized_hash = F.xxhash64("vec_id") / 2.0**64 + 0.5
    candidates_df = vectors.where(normalized_hash * vectors.count() <= 2 * size)
    return (
        candidates_df.select("dims", "vec_id", "embedding")
        .orderBy(normalized_hash, "embedding")
        .limit(size)
        .toArrow()
    )
