"""Approximate nearest neighbour search by inner product, using an NN-descent graph and beam search.

NN-descent (Dong et al., 2011) starts from random neighbours. Each iteration self-joins the graph to
find two-hop neighbours, and every node keeps the top-scoring ones. Edges are shuffled as one bounded
adjacency list per node, so hub nodes do not cause data skew.

Vectors are clustered into regions by direction, and large regions are hash-partitioned into shards.
Each shard has a bounded size and its own graph, so graph traversal is local to a task. A query is routed
only to its closest regions, with the number of regions estimated from a sample of the queries, and the
top results from their shards are merged. Searches run in sequential batches (waves), each written to
storage before the next starts, so scratch space does not grow with the number of queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimsieve.llm.batches import (
    to_list_array,
    counts_to_offsets,
    prepare_executors,
    concat_ranges,
    to_struct_array,
)
from claimsieve.llm.vector_layout import RegionLayout, to_embedding_matrix
from claimsieve.session import release_unused_resources
from claimsieve.sources.staging import (
    materialize,
    materialize_result,
    make_scratch_path,
)

# Per-block edges of a node: outgoing (`nearest`) if the block owns it, and incoming from the block (`chosen_by`).
_EDGE_SCHEMA = pa.schema(
    {
        "dims": pa.int32(),
        "shard": pa.int32(),
        "vec_id": pa.int64(),
        "nearest": pa.list_(pa.int64()),
        "n_new": pa.int64(),
        "chosen_by": pa.list_(pa.struct({"score": pa.float32(), "vec_id": pa.int64()})),
    }
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "copies": pa.list_(pa.int64()), "score": pa.float64()}
)
_SHARD_KEY = ["dims", "shard"]
_TASK_KEY = (*_SHARD_KEY, "block")
# Number of vector components a task gathers per batch, sized to fit in the CPU cache.
_GATHER_BATCH_SIZE = 1 << 17
_QUERIES_AT_ONCE, _EXPANDED_AT_ONCE = 128, 8
_LEAST_BEAM, _BEAM_PER_COMPONENT = 320, 5


@dataclass(frozen=True)
class GraphSettings:
    """Configuration for building and searching an index.

    NN-descent converges when the fraction of new edges falls below `settled_share`. Each task loads one
    shard's vectors and processes one of its `blocks_per_shard` blocks, or `queries_per_block` queries. A search
    shuffles `blocks_per_wave` replicas of the index at a time and can request at most `max_results` neighbours.

    Up to `max_regions` regions are fitted, using `sample_per_region` vectors each. Queries are routed to
    enough regions to cover a `coverage` fraction of the exact neighbours of `measured_queries` sampled queries.
    A `coverage` of 1 searches all regions.
    """

    degree: int = 24
    max_passes: int = 6
    settled_share: float = 0.1
    shard_size: int = 32_768
    blocks_per_shard: int = 4
    queries_per_block: int = 4_096
    blocks_per_wave: int = 2
    max_results: int = 100
    max_regions: int = 512
    sample_per_region: int = 256
    coverage: float = 0.99
    measured_queries: int = 256


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index. `nodes` has one row per distinct vector: `region`, `shard`, `copies` and neighbours (`around`)."""

    nodes: DataFrame
    layout: RegionLayout
    shards_per_region: np.ndarray
    settings: GraphSettings

    @property
    def n_shards(self) -> int:
        """The total number of shards across all regions."""
        return int(self.shards_per_region.sum())


def build_graph(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> NeighbourGraph:
    """Build a nearest neighbour index over `vectors` (vec_id, embedding).

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or have a null or
    non-finite component. Identical vectors share a node, and duplicate rows count once. Vectors are compared
    only with those of the same dimension. Other columns are ignored. Empty input produces an empty index.
    """
    prepare_executors(vectors.sparkSession)
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("dims", "embedding").orderBy("vec_id")
    )
    nodes = materialize(
        _filter_valid_vectors(vectors).withColumn("copy", duplicate_rank)
        # Ties are broken by ascending id, so later duplicates can never appear in a result.
        .where(F.col("copy") <= settings.max_results + 1)
        .groupBy("dims", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.collect_set("vec_id").alias("copies")),
        "vectors",
    )
    n_regions = min(_n_parts(nodes.count(), settings.shard_size), settings.max_regions)
    layout = RegionLayout.fit(nodes, n_regions, n_regions * settings.sample_per_region)
    nodes = materialize(layout.place(nodes), "placed-vectors")
    shard_counts = np.maximum(
        np.rint(_count_rows_per_region(nodes, layout) / settings.shard_size), 1
    ).astype(np.int64)
    nodes = nodes.withColumn(
        "shard",
        _lookup_by_region(counts_to_offsets(shard_counts))
        + _hash_bucket("shard", _lookup_by_region(shard_counts)),
    )
    graph_nodes = materialize_result(
        vectors.sparkSession, partial(_run_nn_descent, nodes, settings), "graph"
    )
    return NeighbourGraph(graph_nodes, layout, shard_counts, settings)


def route_queries(graph: NeighbourGraph, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return each valid query once per `region` to be searched for its top `k` neighbours."""
    settings = graph.settings
    queries = materialize(_filter_valid_vectors(queries), "queries")
    regions_per_query = graph.layout.regions_needed(
        graph.nodes, queries, k, settings.coverage, settings.measured_queries
    )
    return graph.layout.place(queries, regions_per_query)


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam_width: int | None = None,
) -> DataFrame:
    """Return the approximate top `k` for each query (vec_id, embedding) as `query_id`, `rank`, `vec_id`, `score`.

    Beam search keeps the best `beam_width` nodes seen so far and stops once all of them are expanded.
    A wider beam improves recall, and higher-dimensional vectors need one: the default is five times the
    dimension, with a minimum of 320. The score is the inner product of the original vectors in double
    precision. Ties are broken by ascending id, and a query's own id is excluded. Invalid queries
    produce no rows, and duplicate queries count once.
    """
    if not 0 < k <= graph.settings.max_results:
        raise ValueError(
            f"This index answers for 1 to {graph.settings.max_results} neighbours"
        )
    spark = queries.sparkSession
    settings = graph.settings
    routed_queries = route_queries(graph, queries, k)
    # Regions that receive many queries get more blocks, and therefore more tasks.
    block_counts = -(
        -_count_rows_per_region(routed_queries, graph.layout)
        // settings.queries_per_block
    )
    n_waves = _n_parts(
        int(block_counts @ graph.shards_per_region),
        settings.blocks_per_wave * graph.n_shards,
    )
    first_shard = _lookup_by_region(counts_to_offsets(graph.shards_per_region))
    n_shards = _lookup_by_region(graph.shards_per_region)
    first_block = _lookup_by_region(counts_to_offsets(block_counts))
    n_blocks = _lookup_by_region(block_counts)
    routed_queries = routed_queries.withColumn(
        "block", first_block + _hash_bucket("block", n_blocks)
    )
    routed_queries = routed_queries.withColumn(
        "shard", _explode_range(first_shard, n_shards)
    )
    replicated_nodes = graph.nodes.where(n_blocks > 0).withColumn(
        "block", _explode_range(first_block, n_blocks)
    )
    output_path = make_scratch_path(spark, "neighbours")
    for wave in range(n_waves):
        in_wave = F.col("block") % n_waves == wave
        _search_wave(
            replicated_nodes.where(in_wave),
            routed_queries.where(in_wave),
            k,
            beam_width,
        ).write.parquet(output_path, mode="append")
        release_unused_resources(spark)
    return _rank_top_k(
        spark.read.schema("query_id long, vec_id long, score double").parquet(
            output_path
        ),
        k,
    )


def _search_wave(
    replicated_nodes: DataFrame,
    routed_queries: DataFrame,
    k: int,
    beam_width: int | None,
) -> DataFrame:
    """Return each query's top `k` results from the shards searched in one wave."""

    def search_block(shard_nodes, block_queries):
        return _search_shard(shard_nodes, block_queries, k + 1, beam_width)

    hits = (
        replicated_nodes.groupBy(*_TASK_KEY)
        .cogroup(routed_queries.groupBy(*_TASK_KEY))
        .applyInArrow(search_block, from_arrow_schema(_HIT_SCHEMA))
    )
    candidates = hits.select("query_id", F.explode("copies").alias("vec_id"), "score")
    return _rank_top_k(candidates.where("vec_id != query_id"), k)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _run_nn_descent(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Add adjacency lists (`around`) to `nodes` by running NN-descent until convergence or `max_passes`."""
    spark = nodes.sparkSession
    n_blocks = F.lit(settings.blocks_per_shard)
    block = _hash_bucket("block", n_blocks)
    block_nodes = nodes.select(*_SHARD_KEY, "vec_id", "embedding", block.alias("home"))
    block_nodes = block_nodes.withColumn("block", _explode_range(F.lit(0), n_blocks))

    def init_edges(shard_nodes):
        return _refine_neighbours(shard_nodes, None, settings.degree)

    def refine_edges(shard_nodes, neighbour_lists):
        return _refine_neighbours(shard_nodes, neighbour_lists, settings.degree)

    def materialize_adjacency(edges: DataFrame) -> DataFrame:
        return materialize_result(
            spark,
            partial(_add_reverse_neighbours, edges, settings.degree),
            "neighbour-lists",
        )

    adjacency = materialize_adjacency(
        block_nodes.groupBy(*_TASK_KEY).applyInArrow(
            init_edges, from_arrow_schema(_EDGE_SCHEMA)
        )
    )
    for _ in range(settings.max_passes):
        via = F.expr("explode(array_append(around, vec_id)) AS via")
        first_hop = adjacency.select(*_SHARD_KEY, block.alias("block"), via).distinct()
        second_hop = first_hop.join(
            adjacency.selectExpr(*_SHARD_KEY, "vec_id AS via", "around"),
            [*_SHARD_KEY, "via"],
        )
        cogrouped = block_nodes.groupBy(*_TASK_KEY).cogroup(
            second_hop.groupBy(*_TASK_KEY)
        )
        adjacency = materialize_adjacency(
            cogrouped.applyInArrow(refine_edges, from_arrow_schema(_EDGE_SCHEMA))
        )
        if (
            adjacency.selectExpr("try_divide(sum(n_new), sum(n_edges))").first()[0] or 0
        ) < settings.settled_share:
            break
    return nodes.join(
        adjacency.drop("n_new", "n_edges"), [*_SHARD_KEY, "vec_id"], "left"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_vectors = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dims"
    )


def _n_parts(n_rows: int, part_size: int) -> int:
    return max(-(-n_rows // part_size), 1)


def _count_rows_per_region(df: DataFrame, layout: RegionLayout) -> np.ndarray:
    counts = dict(df.groupBy("region").count().collect())
    return np.array([counts.get(region, 0) for region in range(layout.n_regions)])


def _lookup_by_region(values: np.ndarray) -> Column:
    return F.lit(values.astype(np.int32))[F.col("region")]


def _hash_bucket(salt: str, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(salt)), n_buckets).cast("int")


def _explode_range(start: Column, count: Column) -> Column:
    return F.explode(F.sequence(start, start + count - 1))


def _add_reverse_neighbours(edges: DataFrame, degree: int) -> DataFrame:
    """Build each node's adjacency list (`around`) from its neighbours and its top `degree` reverse neighbours."""
    merged = edges.groupBy(*_SHARD_KEY, "vec_id").agg(
        *[
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("nearest", "chosen_by")
        ],
        F.sum("n_new").alias("n_new"),
    )
    reverse_neighbours = F.slice(F.sort_array("chosen_by", asc=False), 1, degree)[
        "vec_id"
    ]
    neighbours = F.sort_array(F.array_union("nearest", reverse_neighbours))
    return merged.select(
        *_SHARD_KEY,
        "vec_id",
        neighbours.alias("around"),
        "n_new",
        F.size("nearest").alias("n_edges"),
    )


class _Shard:
    """The nodes of one shard, indexed in id order. `vectors` are uniformly scaled to fit in float32."""

    def __init__(self, nodes: pa.Table) -> None:
        self.nodes = nodes.sort_by("vec_id")
        self.ids = self.nodes["vec_id"].to_numpy()
        self.originals = to_embedding_matrix(self.nodes)
        self.vectors = (self.originals / np.abs(self.originals).max()).astype(
            np.float32, copy=False
        )

    def adjacency(
        self, source_indices: np.ndarray, neighbour_ids: pa.ChunkedArray
    ) -> np.ndarray:
        """Convert neighbour id lists to a table of node indices, one row per node, padded with the node's own index."""
        neighbour_lists = neighbour_ids.combine_chunks()
        sizes = neighbour_lists.value_lengths().fill_null(0).to_numpy()
        table = np.tile(
            np.arange(len(self.ids), dtype=np.int32)[:, None], sizes.max(initial=0) + 1
        )
        rows, columns = np.nonzero(np.arange(table.shape[1]) < sizes[:, None])
        table[source_indices[rows], columns] = np.searchsorted(
            self.ids, neighbour_lists.flatten().to_numpy()
        )
        return table

    def products(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query vector in `probes` with each node in its row of `candidates`."""
        batch_size = max(
            _GATHER_BATCH_SIZE // max(candidates.shape[1] * probes.shape[1], 1), 1
        )
        batches = [
            slice(start, start + batch_size)
            for start in range(0, len(probes), batch_size)
        ]
        products = [
            self.vectors.take(candidates[rows], axis=0) @ probes[rows, :, None]
            for rows in batches
        ]
        return np.vstack(products)[..., 0]


def _duplicate_mask(rows: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that equal their predecessor in each sorted row."""
    return np.diff(rows, axis=1, prepend=-1) == 0


def _select_top_k(
    scores: np.ndarray, count: int, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return the top `count` scores per row, unordered, and the corresponding entries of `aligned_arrays`."""
    count = min(count, scores.shape[1])
    top_indices = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return [
        np.take_along_axis(values, top_indices, axis=1)
        for values in (scores, *aligned_arrays)
    ]


def _refine_neighbours(
    shard_nodes: pa.Table, neighbour_lists: pa.Table | None, degree: int
) -> pa.Table:
    """Link a block's nodes to their best two-hop candidates, or the best random ones if `neighbour_lists` is None."""
    shard = _Shard(shard_nodes)
    owned_nodes = np.flatnonzero(
        shard.nodes["home"].to_numpy() == shard.nodes["block"].to_numpy()
    )
    if not len(owned_nodes):
        return _EDGE_SCHEMA.empty_table()
    adjacency = (
        None
        if neighbour_lists is None
        else shard.adjacency(
            np.searchsorted(shard.ids, neighbour_lists["via"]),
            neighbour_lists["around"],
        )
    )
    edges = []
    for offset in range(0, len(owned_nodes), _QUERIES_AT_ONCE):
        nodes = owned_nodes[offset : offset + _QUERIES_AT_ONCE]
        if adjacency is None:
            current_neighbours = nodes[:, None]
            candidates = np.random.default_rng(nodes[0]).integers(
                len(shard.ids), size=(len(nodes), degree * degree)
            )
        else:
            current_neighbours = adjacency[nodes]
            candidates = adjacency[current_neighbours].reshape(len(nodes), -1)
        candidates = np.sort(candidates, axis=1)
        scores = shard.products(shard.vectors[nodes], candidates)
        scores[_duplicate_mask(candidates) | (candidates == nodes[:, None])] = -np.inf
        scores, top_candidates = _select_top_k(scores, degree, candidates)
        rows, columns = np.nonzero(scores > -np.inf)
        targets = top_candidates[rows, columns]
        edges.append(
            (
                nodes[rows],
                targets,
                scores[rows, columns],
                (targets[:, None] != current_neighbours[rows]).all(axis=1),
            )
        )
    return _group_edges_by_node(shard, *map(np.concatenate, zip(*edges)), degree)


def _group_edges_by_node(
    shard: _Shard,
    sources: np.ndarray,
    targets: np.ndarray,
    scores: np.ndarray,
    is_new: np.ndarray,
    degree: int,
) -> pa.Table:
    """Group edges into one `_EDGE_SCHEMA` row per incident node. The edges must be sorted by source."""
    n_out, n_in, n_new = (
        np.bincount(endpoints, minlength=len(shard.ids))
        for endpoints in (sources, targets, sources[is_new])
    )
    n_reverse = np.minimum(n_in, degree)
    reverse_edges = np.lexsort((-scores, targets))[
        concat_ranges(counts_to_offsets(n_in)[:-1], n_reverse)
    ]
    columns = {
        "dims": shard.nodes["dims"],
        "shard": shard.nodes["shard"],
        "vec_id": shard.ids,
        "nearest": to_list_array(n_out, shard.ids[targets]),
        "n_new": n_new,
        "chosen_by": to_list_array(
            n_reverse,
            to_struct_array(
                score=scores[reverse_edges], vec_id=shard.ids[sources[reverse_edges]]
            ),
        ),
    }
    return pa.table(columns, _EDGE_SCHEMA).filter(n_out + n_in > 0)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, count: int, beam_width: int | None
) -> pa.Table:
    """Run beam search for each query, rerank the final beam by exact score and return the top `count` nodes."""
    if not len(nodes) or not len(queries):
        return _HIT_SCHEMA.empty_table()
    shard = _Shard(nodes)
    beam_width = max(
        beam_width or max(_LEAST_BEAM, _BEAM_PER_COMPONENT * shard.vectors.shape[1]),
        count,
    )
    adjacency = shard.adjacency(np.arange(len(nodes)), shard.nodes["around"])
    hits = []
    for offset in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = queries.slice(offset, _QUERIES_AT_ONCE)
        probes = to_embedding_matrix(batch).astype(np.float64)
        scaled_probes = (probes / np.abs(probes).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        candidates = np.sort(
            _beam_search(shard, adjacency, scaled_probes, beam_width), axis=1
        )
        exact_scores = np.array(
            [
                (shard.originals[row] * probe).sum(axis=1)
                for row, probe in zip(candidates, probes)
            ]
        )
        top_indices = np.argsort(-exact_scores, axis=1, kind="stable")[:, :count]
        columns = {
            "query_id": np.repeat(batch["vec_id"].to_numpy(), top_indices.shape[1])
        }
        columns["copies"] = shard.nodes["copies"].take(
            np.take_along_axis(candidates, top_indices, axis=1).ravel()
        )
        columns["score"] = np.take_along_axis(exact_scores, top_indices, axis=1).ravel()
        hits.append(pa.table(columns, _HIT_SCHEMA))
    return pa.concat_tables(hits)


def _beam_search(
    shard: _Shard, adjacency: np.ndarray, probes: np.ndarray, beam_width: int
) -> np.ndarray:
    """Run greedy best-first search, vectorized over `probes`, and return the nodes in each final beam."""
    n_nodes = len(adjacency)
    rows = np.arange(len(probes))[:, None]
    beam = np.tile(
        np.unique(np.linspace(0, n_nodes - 1, beam_width).round().astype(np.int32)),
        (len(probes), 1),
    )
    scores = shard.products(probes, beam)
    visited, expanded = np.zeros((2, len(probes), n_nodes), np.bool_)
    visited[rows, beam] = True
    while len(active := np.flatnonzero(~expanded[rows, beam].all(axis=1))):
        active_rows = active[:, None]
        unexpanded_scores = np.where(
            expanded[active_rows, beam[active]], -np.inf, scores[active]
        )
        _, frontier = _select_top_k(unexpanded_scores, _EXPANDED_AT_ONCE, beam[active])
        expanded[active_rows, frontier] = True
        neighbours = np.sort(adjacency[frontier].reshape(len(active), -1), axis=1)
        skip_mask = _duplicate_mask(neighbours) | visited[active_rows, neighbours]
        visited[active_rows, neighbours] = True
        new_nodes = np.sort(np.where(skip_mask, -1, neighbours), axis=1)[
            :, skip_mask.sum(axis=1).min() :
        ]
        new_scores = np.where(
            new_nodes < 0, -np.inf, shard.products(probes[active], new_nodes)
        )
        merged = np.hstack([scores[active], new_scores]), np.hstack(
            [beam[active], new_nodes]
        )
        scores[active], beam[active] = _select_top_k(
            merged[0], beam.shape[1], merged[1]
        )
    return beam
