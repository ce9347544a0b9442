"""Exact BM25 top-k search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Each query term's posting list is scanned sequentially in descending impact order. A document's partial score
is its lower bound. The upper bound adds the next impact of each posting list that may still contain it.
The scan stops once the bounds have converged for every top-k candidate.

Spark joins each shard's posting lists with each query block, then merges the per-shard top-k results.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.batches import counts_to_offsets, prepare_executors, concat_ranges
from claimsieve.llm.impact_index import DOC_TABLE_TERM, extract_terms
from claimsieve.operators.relational import lookup
from claimsieve.sources.staging import materialize


class Shard(NamedTuple):
    """Concatenated posting lists from one shard, and the minimum possible impact of each of its documents."""

    docs: np.ndarray
    impacts: np.ndarray
    least_impacts: np.ndarray


class TopKResult(NamedTuple):
    """A shard's top-k documents in rank order, their exact scores, and the number of postings read."""

    docs: np.ndarray
    scores: np.ndarray
    n_read: int


def search(
    index: DataFrame, queries: DataFrame, k: int, terms_per_block: int = 1 << 16
) -> DataFrame:
    """Return the top `k` documents in `index` for each query (item_id, text) as item_id, rank, doc_id, score.

    The score is the sum of weight times impact over the query's distinct terms. A term that occurs in df of
    the N documents has weight floor(1000 * ln((2N + 2) / (2df + 1))). Only positive scores are returned. Ranks are
    unique and 1-based, with ties broken by ascending id. Each task handles about `terms_per_block` query terms.

    Rows with the same `item_id` are merged into one query, and rows with a null `item_id` are dropped.
    Null or empty text matches nothing. Other columns are ignored.
    """
    if min(k, terms_per_block) < 1:
        raise ValueError("k and block_terms must be positive")
    prepare_executors(index.sparkSession)

    def search_shard(posting_lists: pa.Table) -> pa.Table:
        return _search_block(posting_lists, k)

    id_type = queries.select("item_id").schema[0].dataType.simpleString()
    posting_lists = lookup(
        index.drop("n_docs"),
        _build_weighted_query_blocks(index, queries, terms_per_block),
        "term",
        "inner",
    )
    shard_results = posting_lists.groupBy("shard", "block").applyInArrow(
        search_shard, f"item_id {id_type}, doc_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return shard_results.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


def find_top_k_documents(
    shard: Shard, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, k: int
) -> TopKResult:
    """Run NRA over the posting lists delimited by `starts` and `ends`, doubling the scan depth each iteration.

    Once a list's impacts drop below a document's minimum impact, the document cannot appear later in that
    list. Its score can therefore be finalized without scanning to the end.
    """
    min_impacts = shard.least_impacts
    lower_bounds = np.zeros(len(min_impacts), np.int64)
    is_candidate = np.ones(len(min_impacts), np.bool_)
    seen_docs = seen_lists = np.empty(0, np.int64)
    cursors = starts.copy()
    should_scan = np.ones(len(starts), np.bool_)
    depth = k
    while True:
        steps = np.minimum(ends - cursors, depth) * should_scan
        positions = concat_ranges(cursors, steps)
        list_indices = np.repeat(np.arange(len(steps)), steps)
        np.add.at(
            lower_bounds,
            shard.docs[positions],
            weights[list_indices] * shard.impacts[positions],
        )
        seen_docs = np.append(seen_docs, shard.docs[positions])
        seen_lists = np.append(seen_lists, list_indices)
        cursors, depth = cursors + steps, 2 * depth

        frontier = np.where(
            cursors < ends, shard.impacts[np.minimum(cursors, ends - 1)], 0
        )
        max_contributions = weights * frontier
        frontier_order = np.argsort(-frontier)
        candidates = np.flatnonzero(is_candidate)
        max_remaining = np.zeros_like(lower_bounds)
        n_eligible_lists = np.searchsorted(
            -frontier[frontier_order], -min_impacts[candidates], side="right"
        )
        max_remaining[candidates] = counts_to_offsets(
            max_contributions[frontier_order]
        )[n_eligible_lists]
        double_counted = is_candidate[seen_docs] & (
            frontier[seen_lists] >= min_impacts[seen_docs]
        )
        seen_docs = seen_docs[double_counted]
        seen_lists = seen_lists[double_counted]
        np.subtract.at(max_remaining, seen_docs, max_contributions[seen_lists])

        threshold = (
            np.partition(lower_bounds[candidates], -k)[-k]
            if len(candidates) >= k
            else 0
        )
        is_candidate &= lower_bounds + max_remaining >= max(threshold, 1)
        is_unresolved = is_candidate & (max_remaining > 0)
        if not is_unresolved.any():
            candidates = np.flatnonzero(is_candidate)
            top_docs = candidates[
                np.argsort(-lower_bounds[candidates], kind="stable")[:k]
            ]
            return TopKResult(
                top_docs, lower_bounds[top_docs], int((cursors - starts).sum())
            )
        should_scan = frontier >= min_impacts[is_unresolved].min()


def _build_weighted_query_blocks(
    index: DataFrame, queries: DataFrame, terms_per_block: int
) -> DataFrame:
    """Return one row per query `block` and `term`, with the term's IDF `weight` and the `item_ids` that use it.

    Every block also includes `DOC_TABLE_TERM`, so that it joins to each shard's document table.
    """
    query_terms = queries.where("item_id IS NOT NULL").select(
        "item_id", F.explode(extract_terms("text")).alias("term")
    )
    query_terms = materialize(query_terms.distinct(), "query-terms")
    blocks = (
        query_terms.union(
            query_terms.select("item_id", F.lit(DOC_TABLE_TERM)).distinct()
        )
        .groupBy(
            F.pmod(
                F.xxhash64("item_id"), query_terms.count() // terms_per_block + 1
            ).alias("block"),
            "term",
        )
        .agg(F.collect_list("item_id").alias("item_ids"))
    )
    blocks = materialize(blocks, "query-blocks")
    doc_frequencies = (
        lookup(index, blocks, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("df"))
    )
    doc_frequencies = materialize(doc_frequencies, "term-holders")
    n_documents = (
        doc_frequencies.where(F.col("term") == DOC_TABLE_TERM).select("df").scalar()
    )
    weight = F.floor(1000 * F.ln((2 * n_documents + 2) / (2 * F.col("df") + 1))).alias(
        "weight"
    )
    weighted = blocks.join(doc_frequencies.select("term", weight), "term")
    return materialize(
        weighted.where((F.col("weight") > 0) | (F.col("term") == DOC_TABLE_TERM)),
        "query-weights",
    )


def _search_block(rows: pa.Table, k: int) -> pa.Table:
    """Return one shard's top `k` documents for each query in a block."""
    is_doc_table = pc.field("term") == DOC_TABLE_TERM
    doc_table = rows.filter(is_doc_table)
    posting_lists = rows.filter(~is_doc_table)
    shard = Shard(
        _flatten_to_numpy(posting_lists["docs"]),
        _flatten_to_numpy(posting_lists["impacts"]),
        _flatten_to_numpy(doc_table["impacts"]),
    )
    offsets = counts_to_offsets(pc.list_value_length(posting_lists["docs"]).to_numpy())
    weights = posting_lists["weight"].to_numpy()
    item_ids = posting_lists["item_ids"].combine_chunks()
    query_terms = pa.table(
        {"item_id": item_ids.flatten(), "list": item_ids.value_parent_indices()}
    )
    queries = query_terms.group_by("item_id", use_threads=False).aggregate(
        [("list", "list")]
    )
    results = [
        find_top_k_documents(
            shard,
            offsets[list_indices],
            offsets[list_indices + 1],
            weights[list_indices],
            k,
        )
        for list_indices in queries["list_list"].to_numpy()
    ]
    empty = np.empty(0, np.int64)
    query_indices = np.repeat(
        np.arange(len(results)), [len(result.docs) for result in results]
    )
    return pa.table(
        {
            "item_id": queries["item_id"].take(query_indices),
            "doc_id": _flatten_to_numpy(doc_table["doc_ids"])[
                np.concatenate([empty, *(result.docs for result in results)])
            ],
            "score": np.concatenate([empty, *(result.scores for result in results)]),
        }
    )


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()
