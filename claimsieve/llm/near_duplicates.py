"""Group near-duplicate documents using bottom-k MinHash sketches.

All shingles are hashed with one hash function, and a document's sketch is its k smallest values. An
inverted index maps each value to a posting list of the documents whose sketch contains it. Candidate
pairs from a list are filtered by the sketch of their union, then verified by exact Jaccard similarity.

These steps avoid generating all pairs in a posting list:

1. Deduplicate documents with identical shingle sets.
2. Apply prefix filtering: index each document only under its rarest values, using enough of them
   that a near duplicate must share at least one.
3. Compare each member of a list with the list's most representative member, its hub. This connects
   a cluster of near duplicates with one comparison per document.
4. Where members of a list remain in different groups, replace their sketches with full shingle sets.
   The lists then give an exact bound on every overlap, and long lists are split further
   (`overlap_lists`). Only cross-group pairs that satisfy the bound are compared. This finds the
   matches that do not go through a hub.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.batches import Columns, select_texts_with_id, map_slices
from claimsieve.llm.components import connected_components
from claimsieve.llm.overlap_lists import build_candidate_lists
from claimsieve.llm.words import NON_WHITESPACE_TABLE, TokenizedTexts
from claimsieve.operators.relational import lookup
from claimsieve.sources.staging import materialize, materialize_result

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>"


@dataclass(frozen=True)
class SimilaritySettings:
    """What makes two documents near duplicates, and how they are sought.

    A pair is verified unless its estimate lies more than `deviations` standard deviations below
    `percent`. With the defaults, about one in ten million pairs at the very threshold does.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    deviations: float = 5.5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"Sizes must be positive and percent within 1 to 100: {self}"
            )

    def least_overlap(self, sample_size: Column, n_shingles: Column) -> Column:
        """Return how many of a union sketch's `sample_size` values a document must share with a near duplicate."""
        threshold = self.percent / 100
        unsampled_fraction = F.greatest(
            F.lit(0), 1 - self.sketch_size * threshold / n_shingles
        )
        stddev = F.sqrt(
            self.sketch_size * threshold * (1 - threshold) * unsampled_fraction
        )
        return sample_size * self.percent / 100 - self.deviations * stddev


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its group) and `kept`.

    The full text is tokenized on ASCII whitespace, with ASCII letters lowercased. A text shorter than
    a shingle counts as one shingle. A text that is null or has no words has no shingles and matches nothing.
    Rows without an id are dropped. Rows that share an id are treated as one document, which can match on
    any of its texts. Other columns are ignored. Empty input returns an empty result.
    """
    build = partial(_groups, select_texts_with_id(documents), similarity)
    return materialize_result(documents.sparkSession, build, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row with the smallest `doc_id` from each group found by `find_near_duplicate_groups`."""
    kept_ids = (
        find_near_duplicate_groups(documents, similarity).where("kept").select("doc_id")
    )
    return documents.join(
        kept_ids, documents.doc_id == kept_ids.doc_id, "left_semi"
    ).dropDuplicates(["doc_id"])


def _groups(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    compute_sketches = partial(
        _sketch, width=similarity.shingle_words, size=similarity.sketch_size
    )
    sketches = materialize(
        map_slices(texts, compute_sketches, _SKETCH_SCHEMA), "sketches"
    )
    distinct_sets = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")),
        "distinct-sets",
    )

    hub_edges = materialize(_build_hub_edges(distinct_sets, similarity), "spokes")
    candidates = distinct_sets.drop("fingerprint").join(
        hub_edges, "doc_id", "left_semi"
    )
    candidates = materialize(candidates.join(texts, "doc_id"), "suspects")
    hub_pairs = hub_edges.where("doc_id != hub").select(
        "doc_id", F.col("hub").alias("other_doc_id")
    )
    groups = connected_components(_linked(hub_pairs, candidates, similarity))

    unresolved = materialize(_find_unresolved_documents(hub_edges, groups), "unsettled")
    remaining_pairs = _find_cross_group_pairs(unresolved, candidates, similarity)
    merged = connected_components(
        _linked(remaining_pairs, candidates, similarity).select(
            "group_id", "other_group_id"
        )
    )

    canonical = lookup(
        sketches,
        distinct_sets.select("fingerprint", F.col("doc_id").alias("first_copy")),
        "fingerprint",
    )
    members = canonical.selectExpr(
        "doc_id", "n_shingles", "coalesce(first_copy, doc_id) AS group_id"
    )
    return (
        _map_groups_to_roots(_map_groups_to_roots(members, groups), merged)
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min("group_id").alias("component_id"),
        )
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def _sketch(batch: pa.RecordBatch, width: int, size: int | None) -> Columns:
    """Compute each text's distinct shingle count, shingle set fingerprint and `size` smallest hashes."""
    words = TokenizedTexts(pc.ascii_lower(batch["text"]), NON_WHITESPACE_TABLE)
    widths = np.minimum(words.counts, width)
    hashes_by_width = {
        shingle_width: words.run_hashes(shingle_width)
        for shingle_width in np.unique(widths)
    }
    shingle_sets = []
    for start, n_words, shingle_width in zip(words.firsts, words.counts, widths):
        hashes = np.sort(
            hashes_by_width[shingle_width][
                start : start + min(n_words, n_words - shingle_width + 1)
            ]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": [len(hashes) for hashes in shingle_sets],
        "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
        "sketch": [hashes[:size] for hashes in shingle_sets],
    }


def _build_inverted_index(sketches: DataFrame) -> DataFrame:
    """Return one row per document and sketch value, for values shared with at least one other document.

    Values are ordered by ascending document frequency. `remaining` counts the document's values from the
    current one onward, which bounds its overlap with any document that shares no rarer value.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    doc_freqs = (
        postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    freq_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("value")
    )
    return lookup(postings, doc_freqs, "value", "inner").withColumn(
        "remaining", F.row_number().over(freq_window)
    )


def _build_hub_edges(sketches: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Pair each document with the `hub` of every posting list it shares with another document.

    `crowded` is true if any list that produced the edge has more than two members.
    """
    size = F.least("n_shingles", F.lit(similarity.sketch_size))
    postings = (
        _build_inverted_index(sketches)
        .withColumn(
            "oddness", size / F.sum("holders").over(Window.partitionBy("doc_id"))
        )
        .where(
            F.col("remaining") >= similarity.least_overlap(size, F.col("n_shingles"))
        )
    )
    postings = materialize(
        postings.select("value", "doc_id", "oddness"), "list-entries"
    )
    hubs = postings.groupBy("value").agg(
        F.min(F.struct("oddness", "doc_id")).doc_id.alias("hub"),
        F.count("*").alias("members"),
    )
    hub_edges = lookup(postings, hubs.where("members > 1"), "value", "inner")
    return hub_edges.groupBy("doc_id", "hub").agg(
        (F.max("members") > 2).alias("crowded")
    )


def _find_unresolved_documents(hub_edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return `doc_id` and `group_id` for the members of a hub's `crowded` lists if they span multiple groups."""
    members = _map_groups_to_roots(
        hub_edges.where("crowded").withColumn("group_id", F.col("doc_id")), groups
    )
    split_hubs = (
        members.groupBy("hub")
        .agg((F.min("group_id") < F.max("group_id")).alias("divided"))
        .where("divided")
    )
    return (
        lookup(members, split_hubs, "hub", "left_semi")
        .select("doc_id", "group_id")
        .distinct()
    )


def _find_cross_group_pairs(
    unresolved: DataFrame, suspects: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return all pairs of unresolved documents from different groups that could still meet the threshold.

    `reach` is the size of the largest document that a document's remaining values could match. Each
    posting list is bucketed by group and size. The larger document of a pair probes these buckets, so
    it skips its own group in one step, regardless of how many members the group has.
    """
    texts = suspects.join(unresolved, "doc_id", "left_semi").select("doc_id", "text")
    shingle_sets = map_slices(
        texts,
        partial(_sketch, width=similarity.shingle_words, size=None),
        _SKETCH_SCHEMA,
    )
    shingle_sets = materialize(
        shingle_sets.dropDuplicates(["doc_id", "fingerprint"]), "whole-sets"
    )
    postings = build_candidate_lists(shingle_sets, unresolved, similarity.percent)

    bucket_keys = ["value", "other_group_id", "other_n_shingles"]
    smaller_docs = _with_other_prefix(
        postings.where("reach >= n_shingles")
    ).withColumnRenamed("other_value", "value")
    buckets = smaller_docs.groupBy(bucket_keys).agg(
        F.max("other_reach").alias("cell_reach")
    )
    probes = lookup(postings, buckets, "value", "inner").where(
        "group_id != other_group_id AND other_n_shingles <= least(n_shingles, reach) AND n_shingles <= cell_reach"
    )
    return (
        probes.where("other_n_shingles < n_shingles OR other_group_id < group_id")
        .join(smaller_docs, bucket_keys)
        .where("n_shingles <= other_reach")
        .select("doc_id", "other_doc_id", "group_id", "other_group_id")
        .distinct()
    )


def _linked(
    pairs: DataFrame, suspects: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Filter `pairs` by the similarity estimated from their union sketch, then by exact Jaccard similarity."""

    def join_both_sides(df: DataFrame, *columns: str) -> DataFrame:
        docs = suspects.select("doc_id", *columns)
        return df.join(docs, "doc_id").join(_with_other_prefix(docs), "other_doc_id")

    union_sketch = F.slice(
        F.sort_array(F.array_union("sketch", "other_sketch")), 1, similarity.sketch_size
    )
    overlap = F.size(
        F.array_intersect(F.array_intersect("sketch", "other_sketch"), union_sketch)
    )
    min_overlap = similarity.least_overlap(
        F.size(union_sketch), F.least("n_shingles", "other_n_shingles")
    )
    likely_pairs = (
        join_both_sides(pairs, "n_shingles", "sketch")
        .where(overlap >= min_overlap)
        .select(*pairs.columns)
    )
    schema = ", ".join(f"{name} long" for name in pairs.columns)
    return map_slices(
        join_both_sides(likely_pairs, "text"),
        partial(_verify_pairs, similarity=similarity),
        schema,
    )


def _verify_pairs(pairs: pa.RecordBatch, similarity: SimilaritySettings) -> Columns:
    """Keep the pairs whose exact Jaccard similarity, computed on unhashed shingles, meets the threshold."""

    @lru_cache(maxsize=4)
    def get_shingles(text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(similarity.shingle_words, len(words)))
                )
            )
        )

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)

    text_pairs = zip(pairs["text"].to_pylist(), pairs["other_text"].to_pylist())
    matches = pairs.filter(
        pa.array(
            [is_similar(get_shingles(a), get_shingles(b)) for a, b in text_pairs],
            pa.bool_(),
        )
    )
    return dict(zip(matches.column_names, matches.columns))


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])


def _map_groups_to_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `group_id` with the root of its connected component."""
    with_roots = lookup(
        df, components.withColumnRenamed("node", "group_id"), "group_id"
    )
    return with_roots.withColumn("group_id", F.coalesce("root", "group_id")).drop(
        "root"
    )
