"""Candidate generation for set similarity joins, using recursively split inverted lists and exact overlap bounds.

Values that occur in exactly the same sets, such as the shingles of a template paragraph, are merged into one
weighted **passage**. All sets sort their passages in the same global order. Each inverted list is keyed by a
sequence of passages and covers the pairs whose common passages start with that prefix. Their overlap is bounded
by the prefix plus the passages after it, so a set is added only to lists where that bound meets the threshold.

Pages that share a template produce long lists even though few are near-duplicates. These lists are split
on the next common passage for as long as that reduces the cost. Splitting does not affect recall: a pair
that meets the threshold always remains together in some list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.operators.relational import (
    lookup,
    build_membership_filter,
    hint_no_broadcast,
)
from claimsieve.sources.staging import materialize

# Try a split when a list exceeds this many pairs per expected child entry, and keep it only if at most
# this fraction of the work remains. The work therefore decreases geometrically with each split.
_PAIRS_PER_BRANCH = 2
_MAX_REMAINING_WORK_RATIO = 0.75

_MEMBER_COLUMNS = ("set_id", "doc_id", "group_id", "n_shingles")


def build_candidate_lists(
    sets: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Build inverted lists so that any cross-group pair with Jaccard similarity of at least `percent` shares a list.

    `sets` has `doc_id`, `n_shingles`, `fingerprint` and the full set of values in `sketch`, with no duplicate
    sets per id. `groups` has `doc_id` and `group_id`. Returns `value` (the list key), `doc_id`,
    `group_id`, `n_shingles`, and `reach` (the maximum size of a set it can match in that list).
    """
    sets = sets.withColumn("set_id", F.xxhash64("doc_id", "fingerprint"))
    members = sets.join(hint_no_broadcast(groups), "doc_id").select(*_MEMBER_COLUMNS)
    passages = materialize(
        _find_shared_passages(sets).join(hint_no_broadcast(members), "set_id"),
        "passages",
    )
    initial_entries = passages.selectExpr(
        *_MEMBER_COLUMNS, "passage AS value", "weight AS matched", "rest", "n_later"
    )
    entries, finalized = (
        _with_pair_counts(_prune_by_overlap_bound(initial_entries, percent), percent),
        [],
    )
    while not (long_lists := entries.where("is_long")).isEmpty():
        child_entries = _with_pair_counts(
            _split(long_lists, passages, percent), percent
        )
        work_ratios = child_entries.groupBy("parent").agg(
            F.expr("sum((1 + pairs / members) / parent_pairs) AS share")
        )
        rejected_splits = materialize(
            work_ratios.where(F.col("share") > _MAX_REMAINING_WORK_RATIO).select(
                "parent"
            ),
            "futile-splits",
        )
        unsplit = lookup(
            long_lists,
            rejected_splits.withColumnRenamed("parent", "value"),
            "value",
            "left_semi",
        )
        finalized += [entries.where("NOT is_long"), unsplit]
        entries = lookup(child_entries, rejected_splits, "parent", "left_anti")
    candidate_lists = [
        df.select("value", "doc_id", "group_id", "n_shingles", "reach")
        for df in (*finalized, entries)
    ]
    return reduce(DataFrame.union, candidate_lists)


def _find_shared_passages(sets: DataFrame) -> DataFrame:
    """Return each set's shared passages with `weight`, and the count (`n_later`) and weight (`rest`) of later ones.

    Passages with the lowest frequency-to-weight ratio sort first: their lists are short, and a match can miss few.
    """
    set_values = sets.select("set_id", F.explode("sketch").alias("value"))
    value_stats = set_values.groupBy("value").agg(
        F.count("*").alias("holders"), F.bit_xor("set_id").alias("passage")
    )
    suffix_window = Window.partitionBy("set_id").orderBy(
        F.expr("holders / weight").desc(), F.desc("passage")
    )
    return (
        lookup(set_values, value_stats.where("holders > 1"), "value", "inner")
        .groupBy("set_id", "passage", "holders")
        .agg(F.count("*").alias("weight"))
        .withColumn("rest", F.sum("weight").over(suffix_window) - F.col("weight"))
        .withColumn("n_later", F.row_number().over(suffix_window) - 1)
    )


def _prune_by_overlap_bound(entries: DataFrame, percent: int) -> DataFrame:
    max_match_size = F.expr(
        f"{100 + percent}L * (matched + rest) DIV {percent} - n_shingles"
    )
    return entries.where(
        f"100L * (matched + rest) >= {percent} * n_shingles"
    ).withColumn("reach", max_match_size)


def _with_pair_counts(entries: DataFrame, percent: int) -> DataFrame:
    """Materialize the entries that can still match, with their list's size (`members`) and cross-group `pairs`.

    A split adds one branch per passage that an entry could miss and still match the list's smallest set.
    """
    overlap_ratio = percent / (100 + percent)
    density = F.expr("n_later / greatest(rest, 1)")
    branches = 1 + density * (
        F.col("matched") + F.col("rest") - overlap_ratio * F.col("n_shingles")
    )
    aggregates = [
        F.min("smallest").alias("smallest"),
        *[F.sum(name).alias(name) for name in ("branches", "density")],
    ]
    expected_entries = F.greatest(
        "members",
        F.col("branches") - overlap_ratio * F.col("smallest") * F.col("density"),
    )
    list_stats = (
        entries.withColumns(
            {"smallest": F.col("n_shingles"), "branches": branches, "density": density}
        )
        .groupBy("value", "group_id")
        .agg(F.expr("double(count(*)) AS n"), *aggregates)
        .groupBy("value")
        .agg(
            F.expr("sum(n) AS members"),
            F.expr("(sum(n) * sum(n) - sum(n * n)) / 2 AS pairs"),
            F.expr("max(struct(n, group_id)).group_id AS largest_group"),
            *aggregates,
        )
        .where("pairs > 0")
        .withColumn("is_long", F.col("pairs") > _PAIRS_PER_BRANCH * expected_entries)
        .drop("branches", "density")
    )
    return materialize(
        lookup(entries, hint_no_broadcast(list_stats), "value", "inner").where(
            "reach >= smallest"
        ),
        "lists",
    )


def _split(entries: DataFrame, passages: DataFrame, percent: int) -> DataFrame:
    """Split lists into child lists, keeping each list's largest group only in children that contain another group.

    A single-group child list has no pairs, and a large cluster of near-duplicates would create many of them.
    """
    other_branches = materialize(
        _expand_branches(entries.where("group_id != largest_group"), passages, percent),
        "branches",
    )
    largest_group_branches = _expand_branches(
        entries.where("group_id = largest_group"), passages, percent
    )
    return other_branches.unionByName(
        largest_group_branches.where(build_membership_filter(other_branches, "value"))
    )


def _expand_branches(
    entries: DataFrame, passages: DataFrame, percent: int
) -> DataFrame:
    """Expand each entry into one row per possible next common passage, plus a terminal row for no further overlap."""
    parents = entries.selectExpr(
        *_MEMBER_COLUMNS,
        "value AS parent",
        "pairs AS parent_pairs",
        "smallest",
        "matched",
        "n_later AS n_open",
    )
    next_passages = hint_no_broadcast(
        passages.select("set_id", "passage", "weight", "rest", "n_later")
    )
    terminal_entries = parents.withColumns(
        dict.fromkeys(("passage", "weight", "rest", "n_later"), F.lit(0))
    )
    children = (
        parents.join(next_passages, "set_id")
        .where("n_later < n_open")
        .unionByName(terminal_entries)
    )
    children = children.withColumns(
        {
            "value": F.xxhash64("parent", "passage"),
            "matched": F.expr("matched + weight"),
        }
    )
    return (
        _prune_by_overlap_bound(children, percent)
        .where("reach >= smallest")
        .drop("smallest", "n_open", "passage", "weight")
    )
