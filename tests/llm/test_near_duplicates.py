"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from claimsieve.llm import near_duplicates, overlap_lists, queries
from claimsieve.llm.components import connected_components
from claimsieve.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from claimsieve.llm.overlap_lists import build_candidate_lists
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    words,
)


def compute_reference_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and 4 * (n_shared := len(a & b)) >= 3 * (len(a) + len(b) - n_shared):
            low, high = sorted((group_ids[id_a], group_ids[id_b]))
            group_ids = {
                doc_id: low if root == high else root
                for doc_id, root in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in group_ids.items()
    )


def test_groups_match_reference_for_clusters_chains_shared_passages_and_edge_cases(
    spark,
):
    rng = Random(1)
    base = words(rng, 150)
    passage = words(rng, 60)
    edit_chain = [words(rng, 200)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 5))
    texts = [apply_random_edits(rng, base, rng.randint(0, 9)) for _ in range(150)]
    texts += [passage + words(rng, rng.randint(0, 40)) for _ in range(60)]
    texts += edit_chain + [
        words(rng, rng.randint(1, 9), vocabulary=2) for _ in range(80)
    ]
    texts = (
        [" ".join(tokens) for tokens in texts]
        + EDGE_CASE_TEXTS * 2
        + ["One  TWO\nthree", "one two three", "É", "é"]
    )
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert sorted(groups_df.collect()) == compute_reference_groups(
        dict(enumerate(texts))
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = Random(2), []
    for n_shared in [300] * 40 + [299] * 40:
        tokens = words(rng, 404)
        texts += [" ".join(tokens), " ".join(tokens[: n_shared + 4])]
    rows_by_id = collect_by_id(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    )
    assert [rows_by_id[doc_id].kept for doc_id in range(1, 160, 2)] == [False] * 40 + [
        True
    ] * 40


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = Random(3)
    pair_counts = []
    original_linked = near_duplicates._linked
    base = words(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 4))) for _ in range(3000)
    ]

    def linked_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_linked(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_linked", linked_spy)
    assert (
        find_near_duplicate_groups(make_documents_df(spark, texts))
        .where("kept")
        .count()
        == 1
    )
    assert sum(pair_counts) < 5 * len(texts)


def generate_templated_pages(count: int) -> list[str]:
    """Generate pages of twelve paragraphs, each chosen from four variants."""
    rng = Random(5)
    paragraph_variants = [
        [" ".join(words(rng, 30)) for _ in range(4)] for _ in range(12)
    ]
    return [" ".join(map(rng.choice, paragraph_variants)) for _ in range(count)]


def test_candidate_pairs_scale_near_linearly_for_templated_pages(spark, monkeypatch):
    pair_counts = []
    original_linked = near_duplicates._linked

    def linked_spy(pairs, *args):
        pair_counts[-1] += pairs.count()
        return original_linked(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_linked", linked_spy)
    for count in (2000, 500):
        pair_counts.append(0)
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, generate_templated_pages(count))
        )
    assert sorted(groups_df.collect()) == compute_reference_groups(
        dict(enumerate(generate_templated_pages(500)))
    )
    assert pair_counts[0] < min(6 * pair_counts[1], 30 * 2000)


def test_split_candidate_lists_cover_all_similar_pairs(spark):
    rng = Random(6)
    slots = [
        [range(start, start + rng.randint(0, 12)) for start in (slot, slot + 20)]
        for slot in range(0, 500, 50)
    ]
    shingle_sets = [
        {value for slot in slots for value in rng.choice(slot)} for _ in range(400)
    ]
    rows = [
        (doc_id, len(values), b"", sorted(values))
        for doc_id, values in enumerate(shingle_sets)
    ]
    sketches_df = spark.createDataFrame(
        rows, "doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
    )
    candidate_lists = {}
    for entry in build_candidate_lists(
        sketches_df, sketches_df.selectExpr("doc_id", "doc_id AS group_id"), 75
    ).collect():
        candidate_lists.setdefault(entry.value, []).append(entry)
    pairs = (
        pair
        for members in candidate_lists.values()
        for pair in combinations(sorted(members), 2)
    )
    candidate_pairs = {
        (a.doc_id, b.doc_id)
        for a, b in pairs
        if a.n_shingles <= b.reach and b.n_shingles <= a.reach
    }
    similar_pairs = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    }
    assert (
        len(candidate_lists) > 2 * len(slots)
        and len(similar_pairs) > 500
        and similar_pairs <= candidate_pairs
    )


@pytest.mark.parametrize("strays", [0, 3])
def test_large_cluster_is_split_only_where_it_overlaps_another_group(
    spark, monkeypatch, strays
):
    rng = Random(7)
    split_row_counts = []
    original_split = overlap_lists._split
    # Two clusters share a header. `strays` counts near-duplicates of the larger cluster not yet merged into its group.
    bodies = [range(100, 200)] * 400 + [range(300, 400)] * 100
    shingle_sets = [{*range(10), *rng.sample(body, 97)} for body in bodies]
    rows = [
        (doc_id, len(values), b"", sorted(values))
        for doc_id, values in enumerate(shingle_sets)
    ]
    sketches_df = spark.createDataFrame(
        rows, "doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
    )
    groups_df = sketches_df.selectExpr(
        "doc_id", f"IF(doc_id < 400, least(doc_id, {strays}), 400) AS group_id"
    )

    def split_spy(*args):
        split_df = original_split(*args)
        split_row_counts.append(split_df.where(split_df.group_id == strays).count())
        return split_df

    monkeypatch.setattr(overlap_lists, "_split", split_spy)
    list_keys_by_doc = {doc_id: set() for doc_id in range(len(shingle_sets))}
    for entry in (
        build_candidate_lists(sketches_df, groups_df, 75)
        .where("reach >= n_shingles")
        .collect()
    ):
        list_keys_by_doc[entry.doc_id].add(entry.value)
    assert all(
        list_keys_by_doc[unmerged_id] & list_keys_by_doc[member_id]
        for unmerged_id in range(strays)
        for member_id in range(400)
    )
    assert split_row_counts and (strays or sum(split_row_counts) < 400)


def test_drops_duplicate_and_null_ids_and_preserves_input_columns(spark):
    documents_df = make_documents_df(
        spark,
        [(7, "a b c"), (7, "a b c"), (9, "A B C"), (None, "d"), (-1, None), (-1, None)],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row.doc_id, row.kept) for row in deduplicated_df.collect()) == [
        (-1, "mine"),
        (7, "mine"),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        SimilaritySettings(percent=0)


def test_connected_components_of_shuffled_path(spark):
    nodes = Random(4).sample(range(-50, 250), 300)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (900, 901), (901, 900), (950, 950)], "a long, b long"
    )
    assert dict(connected_components(edges_df).collect()) == {
        **dict.fromkeys(range(-49, 250), -50),
        901: 900,
    }


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        queries.near_duplicate_groups(spark, sample_dir).collect()
    ) == compute_reference_groups(texts)
