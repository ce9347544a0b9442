"""Test the proportional fairness of the source mixing schedule."""

from collections import Counter, defaultdict
from heapq import heappop, heappush
from random import Random

import pytest

from claimsieve.llm import queries
from claimsieve.llm.mixing import (
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from tests.llm.corpus import add_conflicting_columns


def make_corpus_df(spark, rows: list[tuple]):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )


def make_weights_df(spark, weights: list[tuple]):
    return spark.createDataFrame(weights, "source string, weight double")


def compute_reference_schedule(quotas: dict[str, int]) -> list[tuple]:
    """Return (source, share, block, release, deadline, slot) rows of a sequential earliest-deadline-first schedule."""
    total = sum(quotas.values())
    jobs_by_release = defaultdict(list)
    ready_queue = []
    schedule = []
    for source, quota in quotas.items():
        for block in range(quota):
            jobs_by_release[block * total // quota].append(
                (-(-(block + 1) * total // quota), source, block)
            )
    for slot in range(total):
        for job in jobs_by_release[slot]:
            heappush(ready_queue, (*job, slot))
        deadline, source, block, release = heappop(ready_queue)
        schedule.append(
            (source, quotas[source] / total, block, release, deadline, slot)
        )
    return schedule


def compute_max_lag(mixture: list[str], shares: dict[str, float]) -> float:
    """Return the maximum deviation, in rows, of any source from its share over all prefixes of `mixture`."""
    source_counts, lags = Counter(), []
    for n_rows, source in enumerate(mixture, start=1):
        source_counts[source] += 1
        lags.append(
            max(
                abs(source_counts[name] - share * n_rows)
                for name, share in shares.items()
            )
        )
    return max(lags)


def compute_spark_schedule(
    spark, quotas: dict[str, int], extra_blocks: dict[str, int], **options
) -> list[tuple]:
    """Return Spark's schedule in the reference format, for sources weighted by `quotas` and padded with `extra_blocks`."""
    sources = (Counter(quotas) + Counter(extra_blocks)).elements()
    documents = make_corpus_df(
        spark, [(doc_id, source, "x") for doc_id, source in enumerate(sources)]
    )
    weights = make_weights_df(
        spark, [(source, float(quota)) for source, quota in quotas.items()]
    )
    mixture = (
        schedule_sources(documents, weights, **options)
        .where("selected")
        .orderBy("slot")
    )
    return [
        tuple(row)
        for row in mixture.select(
            "source", "share", "block", "release", "deadline", "slot"
        ).collect()
    ]


@pytest.mark.parametrize("cycle_slots", [64, 301, 4096])
def test_small_sources_get_full_quota_in_long_mixture(spark, cycle_slots):
    rng = Random(cycle_slots)
    quotas = {
        "hot": 3001,
        "warm": 997,
        **{f"small{i}": rng.randint(1, 40) for i in range(60)},
    }
    assert compute_spark_schedule(
        spark, quotas, {"hot": 500}, cycle_slots=cycle_slots
    ) == compute_reference_schedule(quotas)


@pytest.mark.parametrize("cycle_slots", [100, 4096])
def test_every_source_stays_within_one_block_of_its_share(spark, cycle_slots):
    weights = {"hot": 0.5, "a": 0.3, **{f"small{i}": 0.02 for i in range(10)}}
    sources = ["hot"] * 3000 + ["a"] * 300 + list(weights)[2:] * 40
    documents = make_corpus_df(
        spark, [(doc_id, source, "x") for doc_id, source in enumerate(sources)]
    )
    schedule = schedule_sources(
        documents,
        make_weights_df(spark, list(weights.items())),
        cycle_slots=cycle_slots,
    )
    rows = schedule.orderBy("slot").collect()
    mixture = [row for row in rows if row.selected]
    source_counts = Counter()
    assert len(rows) == len(sources) and [row.slot for row in mixture] == list(
        range(1000)
    )
    for row in mixture:
        ready_deadlines = [
            other.deadline for other in mixture[row.slot :] if other.release <= row.slot
        ]
        assert row.block == source_counts[
            row.source
        ] and row.release <= row.slot < row.deadline == min(ready_deadlines)
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[source] - share * (row.slot + 1)) < 1
            for source, share in weights.items()
        )


def test_lag_is_bounded_regardless_of_text_length_and_partitioning(spark):
    rng = Random(1)
    rows = [
        (doc_id, rng.choice("aabc"), "x" * rng.choice((1, 7, 400, 20_000)))
        for doc_id in range(600)
    ]
    documents = make_corpus_df(spark, rows)
    weights = make_weights_df(spark, [("a", 1.0), ("b", 1.0), ("c", 1.0)])
    mixture = mix_sources(documents, weights).collect()
    assert (
        compute_max_lag([row.source for row in mixture], dict.fromkeys("abc", 1 / 3))
        < 1
    )
    assert mix_sources(documents.repartition(3), weights).collect() == mixture


def test_many_small_sources_do_not_starve_large_source(spark):
    targets = {"large": 0.9, **{f"small{i}": 0.1 / 500 for i in range(500)}}
    sources = ["large"] * 6750 + list(targets)[1:] * 3
    documents = make_corpus_df(
        spark,
        [
            (doc_id, source, "x" * (doc_id % 90))
            for doc_id, source in enumerate(sources)
        ],
    )
    mixture = (
        schedule_sources(documents, make_weights_df(spark, list(targets.items())))
        .where("selected")
        .collect()
    )
    source_counts = Counter(row.source for row in mixture)
    assert len(mixture) == 7500 and all(
        abs(source_counts[source] - 7500 * target) < 1
        for source, target in targets.items()
    )
    for row in mixture:
        assert (row.target, row.share) == pytest.approx(
            (targets[row.source], source_counts[row.source] / 7500)
        )


def test_handles_nulls_duplicates_and_invalid_weights(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "a", ""),
        (2, "a", "x"),
        (3, "zero", "x"),
        (4, "unlisted", "x"),
    ]
    weights = [(None, 2.0), ("a", 1.0), ("a", 1.0), ("gone", 5.0)]
    weights += [("zero", 0.0), ("zero", None), ("zero", float("nan"))]
    documents = make_corpus_df(spark, rows)
    schedule = schedule_sources(documents, make_weights_df(spark, weights)).collect()
    assert sorted(row.slot for row in schedule if row.selected) == [0, 1, 2, 3]
    assert {(row.source, row.slot) for row in schedule if not row.selected} == {
        ("zero", None),
        ("unlisted", None),
    }
    mixed_df = mix_sources(documents, make_weights_df(spark, weights))
    assert mixed_df.columns == documents.columns
    assert [(row.source, row.slot) for row in mixed_df.collect()] == [
        (None, "mine"),
        ("a", "mine"),
    ] * 2


def test_temperature_weights_downsample_dominant_source_and_keep_smallest(spark):
    sources = ["hot"] * 900 + ["a"] * 100 + ["b"] * 100 + ["tiny"]
    documents = make_corpus_df(
        spark, [(doc_id, source, "x") for doc_id, source in enumerate(sources)]
    )
    mixed_df = mix_sources(documents, compute_temperature_weights(documents))
    sqrt_weighted_quota = round(1101 * 30 / (30 + 10 + 10 + 1))
    assert Counter(row.source for row in mixed_df.collect()) == {
        "hot": sqrt_weighted_quota,
        "a": 100,
        "b": 100,
        "tiny": 1,
    }


def test_empty_table(spark):
    documents = make_corpus_df(spark, [])
    assert (
        mix_sources(documents, compute_temperature_weights(documents)).collect() == []
    )


def test_shares_are_preserved_with_more_sources_than_slots(spark):
    sources = ["heavy"] * 300 + [f"light{i}" for i in range(100)]
    documents = make_corpus_df(
        spark, [(doc_id, source, "x") for doc_id, source in enumerate(sources)]
    )
    weights = make_weights_df(
        spark,
        [(source, 100.0 if source == "heavy" else 1.0) for source in set(sources)],
    )
    mixture = (
        schedule_sources(documents, weights, cycle_slots=1)
        .where("selected AND slot < 200")
        .orderBy("slot")
    )
    expected = [
        entry
        for light_source in sorted(sources[300:])
        for entry in (("heavy", 0.5), (light_source, 0.005))
    ]
    assert [(row.source, row.share) for row in mixture.collect()] == expected


def test_thousands_of_sources_are_mixed_by_weight_not_size(spark):
    quotas = {"hot": 500, **{f"site{i}": 1 + (i % 50 == 0) for i in range(4300)}}
    extra_blocks = {f"site{i}": 30 for i in range(1, 4300, 20)}
    assert compute_spark_schedule(
        spark, quotas, extra_blocks
    ) == compute_reference_schedule(quotas)


def test_query_schedules_all_documents_fairly_without_python_udfs(spark, sample_dir):
    schedule = queries.source_schedule(spark, sample_dir)
    rows = sorted(schedule.collect(), key=lambda row: row.slot)
    assert (
        len({row.slot for row in rows})
        == queries.read_table(spark, sample_dir, "documents").count()
    )
    assert (
        compute_max_lag(
            [row.source for row in rows if row.selected],
            {row.source: row.target for row in rows},
        )
        < 1
    )
    plan = schedule._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
