"""Tests for joining strings to LIKE patterns."""

import random

import pytest
from pyspark.sql import functions as F

from claimsieve.operators import patterns
from claimsieve.sources.schemas import create_literal_df
from tests.builders import collect_rows


@pytest.mark.parametrize("max_masks", [3, 256])
def test_pattern_join_matches_naive_like_join(spark, monkeypatch, max_masks):
    monkeypatch.setattr(patterns, "_MAX_MASKS", max_masks)
    rng = random.Random(1)

    def make_random_df(alphabet: list[str], column: str):
        rows = [
            ("".join(rng.choices(alphabet, k=rng.randint(0, 5))),) for _ in range(300)
        ]
        return create_literal_df(spark, [*rows, (None,)], f"{column} string")

    texts = make_random_df([*"aaab😀_%\\\n"], "text")
    like_patterns = make_random_df([*"aab😀__%%\n", r"\_", r"\%", "\\\\"], "wanted")
    expected = texts.join(like_patterns, F.like("text", "wanted")).unionByName(
        texts, allowMissingColumns=True
    )
    assert collect_rows(
        patterns.pattern_join(texts, like_patterns, "text", "wanted")
    ) == collect_rows(expected)


@pytest.mark.parametrize("pattern", ["LTR____N%08d%%", "%%N%08d_K"])
def test_one_candidate_pair_per_code_regardless_of_wildcard_position(spark, pattern):
    codes = spark.range(20_000).select(
        F.format_string("LTR2401N%08d_K", "id").alias("code")
    )
    rules = spark.range(20_000).select(F.format_string(pattern, "id").alias("rule"))
    assert (
        patterns.candidate_pairs(codes, rules, "code", "rule").dropna().count()
        == 20_000
    )


def test_pattern_join_returns_unmatched_rows_when_patterns_are_empty(spark):
    texts = create_literal_df(spark, [("a",)], "text string")
    empty_patterns = create_literal_df(spark, [], "wanted string")
    assert collect_rows(
        patterns.pattern_join(texts, empty_patterns, "text", "wanted")
    ) == [("a", None)]
