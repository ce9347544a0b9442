"""Join strings to the LIKE patterns they match without a cross join.

A pattern's **mask** records the positions of its literal characters, counted from the start up to the first `%`
and from the end back to the last `%`. For example, `LTR____N01%K2` has the mask `xxx____xxx%xx`. The characters
at those positions form a join key, and each input string is exploded into one such key per mask. This is
efficient because many patterns share a small number of masks.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_MASKS = 256
_JOIN_KEY = ["_mask", "_literals"]


def escape_like(text: Column | str) -> Column:
    """Escape `text` so that it matches literally in a LIKE pattern."""
    return F.regexp_replace(text, r"[\\%_]", r"\\$0")


def pattern_join(
    df: DataFrame, patterns: DataFrame, text: str, pattern: str, on: Sequence[str] = ()
) -> DataFrame:
    """Join each row of `df` to every matching row of `patterns`, and also emit it once with null pattern columns.

    Rows match when the `text` column is LIKE the `pattern` column and the `on` columns are equal.
    """
    candidates = candidate_pairs(df, patterns, text, pattern, on)
    return candidates.where(F.isnull(pattern) | F.like(text, pattern))


def candidate_pairs(
    df: DataFrame, patterns: DataFrame, text: str, pattern: str, on: Sequence[str] = ()
) -> DataFrame:
    """Return the candidate pairs for `pattern_join`: those that match at every literal position in the mask.

    Only the most common masks are used in full; the rest are truncated to their literal prefix.
    A pattern with no literal at a fixed position, such as `%A%`, is a candidate for every string.
    """
    patterns = patterns.where(F.isnotnull(pattern)).withColumn(
        "_mask", _pattern_mask(pattern)
    )
    masks = [
        mask
        for mask, _ in patterns.groupBy("_mask")
        .count()
        .orderBy(F.desc("count"), "_mask")
        .take(_MAX_MASKS)
    ]
    if len(masks) == _MAX_MASKS:
        prefix = F.regexp_extract("_mask", "^x*", 0)
        patterns = patterns.withColumn(
            "_mask",
            F.when(F.col("_mask").isin(masks), F.col("_mask")).otherwise(prefix),
        )
        masks = [mask for (mask,) in patterns.select("_mask").distinct().collect()]

    # Index 0 of these arrays has no mask, so it produces the null-pattern row for each input row.
    def build_join_keys(column: str) -> Column:
        return F.expr(
            f"array({', '.join([column, *(_masked_chars_sql(column, mask) for mask in masks)])})"
        )

    keyed_patterns = (
        patterns.withColumn(
            "_mask",
            F.array_position(F.lit(masks).cast("array<string>"), F.col("_mask")).cast(
                "int"
            ),
        )
        .withColumn("_literals", F.regexp_replace(pattern, r"(?s)\\(.)", "$1"))
        .withColumn("_literals", F.get(build_join_keys("_literals"), "_mask"))
    )
    exploded_df = df.select("*", F.posexplode(build_join_keys(text)).alias(*_JOIN_KEY))
    pairs = exploded_df.join(keyed_patterns, [*on, *_JOIN_KEY], "left")
    return pairs.where(F.isnotnull(pattern) | (F.col("_mask") == 0)).drop(*_JOIN_KEY)


def _pattern_mask(pattern: str) -> Column:
    return F.regexp_replace(
        F.regexp_replace(pattern, r"(?s)\\.|[^_%]", "x"), "_*%(.*%)?_*", "%"
    )


def _masked_chars_sql(column: str, mask: str) -> str:
    """Build a SQL expression that extracts the characters of `column` at the literal positions in `mask`."""
    prefix, _, suffix = mask.partition("%")
    substring_exprs = [
        f"substring({column}, {offset + match.start()}, {len(match[0])})"
        for segment, offset in ((prefix, 1), (suffix, -len(suffix)))
        for match in re.finditer("x+", segment)
    ]
    return " || ".join(substring_exprs) or "''"
