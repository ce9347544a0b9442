"""Finance overrides, represented as rows that mark schemes as held, waived or listed for a period.

Each entry has a `period`, an `action`, a `value`, and a `kind` that defines how the value matches scheme codes:

    code         exact match, which takes precedence over exceptions
    ending       suffix match
    pattern      SQL LIKE match
    exception    excludes a code from the suffix and pattern matches for the same action and period

Matching is case- and whitespace-sensitive. Duplicate entries have no effect.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.config import AuditRules, SchemeSelection
from claimsieve.functions.money import total
from claimsieve.operators.claims import SCHEME_KEY
from claimsieve.operators.patterns import escape_like, pattern_join
from claimsieve.operators.relational import hint_shuffle_hash, lookup, union_by_name

HOLD, WAIVE, LIST = "hold", "waive", "list"
KINDS = CODE, ENDING, PATTERN, EXCEPTION = "code", "ending", "pattern", "exception"
# Maps each action to the boolean column indicating whether it applies to a scheme.
FLAGS = {HOLD: "held", WAIVE: "waived", LIST: "listed"}

Entry = tuple[str, str, str, str]


def rules_to_entries(rules: AuditRules, periods: Iterable[str]) -> list[Entry]:
    """Convert the overrides in `rules` to entries for the given `periods`."""
    selections = {
        HOLD: rules.held_first_payouts,
        WAIVE: rules.waived_returns,
        LIST: rules.second_half_disallowed,
    }
    return [
        (period, action, kind, value)
        for period in periods
        for action, selection in selections.items()
        if selection.period in (None, period)
        for kind, values in (
            (CODE, selection.codes),
            (PATTERN, selection.patterns),
            (EXCEPTION, selection.exceptions),
        )
        for value in values
    ]


def is_valid_entry() -> Column:
    """Check that a row has a YYYYMM period, a known action and kind, and a non-empty, correctly escaped value."""
    has_valid_escapes = (F.col("kind") != PATTERN) | F.col("value").rlike(
        r"^([^\\]|\\[\\%_])*\z"
    )
    is_known_type = F.col("action").isin(*FLAGS) & F.col("kind").isin(*KINDS)
    is_valid_period = F.col("period").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")
    return (
        is_valid_period & is_known_type & (F.col("value") != "") & has_valid_escapes
    ).eqNullSafe(True)


def scheme_overrides(schemes: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the `held`, `waived` and `listed` flags for each distinct `period` and `scheme_code` in `schemes`."""
    prefix = F.when(F.col("kind") == ENDING, "%").otherwise("")
    like_pattern = F.when(F.col("kind") == PATTERN, F.col("value")).otherwise(
        F.concat(prefix, escape_like("value"))
    )
    patterns = entries.select("period", "action", "kind", like_pattern.alias("selects"))

    def action_applies(action: str) -> Column:
        def has_match(*kinds: str) -> Column:
            return (
                F.count_if((F.col("action") == action) & F.col("kind").isin(*kinds)) > 0
            )

        return has_match(CODE) | has_match(ENDING, PATTERN) & ~has_match(EXCEPTION)

    matches = pattern_join(
        schemes.select(SCHEME_KEY).distinct(),
        patterns,
        "scheme_code",
        "selects",
        on=["period"],
    )
    return matches.groupBy(SCHEME_KEY).agg(
        *[action_applies(action).alias(flag) for action, flag in FLAGS.items()]
    )


def with_override(
    rows: DataFrame, flag: str, selection: SchemeSelection, registered: DataFrame | None
) -> DataFrame:
    """Add the boolean column `flag`, true if the row's scheme matches `selection` or is flagged in `registered`.

    `registered`, if provided, is the output of `scheme_overrides`.
    """
    if registered is None:
        return rows.withColumn(flag, selection.matches())
    flagged_df = lookup(
        rows,
        hint_shuffle_hash(registered.where(flag).select(*SCHEME_KEY, flag)),
        SCHEME_KEY,
    )
    return flagged_df.withColumn(flag, F.isnotnull(flag) | selection.matches())


def override_effects(
    old_payouts: DataFrame, new_payouts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compare two versions of `scheme_payouts`, returning override flags and totals per period, cycle and scheme."""
    key = ["period", "cycle", "scheme_code"]
    amount_cols = ["old_payout", "payout", "old_disallowed", "disallowed"]
    renamed_df = old_payouts.withColumnsRenamed(
        {"payout": "old_payout", "disallowed": "old_disallowed"}
    )
    totals = (
        union_by_name(renamed_df, new_payouts)
        .groupBy(key)
        .agg(*map(total, amount_cols))
    )
    override_flags = hint_shuffle_hash(scheme_overrides(totals, entries))
    return totals.join(override_flags, SCHEME_KEY).select(
        *key, *FLAGS.values(), *amount_cols
    )
