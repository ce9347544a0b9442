"""Find master data gaps that should be resolved before a payout, along with the claimed amounts affected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.codes import is_site_code
from claimsieve.functions.dates import period_start
from claimsieve.functions.money import total
from claimsieve.operators.claims import SCHEME_KEY
from claimsieve.operators.relational import (
    flag_exists,
    hint_shuffle_hash,
    estimate_range_partitions,
)
from claimsieve.operators.release_rules import unmatched_codes
from claimsieve.operators.sheets import PRIMARY, SECONDARY, filter_by_sheet

# Maps each gap type to the SQL condition that detects it for a claimed scheme.
GAPS = {
    "no_rule": "unmatched",
    "no_master": "NOT in_master",
    "no_mapping": "NOT in_mapping",
    "no_approval": "running AND NOT approved",
}


def readiness_check(
    claims: DataFrame,
    resolved_rules: DataFrame,
    scheme_master: DataFrame,
    scheme_mapping: DataFrame,
    scheme_sheets: DataFrame,
) -> DataFrame:
    """Return one row per period, claimed scheme code and `gap`, with the total amount claimed.

    Approval is required only for active schemes. Approval gaps are also grouped by scheme name and end
    date so that the correct approval can be requested.
    """
    schemes = (
        claims.groupBy(*SCHEME_KEY, "scheme_name", "scheme_end")
        .agg(total("amount"))
        .withColumn("running", F.col("scheme_end") >= period_start())
        .transform(
            flag_exists, hint_shuffle_hash(scheme_master), ["scheme_code"], "in_master"
        )
        .transform(
            flag_exists,
            hint_shuffle_hash(scheme_mapping),
            ["scheme_code"],
            "in_mapping",
        )
        .transform(
            flag_exists,
            hint_shuffle_hash(unmatched_codes(resolved_rules)),
            SCHEME_KEY,
            "unmatched",
        )
        .transform(
            flag_exists,
            hint_shuffle_hash(filter_by_sheet(scheme_sheets, PRIMARY, SECONDARY)),
            SCHEME_KEY,
            "approved",
        )
    )
    gaps = F.array_compact(
        F.array(
            *[
                F.when(F.expr(condition), gap_type)
                for gap_type, condition in GAPS.items()
            ]
        )
    )
    return (
        schemes.withColumn("gap", F.explode(gaps))
        .groupBy(
            "period",
            "gap",
            "scheme_code",
            F.expr("IF(gap = 'no_approval', scheme_name, NULL) AS scheme_name"),
            F.expr("IF(gap = 'no_approval', scheme_end, NULL) AS scheme_end"),
            F.when(is_site_code("scheme_code"), "Sitecode")
            .otherwise("Normal")
            .alias("code_type"),
        )
        .agg(total("amount"))
    )


def gap_report(readiness: DataFrame, gap_type: str) -> DataFrame:
    """List the schemes with the given gap type by descending amount, for the team that owns that master data."""
    unused_cols = () if gap_type == "no_approval" else ("scheme_name", "scheme_end")
    schemes = readiness.where(F.col("gap") == gap_type).drop("gap", *unused_cols)
    sort_cols = (F.desc("amount"), *SCHEME_KEY)
    return schemes.repartitionByRange(
        estimate_range_partitions(schemes), *sort_cols
    ).sortWithinPartitions(*sort_cols)
