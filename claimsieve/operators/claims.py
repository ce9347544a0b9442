"""Validate the raw claim feed and consolidate it to one row per claim."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimsieve.functions.dates import to_period
from claimsieve.functions.money import MONEY_TYPE, total
from claimsieve.functions.text import is_blank
from claimsieve.operators.relational import flag_exists, hint_shuffle_hash, lookup

CLAIM_KEY = ["invoice_id", "scheme_code", "ship_date"]
# A claim is audited in its shipment period, and again in each period in which it has a return.
AUDIT_KEY = ["period", *CLAIM_KEY]
SCHEME_KEY = ["period", "scheme_code"]

_CLAIM_FIELDS = (
    "distributor_id",
    "branch_id",
    "retailer_id",
    "channel",
    "scheme_name",
    "scheme_start",
    "scheme_end",
)


def claim_window_spec(*extra_partition_cols: str) -> WindowSpec:
    """Return a window partitioned by audited claim. The high-cardinality invoice ID comes first to speed up sorting."""
    return Window.partitionBy(*CLAIM_KEY, "period", *extra_partition_cols)


def filter_keyed_rows(claim_rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null scheme code and ship date, and derive `period` from the ship date."""
    keyed_rows = claim_rows.where("scheme_code IS NOT NULL AND ship_date IS NOT NULL")
    return keyed_rows.withColumn("period", to_period("ship_date"))


def consolidate_claims(
    claim_rows: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Aggregate the feed to one claim per invoice, scheme and ship date.

    Exact duplicates are dropped and installment amounts are summed. Conflicts in other fields resolve
    to the minimum value, so the result is independent of input order. If `num_buckets` is set, the
    rows are shuffled only once, into that many partitions by `AUDIT_KEY`.
    """
    keyed_rows = filter_keyed_rows(claim_rows)
    return (
        (keyed_rows.repartition(num_buckets, *AUDIT_KEY) if num_buckets else keyed_rows)
        .distinct()
        .groupBy(*CLAIM_KEY, "period")
        .agg(
            *[F.expr(f"min({field}) AS {field}") for field in _CLAIM_FIELDS],
            total("amount", as_type=MONEY_TYPE),
            F.expr("min(received_at) AS received_at"),
            F.expr("count(*) AS row_count"),
        )
        .select(*AUDIT_KEY, *_CLAIM_FIELDS, "amount", "received_at", "row_count")
    )


def consolidate_claims_for_keys(claim_rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Consolidate only the claims matching `keys`, whose columns are part or all of the claim key."""
    return consolidate_claims(
        lookup(
            claim_rows, hint_shuffle_hash(keys.distinct()), keys.columns, "left_semi"
        )
    )


def validate_claims(
    claim_rows: DataFrame, branches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into accepted and rejected rows. Rejected rows list their failed checks in `problems`."""
    checks = {
        "no_scheme_code": is_blank("scheme_code"),
        "no_amount": F.isnull("amount"),
        "no_ship_date": F.isnull("ship_date"),
        "unknown_distributor": ~F.col("known_distributor"),
    }
    failed_checks = F.concat_ws(
        ",", *[F.when(failed, check_name) for check_name, failed in checks.items()]
    )
    validated = flag_exists(
        claim_rows, branches, ["distributor_id"], "known_distributor"
    ).select(*claim_rows.columns, failed_checks.alias("problems"))
    return validated.where("problems = ''").drop("problems"), validated.where(
        "problems != ''"
    )
