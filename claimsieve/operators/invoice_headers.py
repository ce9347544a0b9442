"""Invoice headers: billing lines aggregated by invoice and retailer across all dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.money import total

HEADER_KEY = ["invoice_id", "retailer_id"]
# Hash of the header key. Stored headers are bucketed by it because, unlike `retailer_id`, it is never null.
KEY_HASH = "key_hash"

_SUM_COLUMNS = ("gross", "tax", "net")


def key_hash() -> Column:
    """Compute the `KEY_HASH` column from the invoice and retailer IDs."""
    return F.xxhash64(*HEADER_KEY).alias(KEY_HASH)


def invoice_days(invoice_lines: DataFrame) -> DataFrame:
    """Aggregate lines into partial headers per period and invoice date. Most invoices produce only one."""
    daily_headers = invoice_lines.groupBy("period", *HEADER_KEY, "invoice_date").agg(
        F.expr("min(channel) AS channel"),
        F.expr("min(txn_customer_type) AS sub_channel"),
        F.expr("count(*) AS line_count"),
        *map(total, _SUM_COLUMNS),
    )
    return daily_headers.select(key_hash(), "*")


def merge_daily_headers(daily_headers: DataFrame) -> DataFrame:
    """Return one header per invoice and retailer, with each field's minimum, the period range and the totals."""
    return daily_headers.groupBy(KEY_HASH, *HEADER_KEY).agg(
        *[
            F.min(field).alias(field)
            for field in ("invoice_date", "channel", "sub_channel")
        ],
        F.expr("min(period) AS first_period"),
        F.expr("max(period) AS last_period"),
        F.expr("sum(line_count) AS line_count"),
        *map(total, _SUM_COLUMNS),
    )


def filter_by_key_hash(stored_headers: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter stored daily or merged headers to those whose `KEY_HASH` appears in `keys_df`.

    Each task builds a hash table of its bucket's keys, so the stored rows are streamed without a shuffle or sort.
    """
    return stored_headers.join(
        keys_df.select(KEY_HASH).hint("shuffle_hash"), KEY_HASH, "left_semi"
    )
