"""Transformations for the two sales feeds: invoice lines from billing, and document lines, which include returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.codes import is_return_document
from claimsieve.functions.money import MONEY_TYPE, goods_totals
from claimsieve.functions.text import folded
from claimsieve.operators.relational import lookup, hint_no_broadcast, union_by_name
from claimsieve.run_window import RunWindow
from claimsieve.sources.buckets import compute_bucket_count

DOCUMENT_KEY = ["invoice_id", "ship_date", "retailer_id"]
SALE_KEY = ["product", "invoice_id", "month"]
_GOODS_KEY = ["invoice_id", "invoice_date", "retailer_id", "product_id"]


def with_product_levels(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the `category`, `brand` and `brandform` of each line's product."""
    return lines.join(
        products.select("product_id", "category", "brand", "brandform"),
        "product_id",
        "left",
    )


def enrich_invoice_lines(
    invoice_lines: DataFrame, document_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the full product hierarchy to each invoice line without duplicating rows."""
    hierarchy = ("product_id", "category", "brand", "brandform", "sub_brandform")
    return (
        lookup(
            _with_sale_key(invoice_lines), _get_sub_brandforms(document_lines), SALE_KEY
        )
        .transform(with_product_levels, products)
        .select(
            "invoice_id",
            "invoice_date",
            "retailer_id",
            *hierarchy,
            "qty",
            "gross",
            "tax",
            "net",
        )
    )


def invoiced_goods(
    invoice_lines: DataFrame,
    document_lines: DataFrame,
    window: RunWindow,
    buckets: int | None = None,
) -> DataFrame:
    """Aggregate the billing feed to one row per invoice and product, keyed for joining to claims.

    `early_sub_brandform` is the `sub_brandform` as of mid-month, used by `first_half_goods`. It is not
    part of the grouping key, so it is pruned from the shuffles when unused.
    Lines are aggregated in `buckets` partitions by `DOCUMENT_KEY`, co-partitioned with the claims. The join of
    the two feeds uses the same partition count, so the data per task does not grow with feed size.
    """
    buckets = buckets or compute_bucket_count(invoice_lines.sparkSession)
    mid_month_agg = F.min(
        F.when(window.in_first_half("invoice_date"), folded("sub_brandform"))
    ).alias("early_sub_brandform")
    sub_brandforms = _get_sub_brandforms(
        document_lines, mid_month_agg, buckets=buckets
    ).withColumnRenamed("invoice_id", "document_id")
    join_condition = "trim(product_id) = product AND invoice_id = document_id AND trunc(invoice_date, 'month') = month"
    return (
        invoice_lines.select(*_GOODS_KEY, "qty", "gross", "net")
        .repartition(
            buckets,
            F.trim("product_id"),
            "invoice_id",
            F.trunc("invoice_date", "month"),
        )
        .join(sub_brandforms, F.expr(join_condition), "left")
        .withColumnRenamed("invoice_date", "ship_date")
        .repartition(buckets, *DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, "product_id", "sub_brandform")
        .agg(F.min("early_sub_brandform").alias("early_sub_brandform"), *goods_totals())
    )


def billed_goods(invoice_lines: DataFrame) -> DataFrame:
    """Aggregate billing lines by period, invoice and product."""
    return _with_sale_key(
        invoice_lines.groupBy("period", *_GOODS_KEY).agg(*goods_totals())
    )


def sale_forms(document_lines: DataFrame) -> DataFrame:
    """Return the minimum normalized `sub_brandform` in the document lines per period, sale and date."""
    grouped_sales = _to_sales_schema(document_lines).groupBy(
        "period", *SALE_KEY, "invoice_date"
    )
    return grouped_sales.agg(F.min(folded("sub_brandform")).alias("sub_brandform"))


def invoiced_goods_from_sums(
    goods: DataFrame, sub_brandforms: DataFrame, window: RunWindow
) -> DataFrame:
    """Build `invoiced_goods` from `billed_goods` and `sale_forms`, with no shuffle if both are bucketed by `SALE_KEY`."""
    mid_month_agg = F.min(
        F.when(window.in_first_half("invoice_date"), F.col("sub_brandform"))
    ).alias("early_sub_brandform")
    sub_brandforms = sub_brandforms.groupBy(SALE_KEY).agg(
        F.min("sub_brandform").alias("sub_brandform"), mid_month_agg
    )
    goods = goods.groupBy("product", "month", *_GOODS_KEY).agg(*goods_totals())
    return _join_sub_brandforms(goods, hint_no_broadcast(sub_brandforms))


def first_half_goods(goods: DataFrame, window: RunWindow) -> DataFrame:
    """Derive `invoiced_goods` for a mid-month run from the full-month result."""
    return goods.where(window.covers("ship_date")).withColumn(
        "sub_brandform", F.col("early_sub_brandform")
    )


def invoice_heads(invoice_lines: DataFrame) -> DataFrame:
    """Return distinct invoice-level attributes. Lines usually agree, so this yields about one row per invoice."""
    header_columns = (
        "invoice_id",
        "invoice_date",
        "retailer_id",
        "channel",
        "txn_customer_type",
        "customer_type",
    )
    return invoice_lines.select(*header_columns).distinct()


def document_heads(document_lines: DataFrame) -> DataFrame:
    """Return distinct document-level attributes from the document feed."""
    return document_lines.select(
        "document_id", "document_date", "sub_channel"
    ).distinct()


def get_return_invoice_pairs(document_lines: DataFrame) -> DataFrame:
    """Return distinct pairs of `return_id` and the original `invoice_id` it references."""
    linked_lines = document_lines.where("original_invoice_id != ''")
    return linked_lines.selectExpr(
        "document_id AS return_id", "original_invoice_id AS invoice_id"
    ).distinct()


def return_subchannels(
    claim_rows: DataFrame, invoice_lines: DataFrame, document_lines: DataFrame
) -> DataFrame:
    """Resolve each claimed return's `sub_channel`, falling back to one `inherited` from its original invoices."""
    returns = (
        claim_rows.where(is_return_document("invoice_id"))
        .selectExpr("invoice_id AS return_id")
        .distinct()
    )
    source_invoices = returns.selectExpr(
        "return_id", "return_id AS invoice_id", "true AS own"
    ).unionByName(
        get_return_invoice_pairs(document_lines).withColumn("own", F.lit(False))
    )
    invoice_subchannels = invoice_lines.groupBy("invoice_id").agg(
        F.min("txn_customer_type").alias("sub_channel")
    )
    return (
        lookup(source_invoices, invoice_subchannels, "invoice_id")
        .groupBy("return_id")
        .agg(
            F.expr("bool_or(own) AS claimed"),
            F.expr("min(sub_channel) FILTER (WHERE own) AS of_return"),
            F.expr("min(sub_channel) FILTER (WHERE NOT own) AS of_originals"),
        )
        .where("claimed")
        .selectExpr(
            "return_id",
            "coalesce(of_return, of_originals) AS sub_channel",
            "of_return IS NULL AND of_originals IS NOT NULL AS inherited",
        )
    )


def reconcile_line_feeds(
    invoice_lines: DataFrame, document_lines: DataFrame
) -> DataFrame:
    """Return document and product pairs that are missing from one feed or differ in quantity or gross value."""

    def normalize_feed(lines: DataFrame, feed: str) -> DataFrame:
        return lines.selectExpr(
            f"{feed}_id AS document_id",
            "coalesce(trim(product_id), '') AS product_id",
            f"coalesce(qty, 0) AS {feed}_qty",
            f"coalesce(gross, 0) AS {feed}_gross",
        )

    measure_types = {
        "invoice_qty": "bigint",
        "invoice_gross": MONEY_TYPE,
        "document_qty": "bigint",
        "document_gross": MONEY_TYPE,
    }
    status_sql = """CASE WHEN document_qty IS NULL THEN 'invoice_only'
        WHEN invoice_qty IS NULL THEN 'document_only'
        WHEN invoice_qty != document_qty OR invoice_gross != document_gross THEN 'different' END"""
    return (
        union_by_name(
            normalize_feed(invoice_lines, "invoice"),
            normalize_feed(document_lines, "document"),
        )
        .groupBy("document_id", "product_id")
        .agg(
            *[
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in measure_types.items()
            ]
        )
        .selectExpr(
            "document_id", "product_id", f"{status_sql} AS status", *measure_types
        )
        .where("status IS NOT NULL")
    )


def _with_sale_key(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*", "trim(product_id) AS product", "trunc(invoice_date, 'month') AS month"
    )


def _to_sales_schema(document_lines: DataFrame) -> DataFrame:
    column_mapping = {"document_id": "invoice_id", "document_date": "invoice_date"}
    return _with_sale_key(document_lines.withColumnsRenamed(column_mapping))


def _join_sub_brandforms(goods: DataFrame, sub_brandforms: DataFrame) -> DataFrame:
    return (
        goods.join(sub_brandforms, SALE_KEY, "left")
        .drop("product", "month")
        .withColumnRenamed("invoice_date", "ship_date")
    )


def _get_sub_brandforms(
    document_lines: DataFrame, *extra_aggs: Column, buckets: int | None = None
) -> DataFrame:
    """Return each product's normalized `sub_brandform` at the time of sale, available only in the document feed."""
    min_sub_brandform = F.min(folded("sub_brandform")).alias("sub_brandform")
    sales = _to_sales_schema(document_lines)
    if buckets:
        sales = sales.repartition(buckets, *SALE_KEY)
    return hint_no_broadcast(
        sales.groupBy(SALE_KEY).agg(min_sub_brandform, *extra_aggs)
    )
