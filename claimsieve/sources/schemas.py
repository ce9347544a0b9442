"""Declared schemas of the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsieve.functions.money import MONEY_TYPE, TOTAL_TYPE

SCHEMAS = {
    "claims": f"""
        invoice_id string, ship_date date, distributor_id string, branch_id string, retailer_id string,
        channel string, scheme_code string, scheme_name string, scheme_start date, scheme_end date,
        amount {MONEY_TYPE}, received_at timestamp_ntz""",
    "invoice_lines": f"""
        invoice_id string, invoice_date date, period string, product_id string, branch_id string,
        retailer_id string, channel string, txn_customer_type string, customer_type string,
        qty bigint, gross {MONEY_TYPE}, tax {MONEY_TYPE}, net {MONEY_TYPE}""",
    "document_lines": f"""
        document_id string, original_invoice_id string, document_date date, period string,
        distributor_id string, branch_id string, retailer_id string, channel string, sub_channel string,
        product_id string, sub_brandform_id string, sub_brandform string, txn_type string,
        qty bigint, gross {MONEY_TYPE}, net {MONEY_TYPE}, discount {MONEY_TYPE}""",
    "scheme_master": f"""
        scheme_code string, feed string, scheme_type string, description string, valid_from date, valid_to date,
        buy_logic string, group_name string, group_logic string, level_type string, members string,
        slab_name string, buy_min {MONEY_TYPE}, buy_max {MONEY_TYPE}, get_type string, rate decimal(9,4),
        cap {MONEY_TYPE}, usage_limit int, min_variety int""",
    "scheme_mapping": """
        scheme_code string, distributor_id string, branch_id string, retailer_id string,
        channel string, sub_channel string""",
    "scheme_sheets": """
        scheme_code string, period string, sheet string, sr_no string, plan_for string, customer_type string,
        start_date string, end_date string, disbursement_count string, applicable_perc string,
        base_condition_product_level string, base_condition_product_list string, brand string,
        recommended_trade_plan string, details string, plan_status string, method_of_disbursement string,
        applicable_sites string, disbursement_product_level string, disbursement_product_list string""",
    "workbooks": "path string, modified_at timestamp_ntz, content binary",
    "retailers": "retailer_id string, period string, retailer_name string, branch_id string, branch_name string",
    "products": "product_id string, category string, brand string, brandform string, sub_brandform string",
    "brand_map": "brand string, family string",
    "release_rules": """
        pattern string, use_keyword string, keyword string, brand_type string,
        fortnight_flag string, monthly_flag string, fortnight_remark string, monthly_remark string""",
    "branches": "branch_id string, site string, distributor_id string, distributor_name string",
}

_HEADER_FIELDS = """key_hash bigint, invoice_id string, retailer_id string,
    invoice_date date, channel string, sub_channel string"""
_LINE_TOTAL_FIELDS = (
    f"line_count bigint, gross {TOTAL_TYPE}, tax {TOTAL_TYPE}, net {TOTAL_TYPE}"
)
_SALE_FIELDS = (
    "period string, product string, invoice_id string, month date, invoice_date date"
)
_LINE_ITEM_FIELDS = f"retailer_id string, product_id string, qty bigint, gross {MONEY_TYPE}, net {MONEY_TYPE}"

# Tables that a warehouse may contain but that the audit does not require.
OPTIONAL_SCHEMAS = {
    "overrides": "period string, action string, kind string, value string",
    "invoice_days": f"{_HEADER_FIELDS}, period string, {_LINE_TOTAL_FIELDS}",
    "invoice_headers": f"{_HEADER_FIELDS}, first_period string, last_period string, {_LINE_TOTAL_FIELDS}",
    "lines_without_header": SCHEMAS["invoice_lines"],
    "billed_goods": f"{_SALE_FIELDS}, {_LINE_ITEM_FIELDS}",
    "sale_forms": f"{_SALE_FIELDS}, sub_brandform string",
    "document_goods": f"period string, invoice_id string, ship_date date, sub_brandform string, {_LINE_ITEM_FIELDS}",
    "undelivered_invoice_lines": SCHEMAS["invoice_lines"],
    "undelivered_document_lines": SCHEMAS["document_lines"],
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` if a declared column of `table` is missing or mistyped. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in StructType.fromDDL((SCHEMAS | OPTIONAL_SCHEMAS)[table]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]} instead of {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid Python workers on the executors."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
