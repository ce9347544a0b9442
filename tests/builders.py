"""Test data builders. Each returns a valid default row, and tests override only the fields they exercise."""

import io
import zipfile
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimsieve import Inputs
from claimsieve.sources.schemas import SCHEMAS

SCHEME_CODE = "LTR2404N00000001"
DEFAULT_DATE = "2024-04-05"


def claim(
    invoice_id="D-24-I1",
    amount=200,
    ship_date=DEFAULT_DATE,
    scheme_code=SCHEME_CODE,
    **other,
) -> dict:
    outlet = {
        "distributor_id": "D1",
        "branch_id": "B1",
        "retailer_id": "R1",
        "channel": "Retail",
    }
    scheme = {
        "scheme_name": "Apr-24 Offer",
        "scheme_start": "2024-01-01",
        "scheme_end": "2024-06-30",
    }
    key = {"invoice_id": invoice_id, "scheme_code": scheme_code, "ship_date": ship_date}
    return {
        **key,
        **outlet,
        **scheme,
        "amount": amount,
        "received_at": "2024-04-06T10:00",
        **other,
    }


def line(
    invoice_id="D-24-I1", qty=20, day=DEFAULT_DATE, product_id="A", **other
) -> dict:
    """Build a line item with a unit price of 100 and the columns of both line feeds."""
    amount = qty and qty * 100
    return {
        **{
            "invoice_id": invoice_id,
            "document_id": invoice_id,
            "invoice_date": day,
            "document_date": day,
        },
        **{
            "period": day[:4] + day[5:7],
            "distributor_id": "D1",
            "branch_id": "B1",
            "retailer_id": "R1",
        },
        **{
            "product_id": product_id,
            "sub_brandform": f"Form {product_id}",
            "txn_type": "Sales",
        },
        **{"qty": qty, "gross": amount, "net": amount, **other},
    }


def return_line(return_id, original_id, qty, day, **other) -> dict:
    return line(
        return_id,
        -qty,
        day,
        **{"original_invoice_id": original_id, "txn_type": "Saleable RETURN", **other},
    )


def slab(buy_min=1, buy_max=999, rate=10, scheme_code=SCHEME_CODE, **other) -> dict:
    """Build a quantity slab that gives a percentage discount on product A."""
    scheme = {
        "feed": "main",
        "scheme_type": "Quantity",
        "valid_from": "2024-01-01",
        "valid_to": "2024-06-30",
    }
    group = {
        "group_name": "Group_Level1",
        "level_type": "SKU",
        "members": "A",
        "get_type": "Discount Percent",
    }
    tier = {"buy_min": buy_min, "buy_max": buy_max, "rate": rate}
    return {"scheme_code": scheme_code, **scheme, **group, **tier, **other}


def two_slabs(scheme_code=SCHEME_CODE, **other) -> list[dict]:
    """Build two slabs: 5% for 10 to 19 units and 10% for 20 to 999 units."""
    return [
        slab(10, 19, 5, scheme_code, **other),
        slab(20, 999, 10, scheme_code, **other),
    ]


def sheet_row(
    sheet="primary", scheme_code=SCHEME_CODE, period="202404", **other
) -> dict:
    terms = {
        "plan_for": "Retail",
        "customer_type": "All Customer Types",
        "start_date": "1/1/24",
        "end_date": "6/30/24",
    }
    return {
        "sheet": sheet,
        "scheme_code": scheme_code,
        "period": period,
        **terms,
        **other,
    }


def rule(
    pattern="L", fortnight_flag="Consider", monthly_flag="Consider", **other
) -> dict:
    flags = {"fortnight_flag": fortnight_flag, "monthly_flag": monthly_flag}
    remarks = {"fortnight_remark": fortnight_flag, "monthly_remark": monthly_flag}
    return {
        "pattern": pattern,
        "use_keyword": "No",
        "brand_type": "Brand Plan",
        **flags,
        **remarks,
        **other,
    }


def workbook(
    path: str, *rows: list, modified_at="2024-05-01T09:00", content: bytes | None = None
) -> dict:
    return {
        "path": path,
        "modified_at": modified_at,
        "content": build_xlsx(rows) if content is None else content,
    }


def build_xlsx(rows, **parts: str) -> bytes:
    """Build an XLSX with `rows` in its first sheet. Cells are strings, numbers, dates, None (omitted) or XML bytes."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_cell(value, address: str) -> str:
        if isinstance(value, bytes):
            return value.decode()
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    rows_xml = "".join(
        f'<row r="{row_no}">{"".join(render_cell(value, f"{chr(65 + col)}{row_no}") for col, value in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, start=1)
    )
    parts = {
        "styles": '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>',
        **parts,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        sheets = '<sheet name="Data" r:id="front"/><sheet name="Notes" r:id="back"/>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships><Relationship Id="back" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="front" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        )
        for name, data in (
            ("sheet1", f'<row r="1">{render_cell("A note", "A1")}</row>'),
            ("sheet2", rows_xml),
        ):
            archive.writestr(
                f"xl/worksheets/{name}.xml",
                f"<worksheet {main_xmlns}><sheetData>{data}</sheetData></worksheet>",
            )
        for name, data in parts.items():
            archive.writestr(f"xl/{name}.xml", f"<part {main_xmlns}>{data}</part>")
    return buffer.getvalue()


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Convert rows to Arrow using the input table's schema. Accepts ISO date strings and int or float amounts."""
    schema = _get_arrow_schema(table)
    return pa.table(
        {
            field.name: [_cast_value(row.get(field.name), field.type) for row in rows]
            for field in schema
        },
        schema,
    )


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables, defaulting to empty. `lines` populates both line feeds."""
    tables = {
        "invoice_lines": tables.get("lines", []),
        "document_lines": tables.get("lines", []),
        **tables,
    }
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_inputs(spark: SparkSession, folder: Path, **tables: list[dict]) -> Inputs:
    return Inputs(spark, write_tables(folder, **tables))


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), SCHEMAS[table])


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals to floats."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows),
        key=_nulls_first_key,
    )


@cache
def _get_arrow_schema(table: str) -> pa.Schema:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE declared ({SCHEMAS[table].replace('timestamp_ntz', 'timestamp')})"
        )
        return conn.sql("FROM declared").to_arrow_table().schema


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _cast_value(value, dtype: pa.DataType):
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(dtype):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    return value
