"""Classify delivered workbooks, validate their headers and extract their rows.

Headers are treated as data, not as a schema. Files with different columns therefore need no
union, and any number of files can be validated and read in a single job.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.dates import SETTLEMENT_DATE_FORMATS, parse_date, to_period
from claimsieve.functions.text import column_name, is_blank
from claimsieve.operators.relational import (
    hint_shuffle_hash,
    keep_first_per_key,
    lookup,
    union_by_name,
)
from claimsieve.operators.sheets import PRIMARY, SECONDARY, SETTLEMENT

IGNORED = "ignored"

# Columns of the two approval sheets. Mandatory columns must not be blank in the primary sheet.
MANDATORY_COLUMNS = (
    "plan_for",
    "start_date",
    "end_date",
    "brand",
    "recommended_trade_plan",
    "details",
    "plan_status",
    "method_of_disbursement",
    "applicable_sites",
    "base_condition_product_level",
    "disbursement_product_level",
    "disbursement_product_list",
    "customer_type",
    "applicable_perc",
)
PRIMARY_COLUMNS = ("scheme_code", "sr_no", "disbursement_count", *MANDATORY_COLUMNS)
SECONDARY_COLUMNS = (
    "scheme_code",
    "sr_no",
    "plan_for",
    "customer_type",
    "start_date",
    "end_date",
    "applicable_perc",
    "disbursement_count",
    "base_condition_product_level",
    "base_condition_product_list",
)


@dataclass(frozen=True)
class SheetLayout:
    """The expected header layout for a sheet type. All names are normalized headers.

    Attributes:
        kind: The sheet type that the files contain.
        aliases: Mapping from header to column name, where the two differ.
        required: Columns that must be present.
        rivals: A pair of mutually exclusive headers.
    """

    kind: str
    aliases: dict[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    rivals: tuple[str, str] | None = None


_APPROVAL_ALIASES = {"initcode": "scheme_code", "applicable": "applicable_perc"}

SETTLEMENT_LAYOUT = SheetLayout(SETTLEMENT, required=("initiativecode",))
SECONDARY_LAYOUT = SheetLayout(
    SECONDARY,
    aliases={
        **_APPROVAL_ALIASES,
        **{name.replace("_", ""): name for name in SECONDARY_COLUMNS},
    },
)
PRIMARY_LAYOUT = SheetLayout(
    PRIMARY,
    # Every column of a primary file is stored, so prefix headers that would collide with internal columns.
    aliases={
        **_APPROVAL_ALIASES,
        **{name: f"sheet__{name}" for name in ("", "period", "scheme_code")},
    },
    required=("scheme_code", *MANDATORY_COLUMNS),
    rivals=("applicable", "applicable_perc"),
)


def classify_files(workbooks: DataFrame) -> DataFrame:
    """Add `period`, parsed from the folder name (e.g. May-24), and `kind`, inferred from the file name."""
    folder = F.regexp_extract("path", r"^([A-Za-z]{3}-[0-9]{2})/[^/]*\z", 1)
    kind_sql = f"""CASE WHEN period IS NULL OR name NOT LIKE '%.xlsx' THEN '{IGNORED}'
        WHEN name LIKE ANY ('settlement%', 'settelment%') THEN '{SETTLEMENT}'
        WHEN name LIKE 'dime%' THEN '{SECONDARY}'
        WHEN name LIKE '%channel%' AND name NOT LIKE '%dime%' THEN '{PRIMARY}'
        ELSE '{IGNORED}' END"""
    return (
        workbooks.withColumn("period", to_period(F.try_to_date(folder, "MMM-yy")))
        .withColumn("name", F.lower(F.substring_index("path", "/", -1)))
        .withColumn("kind", F.expr(kind_sql))
        .drop("name")
    )


def missing_deliveries(files: DataFrame) -> DataFrame:
    """Return each `period` and sheet `kind` that has no file in its month folder."""
    delivered = (
        files.where("period IS NOT NULL")
        .groupBy("period")
        .agg(F.collect_set("kind").alias("kinds"))
    )
    missing_kinds = F.array_except(F.lit([SETTLEMENT, SECONDARY, PRIMARY]), "kinds")
    return delivered.select("period", F.explode(missing_kinds).alias("kind"))


def clean_sheet_headers(cells: DataFrame) -> DataFrame:
    """Return each header with its normalized `name` and a `clash` flag for duplicate names within a file."""
    headers = cells.where("row_no = 1").selectExpr("path", "col_no", "value AS header")
    normalized = headers.withColumn("name", column_name("header"))
    return normalized.withColumn(
        "clash", F.count("*").over(Window.partitionBy("path", "name")) > 1
    )


def add_file_metadata(
    files: DataFrame, sheet_rows: DataFrame, layout: SheetLayout
) -> DataFrame:
    """Add each file's `error`, normalized `headers`, alias-resolved `columns` and their positions (`col_nos`)."""
    header_rows = sheet_rows.where("row_no = 1 OR error IS NOT NULL").select(
        "path", "error", "cells"
    )
    alias_literals = [F.lit(name) for pair in layout.aliases.items() for name in pair]
    aliases = F.create_map(*alias_literals).cast("map<string,string>")
    return (
        files.drop("content")
        .join(hint_shuffle_hash(header_rows), "path", "left")
        .withColumn("col_nos", F.map_keys("cells"))
        .withColumn(
            "headers",
            F.transform(F.expr("coalesce(map_values(cells), array())"), column_name),
        )
        .withColumn(
            "columns",
            F.transform(
                "headers",
                lambda name: F.coalesce(F.try_element_at(aliases, name), name),
            ),
        )
        .drop("cells")
    )


def validate_headers(
    file_metadata: DataFrame, layout: SheetLayout, group_key: Sequence[str]
) -> DataFrame:
    """Validate files as a group, returning one row per `group_key` with a rejection `reason` (null if valid)."""

    def any_file_contains(array_column: str, name: str) -> Column:
        return F.bool_or(F.array_contains(array_column, name))

    file_error_sql = """CASE WHEN error IS NOT NULL THEN path || ' is unreadable: ' || error
        WHEN size(array_distinct(columns)) < size(columns) THEN path || ' has clashing headers' END"""
    reasons = [F.min(F.expr(file_error_sql))]
    if layout.rivals:
        first, second = layout.rivals
        reasons.append(
            F.when(
                any_file_contains("headers", first)
                & any_file_contains("headers", second),
                f"both {first} and {second} are in use",
            )
        )
    if layout.required:
        missing = F.concat_ws(
            ", ",
            *[
                F.when(~any_file_contains("columns", name), name)
                for name in layout.required
            ],
        )
        reasons.append(F.concat(F.lit("no column for "), F.nullif(missing, F.lit(""))))
    return file_metadata.groupBy(*group_key).agg(F.coalesce(*reasons).alias("reason"))


def refused_deliveries(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return each `period` and `kind` whose files fail header validation, with the `reason`."""

    def validate_layout(layout: SheetLayout) -> DataFrame:
        file_metadata = add_file_metadata(
            files.where(F.col("kind") == layout.kind), sheet_rows, layout
        )
        return validate_headers(file_metadata, layout, ["period", "kind"])

    layouts = (SETTLEMENT_LAYOUT, SECONDARY_LAYOUT, PRIMARY_LAYOUT)
    return union_by_name(*map(validate_layout, layouts)).where("reason IS NOT NULL")


def extract_sheet_records(file_metadata: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the data rows joined with their file metadata. Use `get_cell` to read their values."""
    return lookup(
        sheet_rows.where("row_no > 1").drop("error"),
        hint_shuffle_hash(file_metadata),
        "path",
        "inner",
    )


def get_cell(column: str) -> Column:
    """Return a record's text in the given column, or null if the cell is empty or its file lacks the column."""
    return F.try_element_at(
        "cells", F.get("col_nos", (F.array_position("columns", column) - 1).cast("int"))
    )


def cells(columns: Sequence[str]) -> list[Column]:
    """Return a `get_cell` expression for each column, aliased to the column name."""
    return [get_cell(column).alias(column) for column in columns]


def is_any_blank(columns: Sequence[str]) -> Column:
    """Return whether a record is blank in any of the given columns."""
    return F.array_contains(
        F.array(*[is_blank(get_cell(column)) for column in columns]), True
    )


def build_settlement_list(records: DataFrame) -> DataFrame:
    """Return distinct settlement rows that have a scheme code. Text columns missing from a file default to ''."""

    def get_text(column: str) -> Column:
        return F.when(F.array_contains("columns", column), get_cell(column)).otherwise(
            ""
        )

    settlements = records.select(
        "period",
        get_cell("initiativecode").alias("scheme_code"),
        get_text("description").alias("description"),
        get_text("initiativename").alias("short_description"),
        parse_date(get_cell("initiativestartdate"), SETTLEMENT_DATE_FORMATS).alias(
            "current_valid_to"
        ),
        parse_date(get_cell("initiativeenddate"), SETTLEMENT_DATE_FORMATS).alias(
            "required_valid_to"
        ),
    )
    return settlements.where("scheme_code IS NOT NULL").distinct()


def build_secondary_list(records: DataFrame) -> DataFrame:
    """Return the distinct rows of the secondary approval sheet."""
    return records.select("period", *cells(SECONDARY_COLUMNS)).distinct()


def build_primary_list(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate complete primary approval rows by period and scheme code, preferring rows with an `sr_no`."""
    complete = records.where(~is_any_blank(MANDATORY_COLUMNS)).withColumn(
        "code", get_cell("scheme_code")
    )
    deduplicated = keep_first_per_key(
        complete, ["period", "code"], [get_cell("sr_no").isNull(), "path", "row_no"]
    )
    return deduplicated.select("period", *cells(columns))


def primary_row_counts(records: DataFrame) -> DataFrame:
    """Count the primary rows per period that are `rejected` as incomplete, dropped as `duplicate`, or `saved`."""
    return (
        records.groupBy(
            "period",
            get_cell("scheme_code"),
            is_any_blank(MANDATORY_COLUMNS).alias("incomplete"),
        )
        .count()
        .groupBy("period")
        .agg(
            F.expr("sum(IF(incomplete, count, 0)) AS rejected"),
            F.expr("sum(IF(incomplete, 0, count - 1)) AS duplicate"),
            F.expr("count_if(NOT incomplete) AS saved"),
        )
    )
