"""Tests for parsing delivered workbooks and loading them into warehouse tables. All files are synthetic."""

import logging
from datetime import date

from pyspark.sql import functions as F

from claimsieve import Inputs, cli
from claimsieve.operators import deliveries
from claimsieve.operators.deliveries import MANDATORY_COLUMNS
from claimsieve.plans import loads
from claimsieve.queries import intake
from claimsieve.sources.workbooks import read_delivery_folder, read_month_folder
from claimsieve.sources.xlsx import read_first_sheet_rows
from tests.builders import (
    make_df,
    collect_rows,
    sheet_row,
    workbook,
    write_tables,
    build_xlsx,
)
from tests.workbook_samples import PRIMARY_HEADERS, approval

# Deliberately corrupted by truncating a valid file.
TRUNCATED_XLSX = build_xlsx([["INITCode"]])[:200]


def test_reader_preserves_cell_position_and_text():
    rows = [[" padded ", None, "a<b & é\nc"], [], [date(2024, 5, 1), "", 2.50, 7]]
    assert read_first_sheet_rows(build_xlsx(rows)) == [
        (1, {1: " padded ", 3: "a<b & é\nc"}),
        (3, {1: "5/1/24", 3: "2.5", 4: "7"}),
    ]


def test_reader_handles_shared_strings_custom_date_formats_and_missing_cell_references():
    shared_strings = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>sound</t></rPh></si><si><t/></si>"
    formats = '<numFmt numFmtId="164" formatCode="dd\\-mmm"/>'
    formats += '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>'
    styles = f'<numFmts>{formats}</numFmts><cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    row = [
        b'<c r="AB1" t="s"><v>1</v></c><c t="s"><v>2</v></c><c s="1"><v>45413.75</v></c><c s="2"><v>3</v></c>'
    ]
    content = build_xlsx([row], sharedStrings=shared_strings, styles=styles)
    assert read_first_sheet_rows(content) == [(1, {28: "rich", 30: "5/1/24", 31: "3"})]


def test_unreadable_files_are_recorded_without_blocking_valid_files(
    spark, warehouse, tmp_path
):
    malformed_xlsx = build_xlsx([["fine"], [b'<c t="s"><v>9</v></c>']])
    files = [
        workbook("a.XLSX", ["x"]),
        workbook("b.xlsx", content=TRUNCATED_XLSX),
        workbook("c.xlsx", content=malformed_xlsx),
    ]
    data_dir = write_tables(
        tmp_path, workbooks=[*files, workbook("d.csv", ["y"]), workbook("e.xlsx")]
    )
    assert collect_rows(intake.read_workbooks(spark, data_dir, warehouse.root)) == [
        ("a.XLSX", 1, 1, "x")
    ]
    assert collect_rows(warehouse.snapshot("unreadable_workbooks").read(), "path") == [
        ("b.xlsx",),
        ("c.xlsx",),
    ]


def test_header_collisions_are_detected_per_file(spark, tmp_path):
    files = [
        workbook("a.xlsx", ["Plan For", "Plan-For", "Sr. No."], ["body"]),
        workbook("b.xlsx", [None, "sr no"]),
    ]
    headers_df = intake.clean_sheet_headers(
        spark, write_tables(tmp_path, workbooks=files)
    )
    assert collect_rows(headers_df, "path", "col_no", "name", "clash") == [
        ("a.xlsx", 1, "plan_for", True),
        ("a.xlsx", 2, "plan_for", True),
        ("a.xlsx", 3, "sr_no", False),
        ("b.xlsx", 2, "sr_no", False),
    ]


def test_delivery_folder_is_read_in_input_table_format(spark, tmp_path):
    (tmp_path / "May-24").mkdir()
    (tmp_path / "May-24" / "Settelment May 100%.xlsx").write_bytes(build_xlsx([]))
    files_df = deliveries.classify_files(read_delivery_folder(spark, str(tmp_path)))
    assert collect_rows(files_df, "path", "period", "kind") == [
        ("May-24/Settelment May 100%.xlsx", "202405", "settlement")
    ]


def test_load_ignores_files_in_nested_month_folders(spark, warehouse, tmp_path):
    rows_by_folder = {
        "May-24": [["initiativecode", "initiativename"], ["A", "a"]],
        "old/May-24": [["initiativename", "initiativecode"], ["b", "B"]],
    }
    for folder, rows in rows_by_folder.items():
        (tmp_path / "in box" / folder).mkdir(parents=True)
        (tmp_path / "in box" / folder / "Settlement.xlsx").write_bytes(build_xlsx(rows))
    result = loads.load_settlements(
        read_delivery_folder(spark, f"{tmp_path}/in box/"), warehouse
    )
    assert collect_rows(result.rows, "scheme_code", "short_description") == [("A", "a")]


def test_settlement_load_overwrites_valid_periods_and_skips_rejected_ones(
    spark, warehouse
):
    existing_rows = [
        sheet_row("settlement", "OLD", period)
        for period in ("202404", "202405", "202406", "202407")
    ]
    loads.init_sheet_table(
        make_df(spark, "scheme_sheets", existing_rows), warehouse, "settlement"
    )
    headers = [
        "Initiative Code?",
        "InitiativeCode",
        "initiativename",
        "initiativestartdate",
        "initiativeenddate",
    ]
    other_headers = ["Description", "initiativecode", "initiativeenddate"]
    row = ["x", " A ", None, " 20240510", date(2024, 5, 31)]
    files = [
        workbook("May-24/Settlement.xlsx", headers, row, row, ["no code"]),
        workbook("May-24/Settelment.xlsx", other_headers, ["d", "B", "2024-05-31"]),
        workbook("Jun-24/Settlement 1.xlsx", headers, row),
        workbook("Jun-24/Settlement 2.xlsx", content=TRUNCATED_XLSX),
        workbook("Jul-24/Settlement.xlsx", headers),
    ]
    for _ in range(2):
        result = loads.load_settlements(make_df(spark, "workbooks", files), warehouse)
    assert result.loaded == ["202405", "202407"]
    assert "Settlement 2.xlsx is unreadable" in result.refused["202406"]
    assert collect_rows(result.rows) == [
        ("202405", " A ", "", None, date(2024, 5, 10), date(2024, 5, 31)),
        ("202405", "B", "d", "", None, None),
    ]
    stored_rows = collect_rows(
        warehouse.table("settlements").read(), "period", "scheme_code"
    )
    assert stored_rows == [
        ("202404", "OLD"),
        ("202405", " A "),
        ("202405", "B"),
        ("202406", "OLD"),
    ]


def test_secondary_load_accepts_header_aliases(spark, warehouse):
    files = [
        workbook(
            "May-24/Dime 1.xlsx",
            ["Note", "INITCode", "PlanFor", "Applicable %"],
            ["", "A", "x", 10],
            [],
            ["n"],
        ),
        workbook(
            "May-24/Dime 2.xlsx",
            ["applicable_perc", "Plan For", "SchemeCode"],
            [10, "x", "A"],
            [2.5, "x", "A"],
        ),
        workbook("Jun-24/Dime.xlsx", ["INITCode", "PlanFor", "Plan For"]),
    ]
    columns = ("scheme_code", "plan_for", "applicable_perc")
    result = loads.load_secondary_approvals(
        make_df(spark, "workbooks", files), warehouse
    )
    assert result.refused == {"202406": "Jun-24/Dime.xlsx has clashing headers"}
    assert collect_rows(result.rows, *columns) == [
        (None, None, None),
        ("A", "x", "10"),
        ("A", "x", "2.5"),
    ]
    collapsed_result = loads.load_secondary_approvals(
        make_df(spark, "workbooks", files), warehouse, collapse=["202405"]
    )
    assert collect_rows(collapsed_result.rows, *columns) == [
        (None, None, ""),
        ("A", "x", "2.5,10.0"),
    ]


def test_primary_load_validates_files_together_and_deduplicates_by_scheme_code(
    spark, warehouse, caplog
):
    headers_without_brand = [header for header in PRIMARY_HEADERS if header != "Brand"]
    files = [
        workbook(
            "May-24/Channel 1.xlsx",
            PRIMARY_HEADERS,
            approval("A", None),
            approval("B", 1),
            approval("B", 2),
        ),
        workbook(
            "May-24/Channel 2.xlsx",
            [*PRIMARY_HEADERS, "Budget (k)", "Period"],
            [*approval("A", 3), 40, "Q2"],
            approval("B", 4),
            approval("C", 5, brand=" "),
            approval(None, 6),
        ),
        workbook("May-24/Channel 3.xlsx", headers_without_brand, approval("D", 7)[:-1]),
        workbook("Jun-24/Channel.xlsx", headers_without_brand[1:]),
        workbook("Jul-24/Channel 1.xlsx", PRIMARY_HEADERS),
        workbook("Jul-24/Channel 2.xlsx", ["initcode", *MANDATORY_COLUMNS]),
    ]
    loads.init_sheet_table(
        make_df(spark, "scheme_sheets", [sheet_row(period="202406")]),
        warehouse,
        "primary",
    )
    with caplog.at_level(logging.INFO, "claimsieve"):
        result = loads.load_primary_approvals(
            make_df(spark, "workbooks", files), warehouse
        )
    assert result.refused == {
        "202406": "no column for scheme_code, brand",
        "202407": "both applicable and applicable_perc are in use",
    }
    assert "Primary rows of 202405: 2 rejected, 3 duplicate, 3 saved" in caplog.messages
    stored_df = warehouse.table("primary_approvals").read()
    assert collect_rows(
        stored_df, "period", "scheme_code", "sr_no", "budget_k", "sheet__period"
    ) == [
        ("202405", None, "6", None, None),
        ("202405", "A", "3", "40", "Q2"),
        ("202405", "B", "1", None, None),
        ("202406", "LTR2404N00000001", None, None, None),
    ]


def test_loaded_tables_can_replace_input_sheets(spark, warehouse, sample_dir):
    rejected_periods_exit_code = 1
    assert (
        cli.main(["ingest", "--data", sample_dir, "--warehouse", warehouse.root])
        == rejected_periods_exit_code
    )
    inputs = Inputs(spark, sample_dir)
    sheets_df = loads.get_current_inputs(inputs, warehouse).scheme_sheets
    key_columns = ("period", "sheet", "scheme_code")
    before_may = F.col("period") < "202405"
    assert collect_rows(sheets_df.where(before_may), *key_columns) == collect_rows(
        inputs.scheme_sheets.where(before_may), *key_columns
    )
    assert not sheets_df.where("period = '202406' AND end_date IS NOT NULL").isEmpty()


def write_files(root, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_read_month_folder_lists_only_requested_month(spark, tmp_path):
    may_files = {f"May-24/Settlement {i}.xlsx": b"x" for i in range(20)}
    root = write_files(
        tmp_path,
        may_files
        | {"Apr-24/a.xlsx": b"x", "APR-24/b.xlsx": b"x", "Apr-24/broken off.xlsx": b""},
    )
    files_discovered_metric = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    initial_count = files_discovered_metric.getCount()
    april_paths = collect_rows(read_month_folder(spark, root, "202404"), "path")
    assert april_paths == [
        ("APR-24/b.xlsx",),
        ("Apr-24/a.xlsx",),
        ("Apr-24/broken off.xlsx",),
    ]
    assert files_discovered_metric.getCount() - initial_count == 3
    assert read_month_folder(spark, root, "202403").isEmpty()


def test_load_month_stops_at_first_invalid_or_missing_sheet_type(
    spark, warehouse, tmp_path
):
    settlement_xlsx = build_xlsx([["initiativecode"], ["A"], ["B"]])
    primary_xlsx = build_xlsx([PRIMARY_HEADERS, *(approval(code, 1) for code in "ABC")])
    files = {
        "Apr-24/Settlement.xlsx": settlement_xlsx,
        "Apr-24/Dime.xlsx": b"",
        "Apr-24/Channel.xlsx": primary_xlsx,
    }
    root = write_files(
        tmp_path / "inbox", files | {"Mar-24/Channel.xlsx": primary_xlsx}
    )
    data_dir = write_tables(
        tmp_path / "tables",
        scheme_sheets=[sheet_row(sheet_type) for sheet_type in loads.SHEET_TABLES],
    )

    def run_month_load(month: int) -> list[tuple]:
        results = loads.load_month(
            root, date(2024, month, 9), Inputs(spark, data_dir).scheme_sheets, warehouse
        )
        return [
            (
                result.status,
                result.file_count,
                result.stored_rows,
                result.reason and result.reason[:30],
            )
            for result in results
        ]

    assert run_month_load(3) == [
        ("missing", 0, 0, "Mar-24 has no such file"),
        ("skipped", 0, 0, None),
        ("skipped", 1, 0, None),
    ]
    assert run_month_load(4) == [
        ("loaded", 1, 2, None),
        ("refused", 1, 1, "Apr-24/Dime.xlsx is unreadable"),
        ("skipped", 1, 1, None),
    ]
    write_files(tmp_path / "inbox", {"Apr-24/Dime.xlsx": build_xlsx([["INITCode"]])})
    options = [
        "--start",
        "2024-04-01",
        "--deliveries",
        root,
        "--data",
        data_dir,
        "--warehouse",
        warehouse.root,
    ]
    assert cli.main(["load", *options]) == 0
    assert [
        warehouse.table(name).read().count() for name in loads.SHEET_TABLES.values()
    ] == [2, 0, 3]
