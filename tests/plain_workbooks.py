"""A naive pure-Python reference parser for the sample workbooks, used to validate the Spark loads."""

import html
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from claimsieve.operators.deliveries import MANDATORY_COLUMNS
from claimsieve.queries.definitions import sql_definition
from tests.comparison import run_sql

HEADER_RENAMES = {"initcode": "scheme_code", "applicable": "applicable_perc"}


@dataclass
class ReferenceWorkbook:
    """A parsed input workbook. `cells` is keyed by (row, column) number, or is None if the file is unreadable."""

    path: str
    modified_at: datetime
    period: str
    kind: str
    cells: dict[tuple[int, int], str] | None

    @property
    def names(self) -> dict[int, str]:
        headers = {col: text for (row, col), text in self.cells.items() if row == 1}
        return {
            col: "_".join(re.findall("[A-Za-z0-9]+", text)).lower()
            for col, text in headers.items()
        }

    @property
    def usable(self) -> bool:
        return self.cells is not None and len(set(self.names.values())) == len(
            self.names
        )

    def records(self) -> dict[int, dict[str, str]]:
        column_names, records = self.names, {}
        for (row, col), text in self.cells.items():
            if row > 1:
                records.setdefault(row, {})[
                    HEADER_RENAMES.get(column_names.get(col), column_names.get(col))
                ] = text
        return records


def read_reference_workbooks(data_dir: str) -> list[ReferenceWorkbook]:
    """Parse the .xlsx files in the `workbooks` table, sorted by path."""
    metadata = {
        row["path"]: row
        for row in run_sql(sql_definition("discover_sheet_files"), data_dir).to_pylist()
    }
    files = sorted(
        zip(*pq.read_table(f"{data_dir}/workbooks.parquet").to_pydict().values())
    )
    return [
        ReferenceWorkbook(
            path,
            modified_at,
            metadata[path]["period"],
            metadata[path]["kind"],
            _parse_cells(content),
        )
        for path, modified_at, content in files
        if path.lower().endswith(".xlsx")
    ]


def has_primary_headers(workbooks: list[ReferenceWorkbook]) -> bool:
    """Return whether the workbooks' combined headers are valid for a primary sheet."""
    if not all(workbook.usable for workbook in workbooks):
        return False
    column_names = {name for workbook in workbooks for name in workbook.names.values()}
    renamed_columns = {HEADER_RENAMES.get(name, name) for name in column_names}
    return len(renamed_columns) == len(column_names) and renamed_columns >= {
        "scheme_code",
        *MANDATORY_COLUMNS,
    }


def is_complete(record: dict[str, str], *extra_columns: str) -> bool:
    """Return whether all mandatory columns and `extra_columns` are non-blank."""
    return all(
        record.get(name, "").strip(" ") for name in (*MANDATORY_COLUMNS, *extra_columns)
    )


def _parse_cells(content: bytes) -> dict[tuple[int, int], str] | None:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    sheet_xml = parts["xl/worksheets/sheet1.xml"]
    cells = {}
    for col, row, attributes, inner_xml in re.findall(
        r'(?s)<c r="(\D)(\d+)"([^>/]*)>(.*?)</c>', sheet_xml
    ):
        text = _extract_text(inner_xml)
        if 't="s"' in attributes:
            text = _extract_text(shared_strings[int(text)])
        elif 's="1"' in attributes:
            cell_date = date(1899, 12, 30) + timedelta(int(text))
            text = f"{cell_date.month}/{cell_date.day}/{cell_date.year % 100:02}"
        if text:
            cells[int(row), ord(col) - 64] = text
    return cells


def _extract_text(xml: str) -> str:
    return html.unescape(re.sub("<[^>]*>", "", xml))
