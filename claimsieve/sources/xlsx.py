"""Read the first sheet of an .xlsx file as text, using only the standard library."""

import io
import posixpath
import re
import zipfile
import zlib
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that can be raised when a file is truncated, encrypted or not a workbook.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# The epoch for Excel serial dates, and the IDs of the built-in date formats.
_EXCEL_EPOCH = date(1899, 12, 30)
_BUILT_IN_DATE_FORMATS = {"14", "15", "16", "17", "22"}


def read_first_sheet_rows(content: bytes) -> list[tuple[int, dict[int, str]]]:
    """Return `(row number, {column number: text})` pairs, skipping empty rows and cells. Numbers are 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared_strings = [
            _extract_text(item)
            for item in _read_optional_part(archive, "xl/sharedStrings.xml")
        ]
        date_styles = _find_date_styles(_read_optional_part(archive, "xl/styles.xml"))
        rows, row_no = [], 0
        with archive.open(_resolve_first_sheet_path(archive)) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.endswith("}row"):
                    row_no = int(element.get("r", row_no + 1))
                    if cells := _parse_row_cells(element, shared_strings, date_styles):
                        rows.append((row_no, cells))
                    element.clear()
        return rows


def _read_optional_part(archive: zipfile.ZipFile, name: str) -> Element:
    return (
        ElementTree.fromstring(archive.read(name))
        if name in archive.namelist()
        else Element("absent")
    )


def _resolve_first_sheet_path(archive: zipfile.ZipFile) -> str:
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    relationship_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}[
        "id"
    ]
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = {rel.get("Id"): rel.get("Target", "") for rel in relationships}[
        relationship_id
    ]
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    date_format_ids = set(_BUILT_IN_DATE_FORMATS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^\]]*\]|\\.', "", custom_format.get("formatCode", "")
        )
        if re.search("[dy]", without_literals, re.IGNORECASE):
            date_format_ids.add(custom_format.get("numFmtId"))
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if style.get("numFmtId") in date_format_ids
    }


def _parse_row_cells(
    row: Element, shared_strings: list[str], date_styles: set[str]
) -> dict[int, str]:
    cells, col_no = {}, 0
    value_tag = _qualify_tag(row, "v")
    inline_tag = _qualify_tag(row, "is")
    for cell in row:
        col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(inline_tag)))
        elif text and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "n" and cell.get("s", "0") in date_styles:
            text = _format_serial_date(text)
        if text:
            cells[col_no] = text
    return cells


def _qualify_tag(element: Element, name: str) -> str:
    """Qualify `name` with the namespace of `element`. Qualified lookups are several times faster than wildcards."""
    return element.tag[: element.tag.rfind("}") + 1] + name


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: Element) -> str:
    """Extract the text of a plain or rich-text string item, excluding phonetic hints."""
    text_tag = _qualify_tag(item, "t")
    return "".join(
        part.findtext(text_tag, "")
        for part in (item, *item.findall(_qualify_tag(item, "r")))
    )


def _format_serial_date(number: str) -> str:
    """Format an Excel serial date as M/d/yy. Invalid or out-of-range values are returned unchanged."""
    try:
        parsed_date = _EXCEL_EPOCH + timedelta(days=float(number))
    except (OverflowError, ValueError):
        return number
    return f"{parsed_date.month}/{parsed_date.day}/{parsed_date:%y}"
