"""Column expressions for converting periods and parsing manually entered dates."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats accepted in settlement files, and in sheets generally.
SETTLEMENT_DATE_FORMATS = ("yyyyMMdd", "M/d/yy H:mm", "M/d/yy")
SHEET_DATE_FORMATS = (
    *SETTLEMENT_DATE_FORMATS,
    "M/d/yyyy",
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy/MM/dd",
    "d-MMM-yy",
    "dd-MM-yyyy",
    "MMMM dd, yyyy",
)

_LEADING_WEEKDAY = r"^[A-Za-z]+, (?=[A-Za-z])"
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[A-Za-z]+",
    "MMM": "[A-Za-z]{3}",
}


def to_period(date_col: Column | str) -> Column:
    """Format a date as its monthly period (yyyyMM)."""
    return F.date_format(date_col, "yyyyMM")


def period_start(period: str = "period") -> Column:
    """Return the first day of the period in the column named by `period`."""
    return F.expr(f"try_cast(overlay({period} PLACING '-' FROM 5 FOR 0) AS date)")


def parse_date(
    text: Column | str, formats: Sequence[str] = SHEET_DATE_FORMATS
) -> Column:
    """Parse a date with the format that matches the whole string. Invalid input returns null and never raises.

    Surrounding spaces and a weekday before a month name are stripped. The format is selected by regex,
    since trying each parser in turn costs a JVM exception per failed attempt.
    """
    text = F.regexp_replace(F.trim(text), _LEADING_WEEKDAY, "")
    return F.coalesce(
        *[
            F.when(text.rlike(_date_format_to_regex(fmt)), F.try_to_date(text, fmt))
            for fmt in formats
        ]
    )


def _date_format_to_regex(fmt: str) -> str:
    """Build a regex that matches strings in the date format `fmt`."""

    def field_to_regex(field: re.Match) -> str:
        width = len(field[0])
        return _FIELD_PATTERNS.get(
            field[0], "[0-9]{1,2}" if width == 1 else f"[0-9]{{{width}}}"
        )

    return (
        "^" + re.sub(r"([A-Za-z])\1*", field_to_regex, fmt.replace(".", "[.]")) + r"\z"
    )
