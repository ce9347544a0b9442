"""Column expressions for normalizing and comparing manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column | str) -> Column:
    """Trim and uppercase a string for case-insensitive comparison."""
    return F.upper(F.trim(text))


def normalize_text(text: Column | str) -> Column:
    """Normalize to lowercase words of a-z and 0-9 separated by single spaces: 'Dento-Q ' becomes 'dento q'."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def column_name(header: Column | str) -> Column:
    """Convert a spreadsheet header to a snake_case column name: 'Sr. No.' becomes 'sr_no'."""
    return F.lower(F.btrim(F.regexp_replace(header, "[^A-Za-z0-9]+", "_"), F.lit("_")))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated string into trimmed, uppercase, non-empty items."""
    return F.array_remove(F.split(folded(text), " *, *"), "")


def join_comma_list(items: Column | str) -> Column:
    """Sort an array and join it into a comma-separated string."""
    return F.array_join(F.sort_array(items), ",")


def plain_number(text: Column | str) -> Column:
    """Normalize an unsigned numeric string to at least one decimal place and no redundant zeros.

    '010' becomes '10.0' and '2.50' becomes '2.5'. Anything that is not an unsigned number returns null.
    The value is never cast to a numeric type, so no precision is lost.
    """
    text = F.trim(text)
    integer_part = F.regexp_extract(text, r"^0*(\d+)", 1)
    fractional_part = F.nullif(F.regexp_extract(text, r"\.(\d*[1-9])", 1), F.lit(""))
    return F.when(
        text.rlike(r"^\d+(\.\d+)?\z"),
        F.concat_ws(".", integer_part, F.coalesce(fractional_part, F.lit("0"))),
    )
