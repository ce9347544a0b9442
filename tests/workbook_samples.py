"""Synthetic test rows for the primary approval sheet."""

from claimsieve.operators.deliveries import MANDATORY_COLUMNS

PRIMARY_HEADERS = [
    "INITCode",
    "Sr. No.",
    *(name.replace("_", " ").title() for name in MANDATORY_COLUMNS[:-1]),
]
PRIMARY_HEADERS.append("Applicable %")


def approval(code: str | None, sr_no: int | None, **overrides: str) -> list:
    """Build a row matching `PRIMARY_HEADERS`, with placeholders for mandatory columns not in `overrides`."""
    return [code, sr_no, *(overrides.get(name, "filled") for name in MANDATORY_COLUMNS)]
