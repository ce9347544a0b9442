"""Synthetic April data for one distributor, with claims covering every statement line.

An invoice of 20 units earns 200. The six excluded programmes, numbered k from 1, each have claims of
1000 * k and -10 * k in the first half of the month, and 100 * k and -k in the second.
"""

from tests.builders import (
    SCHEME_CODE,
    claim,
    line,
    return_line,
    rule,
    sheet_row,
    slab,
    two_slabs,
)

EARLY, LATE = "2024-04-05", "2024-04-20"

_EXCLUDED_PROGRAMMES = {
    "S1": "Not Consider - Site Plan",
    "P1": "Not Consider-PPD",
    "G1": "Not Consider - GB",
    "M1": "Not Consider-MR-I-Adaptive",
}
_PROGRAMMES = (*_EXCLUDED_PROGRAMMES, "LSS1", "LSS2")
_BRANDS = {"A": "Sudvara", "B": "Brivane", "C": "Other"}


def build_worked_example_tables() -> dict[str, list[dict]]:
    invoice_lines = [
        *(line(f"{name} early", day=EARLY) for name in ("sound", "rate")),
        *(line(name, day=LATE) for name in ("sound late", "rate late", "returned")),
        line("channel early", 20, "2024-04-10", customer_type="Kiosk"),
        line("channel late", 30, "2024-04-21", customer_type="Kiosk"),
    ]
    return_lines = [
        return_line("back", "returned", 5, "2024-04-25"),
        return_line("untagged early", "untagged early", 1, EARLY, discount=-3),
        return_line("untagged late", "untagged late", 1, LATE, discount=-4),
    ]
    claims = [
        *(claim("sound early", 200, EARLY), claim("sound late", 200, LATE)),
        *(claim("rate early", 295, EARLY), claim("rate late", 230, LATE)),
        claim("channel early", 200, "2024-04-10", channel="Online"),
        claim("channel late", 300, "2024-04-21", channel="Online"),
        *(claim("returned", 200, LATE), claim("back", -50, "2024-04-25")),
        *(claim("free early", 11, EARLY, "LFG1"), claim("free late", 13, LATE, "LFG1")),
        *(
            claim("date early", 17, EARLY, "LAPSED"),
            claim("date late", 19, LATE, "LAPSED"),
        ),
        claim("no rule", 7, EARLY, "X9"),
    ]
    for multiplier, code in enumerate(_PROGRAMMES, start=1):
        base_amounts = ((1000, EARLY), (-10, EARLY), (100, LATE), (-1, LATE))
        claims += [
            claim(f"{code} {amount}", amount * multiplier, day, code)
            for amount, day in base_amounts
        ]
    exclusion_rules = [
        rule(
            code,
            "Not Consider",
            "Not Consider",
            fortnight_remark=remark,
            monthly_remark=remark,
        )
        for code, remark in _EXCLUDED_PROGRAMMES.items()
    ]
    deferred_slabs = [
        slab(scheme_code="LSS1", members="A|B"),
        slab(scheme_code="LSS2", members="A|C"),
    ]
    expired_scheme_rows = [
        sheet_row(sheet, "LAPSED", end_date="4/1/24")
        for sheet in ("primary", "secondary")
    ]
    return {
        "claims": claims,
        "invoice_lines": invoice_lines,
        "document_lines": invoice_lines + return_lines,
        "scheme_master": two_slabs() + deferred_slabs,
        "scheme_mapping": [{"scheme_code": code} for code in (SCHEME_CODE, "LFG1")],
        "scheme_sheets": [sheet_row(), *expired_scheme_rows],
        "release_rules": [rule("L"), rule("LSS"), *exclusion_rules],
        "products": [
            {"product_id": product_id, "brand": brand}
            for product_id, brand in _BRANDS.items()
        ],
        "brand_map": [{"brand": brand, "family": brand} for brand in _BRANDS.values()],
    }
