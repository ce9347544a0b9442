"""Generate random synthetic input tables with deliberate data quality issues.

All values come from low-cardinality pools, so shared products, overlapping slabs, duplicate keys and
nulls occur together far more often than in real data.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import (
    claim,
    line,
    return_line,
    rule,
    sheet_row,
    slab,
    two_slabs,
    workbook,
    write_tables,
)

ORPHAN_BRAND_CODE = "LTR2401N00000100"
CODES = [
    ORPHAN_BRAND_CODE,
    *(f"LTR2401N0000010{number}" for number in (1, 2, 3, 4)),
    *("LTR2401N00000101A", "LTR2401N00000101 ", "LTR2401N00000105_NC"),
    *("LTR2401N00000107_MRI", "LTR2401N00000108_MRI"),
    *(
        "LTR2401E00000109",
        "LTR2401K00000110",
        "LTT2401N00000104",
        "LSS2401N00000103_K2",
        "LPV2401N00000111",
    ),
    *(
        "LFG2401N00000112",
        "lfg2401n00000113_MRI",
        "RKWI00000114",
        "DEPOT00000115",
        "YARD\\00000116",
        "",
    ),
]
NAMES = ["Jan-24 Festive offer", "Jan-24 PRODUCTIVITY drive", "Feb"]
BRANDS = [
    "SUDVARA",
    "Sudvara Liquid",
    " brivane",
    "KESTROV",
    "Velmiq",
    "TARN-MUSK",
    "Lustrène",
]
FAMILIES = ["Sudvara", "Sudvara", "Brivane", "Kestrov", "Velmiq", "Tarn Musk", "NA"]
UNMAPPED_BRANDS = ["Orphan", "UNKNOWN", ""]
FORMS = ["Small", "small ", "Large", "Jumbo", ""]
CHANNELS = ["Retail", "retail ", "Online"]
SUB_CHANNELS = ["Kiosk", " kiosk", "Chemist", "Café", " ", None]
SHEET_DATES = [
    "1/1/24",
    "20240101",
    "6/30/24",
    "30-jun-24",
    "2024-02-10",
    " 3/20/2024",
    "April 01, 2024",
    "TBD",
]
PERIODS = ["202312", "202401", "202402", "202403", "202404"]
DISTRIBUTORS = ["D1", "D2", "D3"]
BRANCHES = ["B1", "B2", "B3", "B4"]
RETAILERS = ["R1", "R2", "R3", "R4"]
NON_NULL_COLUMNS = {
    "invoice_id",
    "received_at",
    "invoice_date",
    "document_id",
    "document_date",
    "period",
    "feed",
    "sheet",
}
PRIMARY_KEYS = {
    "products": {"product_id"},
    "brand_map": {"brand"},
    "branches": {"branch_id"},
    "retailers": {"retailer_id", "period"},
}


def write_messy_tables(output_dir: Path, seed: int, num_invoices: int = 500) -> str:
    """Write all input tables to `output_dir`. The data is deterministic for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice
    products = [
        {
            "product_id": f"P{n}",
            "category": choice(["Care", "care "]),
            "brand": brand,
            "brandform": choice(["Gel", "Bar"]),
        }
        | {"sub_brandform": choice(FORMS)}
        for n, brand in enumerate(BRANDS + UNMAPPED_BRANDS)
    ]
    claims, lines = _generate_claims_and_lines(
        rng, num_invoices, [*(row["product_id"] for row in products), "P1 ", "P99"]
    )
    tables = {
        "claims": claims,
        "invoice_lines": [row for row in lines if rng.random() < 0.95],
        "document_lines": [row for row in lines if rng.random() < 0.95],
        "scheme_master": [
            row for code in CODES for row in _generate_scheme_terms(rng, code, products)
        ],
        "scheme_mapping": [
            {
                "scheme_code": choice(CODES),
                "distributor_id": choice([*DISTRIBUTORS, None]),
            }
            | {
                "branch_id": choice([*BRANCHES, None, None]),
                "retailer_id": choice([*RETAILERS, "", None]),
            }
            for _ in range(40)
        ],
        "scheme_sheets": [_generate_sheet_row(rng) for _ in range(260)],
        "release_rules": _make_release_rules(),
    }
    dimension_tables = {
        "products": products,
        "brand_map": [
            {"brand": brand, "family": family}
            for brand, family in [*zip(BRANDS, FAMILIES), ("-", "x")]
        ],
        "branches": [
            {
                "branch_id": choice(BRANCHES),
                "site": choice(["North", " north", "South"]),
            }
            | {
                "distributor_id": choice(DISTRIBUTORS[:2]),
                "distributor_name": choice(["Acme", "Zenith"]),
            }
            for _ in range(9)
        ],
        "retailers": [
            {
                "retailer_id": choice(RETAILERS),
                "period": choice(PERIODS),
                "retailer_name": choice(["Mart", "Épicerie"]),
            }
            | {"branch_id": choice(BRANCHES), "branch_name": choice(["Main", "Annex"])}
            for _ in range(40)
        ],
    }
    paths = [
        "May-24/Channel 1.XLSX",
        "may-24/dime channel.xlsx",
        "Jun-24/Old dime channel.xlsx",
        "Settlement.xlsx",
    ]
    paths += [
        "JUN-24/Settelment.xlsx",
        "Old/May-24/channel.xlsx",
        "Mai-24/channel.xlsx",
        "Jul-24/channel.csv",
    ]
    edge_case_rows = _make_returns_in_both_halves()
    return write_tables(
        output_dir,
        workbooks=[workbook(path) for path in paths],
        **{
            name: _inject_nulls_and_duplicates(rng, rows, NON_NULL_COLUMNS)
            + edge_case_rows.get(name, [])
            for name, rows in tables.items()
        },
        **{
            name: _inject_nulls_and_duplicates(
                rng, rows, PRIMARY_KEYS[name], repeat=name != "products"
            )
            for name, rows in dimension_tables.items()
        },
    )


def _make_returns_in_both_halves() -> dict[str, list[dict]]:
    """Build a claim paid at mid-month with a return in each half of the month, a case random data rarely covers."""
    code = "SOUND"
    return_dates = {"Y-24-R1": "2024-04-10", "Y-24-R2": "2024-04-20"}
    return {
        "claims": [
            claim("Y-24-I1", scheme_code=code),
            *(
                claim(return_id, -10, day, code)
                for return_id, day in return_dates.items()
            ),
        ],
        "document_lines": [
            line("Y-24-I1"),
            *(
                return_line(return_id, "Y-24-I1", 4, day)
                for return_id, day in return_dates.items()
            ),
        ],
        "scheme_master": two_slabs(code),
        "release_rules": [rule(code)],
    }


def _inject_nulls_and_duplicates(
    rng: random.Random,
    rows: list[dict],
    non_null_columns: set[str],
    repeat: bool = True,
) -> list[dict]:
    rows = [
        {
            name: value
            for name, value in row.items()
            if name in non_null_columns or rng.random() > 0.04
        }
        for row in rows
    ]
    return rows + rng.sample(rows, len(rows) // 12 if repeat else 0)


def _generate_claims_and_lines(
    rng: random.Random, num_invoices: int, product_ids: list[str]
) -> tuple[list[dict], list[dict]]:
    choice, claims, lines = rng.choice, [], []

    def add_document(
        document_id: str,
        day: date,
        outlet: dict,
        codes: list[str],
        items: list[dict],
        sign: int,
    ) -> None:
        for code in codes:
            amount = sign * choice([0, 0.1, 12.5, 12.5, 60, 60, 333.333333])
            terms = {
                "scheme_name": choice(NAMES),
                "scheme_end": choice(["2024-06-30", "2024-06-30", "2024-03-01"]),
            }
            upload = {
                "channel": choice(CHANNELS),
                "received_at": f"{day + timedelta(choice([0, 1, 20]))}T08:00",
            }
            claims.append(
                claim(document_id, amount, str(day), code, **outlet, **terms, **upload)
            )
        for item in items:
            line_date = str(day + timedelta(choice([0] * 18 + [1, 20])))
            customer_types = {
                name: choice(SUB_CHANNELS)
                for name in ("txn_customer_type", "customer_type", "sub_channel")
            }
            qty = sign * item["qty"]
            measures = {
                "qty": qty,
                "gross": f"{qty * 33.333333:.6f}",
                "net": qty * 30,
                "discount": qty * 3,
            }
            period_override = {"period": choice(PERIODS)} if rng.random() < 0.05 else {}
            fields = outlet | customer_types | item | measures | period_override
            lines.append(
                line(document_id, day=line_date, channel=choice(CHANNELS), **fields)
            )

    for invoice_index in range(num_invoices):
        invoice_id, day = f"X-24-I{rng.randrange(3 * num_invoices)}", date(
            2023, 12, 25
        ) + timedelta(rng.randrange(125))
        outlet = {
            "distributor_id": choice(DISTRIBUTORS),
            "branch_id": choice(BRANCHES),
            "retailer_id": choice(RETAILERS),
        }
        codes = rng.choices(CODES, k=4)
        items = [
            {
                "product_id": choice(product_ids),
                "sub_brandform": choice(FORMS),
                "qty": rng.randint(1, 6),
            }
            for _ in range(rng.randint(1, 7))
        ]
        add_document(invoice_id, day, outlet, codes, items, 1)
        for return_index in range(choice([0, 1, 1, 2])):
            return_id = f"X-24-R{invoice_index}.{return_index}"
            original_ids = [invoice_id] * 12 + [
                return_id,
                "",
                f"X-24-R{invoice_index + choice([-1, 1])}.0",
            ]
            txn_types = ["Saleable RETURN", "Saleable RETURN", "damaged return "]
            returned_items = [
                item
                | {
                    "qty": choice([1, item["qty"]]),
                    "original_invoice_id": choice(original_ids),
                    "txn_type": choice(txn_types),
                }
                for item in rng.choices(items, k=2)
            ]
            add_document(
                return_id,
                day + timedelta(choice([-2, 0, 3, 9, 25, 50, 100])),
                outlet,
                codes[:3],
                returned_items,
                -1,
            )
    return claims, lines


def _generate_scheme_terms(
    rng: random.Random, code: str, products: list[dict]
) -> list[dict]:
    if code == ORPHAN_BRAND_CODE:
        return [slab(scheme_code=code, level_type="Brand", members="Orphan")] * 2
    choice, rows = rng.choice, []
    level_columns = {
        "Category": "category",
        "BRAND": "brand",
        "Brandform": "brandform",
        "Sub-Brandform": "sub_brandform",
    }
    level_columns |= {"sku": "product_id", "SKU ": "product_id"}
    for feed in choice(
        [["main"], ["main"], ["fallback"], ["main", "fallback"], ["main", "fallback"]]
    ):
        limits = {
            "cap": choice([None, None, 20]),
            "usage_limit": choice([None, 0, 1, 2]),
        }
        for group in rng.sample(
            ["Group_Level1", "group_level2", "Group_Level5", "Bonus"],
            choice([1, 1, 2, 3]),
        ):
            for _ in range(rng.randint(1, 3)):
                level, lower_bound = choice(list(level_columns)), choice(
                    [0, 1, 2, 5, 8]
                )
                members = "|".join(
                    choice(products)[level_columns[level]]
                    for _ in range(3 if feed == "main" else 1)
                )
                by_value = rng.random() < 0.3
                bounds = [
                    bound * (30 if by_value else 1)
                    for bound in (lower_bound, lower_bound + choice([-1, 2, 5, 99, 99]))
                ]
                terms = {
                    "scheme_type": (
                        "Value" if by_value else choice(["Quantity", "QUANTITY"])
                    )
                }
                terms |= {
                    "get_type": choice(["Discount Percent", "discount EVERY"]),
                    "min_variety": choice([None, 1, 2]),
                }
                target = {
                    "feed": feed,
                    "group_name": group,
                    "level_type": level,
                    "members": members,
                }
                rows.append(
                    slab(
                        *bounds,
                        choice([2.5, 2.5, 7.3333]),
                        code,
                        **target,
                        **terms,
                        **limits,
                    )
                )
    return rows


def _generate_sheet_row(rng: random.Random) -> dict:
    choice = rng.choice
    return sheet_row(
        choice(["primary", "secondary", "settlement"]),
        choice([*CODES[:-3], "ltr2401n00000102", "LTR2401N00000105_N"]),
        choice(PERIODS),
        sr_no=choice(["1", "2"]),
        plan_for=choice(["Retail", "online , ,Retail", ""]),
        customer_type=choice([" all customer types", "Kiosk, café", "Chemist", ""]),
        start_date=choice(SHEET_DATES[:3]),
        end_date=choice(SHEET_DATES),
        disbursement_count=choice(["0", "1", "2.0", "no limit"]),
        applicable_perc=choice(["10", "2.50, 010", "n/a", ".5,3."]),
    )


def _make_release_rules() -> list[dict]:
    def make_exclusion_rule(pattern: str, remark: str, **overrides) -> dict:
        return rule(
            pattern,
            "not consider ",
            "Not Consider",
            fortnight_remark=remark,
            monthly_remark=remark,
            **overrides,
        )

    return [
        *(
            rule(pattern)
            for pattern in ("LTR____N", "LTR____E", "LSS", "LT_24", "LFG", "%n0")
        ),
        rule("LTR%K", "Not Consider", "Consider"),
        rule("LPV", "CONSIDER", "Monthly"),
        rule("RKWI", use_keyword="NO"),
        make_exclusion_rule(
            "LTT",
            "Not Consider - Productivity",
            use_keyword="Yes",
            keyword="productivity",
        ),
        make_exclusion_rule("%8_MRI", "Not Consider-MR-I-Adaptive"),
        make_exclusion_rule("YARD\\", "Not Consider - Site Plan"),
    ]
