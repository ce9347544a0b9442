"""Tests for scheme master and scheme mapping validation, using hand-calculated cases."""

from claimsieve.queries import schemes
from tests.builders import (
    SCHEME_CODE,
    claim,
    collect_rows,
    sheet_row,
    slab,
    write_tables,
)


def make_scheme_mapping(scheme_code: str, *outlet_key: str | None) -> dict:
    return {
        "scheme_code": scheme_code,
        **dict(zip(("distributor_id", "branch_id", "retailer_id"), outlet_key)),
    }


def test_classifies_mapping_scope_and_finds_misplaced_approvals(spark, tmp_path):
    extracted_code = f"{SCHEME_CODE}_A"
    mapping = [
        make_scheme_mapping(extracted_code, "D1", "B1", "R1"),
        make_scheme_mapping("OUTLET", "D1", "B1", "R1"),
        make_scheme_mapping("UNCLAIMED", "D1"),
    ]
    mapping += [
        make_scheme_mapping("WIDE", "D1"),
        make_scheme_mapping("WIDE", "D1", "B1"),
        make_scheme_mapping("WIDE", "D1", None, "R1"),
    ]
    sheets = [
        sheet_row("secondary", code)
        for code in (extracted_code, "OUTLET", "WIDE", "WIDE", "UNMAPPED")
    ]
    claims = [claim(scheme_code=code) for code in (extracted_code, "OUTLET", "WIDE")]
    data_dir = write_tables(
        tmp_path,
        claims=claims,
        scheme_mapping=mapping,
        scheme_sheets=[sheet_row(), *sheets],
    )
    assert collect_rows(
        schemes.classify_scheme_scope(spark, data_dir),
        "scheme_code",
        "scope",
        "scheme_level",
    ) == [
        (
            extracted_code,
            "Extracted schemes from retailer in CS",
            "Retailer Level Scheme",
        ),
        ("OUTLET", "Retailer Level Scheme", "Retailer Level Scheme"),
        ("WIDE", None, "Channel Level Scheme"),
        ("WIDE", "Branch Level Scheme", "Channel Level Scheme"),
        ("WIDE", "Distributor Level Scheme", "Channel Level Scheme"),
    ]
    misplaced_approvals = collect_rows(
        schemes.find_misplaced_approvals(spark, data_dir), "scheme_code", "mapped"
    )
    assert misplaced_approvals == [
        (extracted_code, True),
        ("UNMAPPED", False),
        ("WIDE", True),
    ]


def test_claim_fails_at_first_unmatched_mapping_level(spark, tmp_path):
    claims = [
        claim("granted"),
        claim("any outlet", distributor_id="D2"),
        claim("unmapped", scheme_code="OTHER"),
    ]
    claims += [
        claim("distributor", distributor_id="D3"),
        claim("branch", branch_id=None),
    ]
    claims += [claim("retailer", retailer_id="R2")]
    mapping = [
        make_scheme_mapping(SCHEME_CODE, "D1", "B1", "R1"),
        make_scheme_mapping(SCHEME_CODE, "D2"),
    ]
    data_dir = write_tables(tmp_path, claims=claims, scheme_mapping=mapping)
    unmatched_claims = collect_rows(
        schemes.find_claims_outside_mapping(spark, data_dir), "invoice_id", "failed_at"
    )
    assert unmatched_claims == [
        (level, level) for level in ("branch", "distributor", "retailer")
    ]


def test_detects_slab_overlaps_and_gaps_larger_than_one_step(spark, tmp_path):
    master = [
        slab(*bounds)
        for bounds in ((1, 9), (1, 9), (10, 30), (15, 20), (31, 40), (42, 50), (9, 3))
    ]
    master += [
        slab(*bounds, scheme_code="VALUE", scheme_type="Value")
        for bounds in ((0, 9.99), (10, 19), (20, 30))
    ]
    conflicts_df = schemes.find_slab_conflicts(
        spark, write_tables(tmp_path, scheme_master=master)
    )
    assert collect_rows(
        conflicts_df, "scheme_code", "buy_min", "reached", "conflict"
    ) == [
        (SCHEME_CODE, 15, 30, "overlap"),
        (SCHEME_CODE, 42, 40, "gap"),
        ("VALUE", 20, 19, "gap"),
    ]


def test_brand_matching_prefers_longest_match_per_member(spark, tmp_path):
    master = [slab(members="Sudvara-Liquid mini|Sudvarax")]
    master += [slab(scheme_code="BOTH", members="SUDVARA LIQUID|sudvara bar")]
    brands = [
        {"brand": "Sudvara", "family": "Wash"},
        {"brand": "Sudvara Liquid", "family": None},
    ]
    data_dir = write_tables(
        tmp_path,
        claims=[claim(), claim(scheme_code="BOTH")],
        scheme_master=master,
        brand_map=brands,
    )
    assert collect_rows(schemes.match_most_specific_brands(spark, data_dir)) == [
        ("BOTH", "sudvara", "wash"),
        ("BOTH", "sudvara liquid", None),
        (SCHEME_CODE, "sudvara liquid", None),
    ]


def test_master_feed_comparison_detects_type_variety_and_null_member_differences(
    spark, tmp_path
):
    overrides_by_code = {
        "SAME": {},
        "TYPE": {"scheme_type": "Value"},
        "VARIETY": {"min_variety": 2},
    }
    overrides_by_code["BARE"] = {"members": None, "rate": 5}
    master = [slab(scheme_code="MAIN ONLY")]
    for code, overrides in overrides_by_code.items():
        master += [
            slab(scheme_code=code, **overrides),
            slab(scheme_code=code, feed="fallback"),
        ]
    assert collect_rows(
        schemes.compare_master_feeds(
            spark, write_tables(tmp_path, scheme_master=master)
        )
    ) == [
        ("BARE", "members", 0, 1),
        ("BARE", "slabs", 1, 1),
        ("TYPE", "slabs", 1, 1),
        ("VARIETY", "limits", 1, 1),
    ]


def test_approved_and_master_terms_are_compared_as_sets(spark, tmp_path):
    terms = {
        "base_condition_product_level": " sku",
        "base_condition_product_list": "b, a,,C",
    }
    data_dir = write_tables(
        tmp_path,
        claims=[
            claim(),
            claim("back", -50),
            claim(ship_date="2024-03-05"),
            claim(scheme_code="no master"),
        ],
        scheme_master=[
            slab(rate=10, members="A| b|"),
            slab(rate=-2.5, valid_to="2024-07-31"),
        ],
        scheme_sheets=[
            sheet_row(applicable_perc="10.00, 7,junk", **terms),
            sheet_row("secondary", applicable_perc="010", start_date="junk"),
            sheet_row("settlement", end_date="1/1/25"),
            sheet_row(scheme_code="no master"),
        ],
    )
    assert collect_rows(
        schemes.audit_approved_terms(spark, data_dir),
        "period",
        "term",
        "value",
        "only_in",
        "claimed",
    ) == [
        ("202404", "end", "2024-07-31", "master", 150),
        ("202404", "product", "C", "approval", 150),
        ("202404", "rate", "-2.5", "master", 150),
        ("202404", "rate", "7.0", "approval", 150),
    ]
