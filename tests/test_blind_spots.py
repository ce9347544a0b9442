"""Tests for queries that report audit coverage gaps, with hand-computed expected results."""

from datetime import date

from claimsieve.queries import intake, ledger, monitoring, rates, returns
from tests.builders import (
    SCHEME_CODE,
    claim,
    line,
    return_line,
    collect_rows,
    rule,
    slab,
    two_slabs,
    write_tables,
)

LATER_DATE = "2024-04-20"


def test_unpriced_claims_report_first_matching_reason(spark, tmp_path):
    claims = [
        claim(invoice_id)
        for invoice_id in ("priced", "no lines", "other product", "too few")
    ]
    claims += [
        claim("ended", scheme_end="2024-03-31"),
        claim("no terms", scheme_code="OTHER"),
    ]
    lines = [
        line("priced"),
        line("ended"),
        line("other product", product_id="B"),
        line("too few", 9),
    ]
    data_dir = write_tables(
        tmp_path, claims=claims, lines=lines, scheme_master=two_slabs()
    )
    assert dict(
        collect_rows(
            rates.find_unpriced_claims(spark, data_dir), "invoice_id", "reason"
        )
    ) == {
        **{"ended": "scheme_ended", "no terms": "no_terms", "no lines": "no_lines"},
        **{"other product": "no_eligible_product", "too few": "no_slab"},
    }


def test_unreversed_return_is_reported_once(spark, tmp_path):
    sale_lines = [line("I1"), line("I1", product_id="B")]
    return_lines = [
        return_line("silent", "I1", 2, LATER_DATE),
        return_line("silent", "I1", 1, "2024-04-18"),
    ]
    return_lines += [
        return_line("reversed", "I1", 1, LATER_DATE),
        return_line("unpromoted", "I1", 1, LATER_DATE, product_id="B"),
    ]
    return_lines += [return_line("before the sale", "I1", 1, "2024-04-01")]
    claims = [claim("I1"), claim("reversed", -10, LATER_DATE)]
    data_dir = write_tables(
        tmp_path,
        claims=claims,
        lines=sale_lines + return_lines,
        scheme_master=two_slabs(),
    )
    actual = collect_rows(
        returns.find_unreversed_returns(spark, data_dir),
        "return_id",
        "return_date",
        "returned_gross",
        "amount",
    )
    assert actual == [("silent", date(2024, 4, 18), -300, 200)]


def test_orphan_reversals_report_first_matching_reason(spark, tmp_path):
    original_ids = {"tied": "I1", "no_original": "", "self_return": "self_return"}
    original_ids |= {"original_unclaimed": "I9", "too_old": "old"}
    document_lines = [line("I1"), line("old", day="2024-01-29")]
    document_lines += [
        return_line("goods_unmatched", "I1", 1, LATER_DATE, product_id="B")
    ]
    document_lines += [
        return_line(return_id, original_id, 1, LATER_DATE)
        for return_id, original_id in original_ids.items()
    ]
    reversal_ids = [*original_ids, "goods_unmatched", "no_document"]
    claims = [
        claim("I1"),
        claim("old", ship_date="2024-01-29"),
        *(claim(reversal_id, -10, LATER_DATE) for reversal_id in reversal_ids),
    ]
    data_dir = write_tables(
        tmp_path,
        claims=claims,
        document_lines=document_lines,
        scheme_master=two_slabs(),
    )
    actual = collect_rows(
        returns.find_orphan_reversals(spark, data_dir), "invoice_id", "reason"
    )
    assert actual == [
        (reversal_id, reversal_id) for reversal_id in sorted(reversal_ids[1:])
    ]


def test_detects_over_returned_and_never_sold_products(spark, tmp_path):
    document_lines = [
        line("I1", 4),
        line("I2", 4),
        line("I2", 5, product_id=None),
        line("I3", 4),
    ]
    document_lines += [
        return_line("R1", "I1", 3, LATER_DATE),
        return_line("R2", "I1", 2, "2024-05-02", product_id=" A"),
    ]
    document_lines += [
        return_line("R3", invoice_id, 5, LATER_DATE, product_id="B")
        for invoice_id in ("I1", "I2", "unknown")
    ]
    document_lines += [return_line("R4", "I3", 4, LATER_DATE)]
    assert collect_rows(
        returns.find_over_returned_products(
            spark, write_tables(tmp_path, document_lines=document_lines)
        )
    ) == [
        ("I1", "A", 4, 5, date(2024, 5, 2), False),
        ("I1", "B", 0, 5, date(2024, 4, 20), False),
        ("I2", "B", 0, 5, date(2024, 4, 20), True),
    ]


def test_reports_missed_clawback_for_second_half_return_on_first_half_claim(
    spark, tmp_path
):
    # Of 20 units, 5 are returned by day 14: 150 claimed, 75 earned. After 6 more: 90 claimed, 0 earned.
    returns_by_id = {
        "R1": ("twice", 5, "2024-04-10"),
        "R2": ("twice", 6, LATER_DATE),
        "R3": ("in time", 5, "2024-04-10"),
    }
    claims = [claim("twice"), claim("in time")]
    claims += [
        claim(return_id, -10 * qty, day)
        for return_id, (_, qty, day) in returns_by_id.items()
    ]
    lines = [
        line("twice"),
        line("in time"),
        *(return_line(return_id, *args) for return_id, args in returns_by_id.items()),
    ]
    data_dir = write_tables(
        tmp_path,
        claims=claims,
        lines=lines,
        scheme_master=two_slabs(),
        release_rules=[rule()],
    )
    missed_df = ledger.missed_return_disallowance(spark, data_dir)
    assert collect_rows(missed_df, "invoice_id", "due", "taken", "missed") == [
        ("twice", 90, 75, 15)
    ]


def test_strict_rules_impact_reports_extra_amount_per_rule(spark, tmp_path):
    master = [slab(), slab(group_name="Group_Level2", members="B")]
    master += [slab(scheme_code="VARIED", members="A|B", min_variety=2)]
    sale_lines = [
        line("one group"),
        line("narrowed", 10),
        line("narrowed", 10, product_id="B"),
    ]
    claims = [
        claim("one group"),
        claim("narrowed", scheme_code="VARIED"),
        claim("R1", -100, LATER_DATE, "VARIED"),
    ]
    document_lines = [
        *sale_lines,
        return_line("R1", "narrowed", 10, LATER_DATE, product_id="B"),
    ]
    data_dir = write_tables(
        tmp_path,
        claims=claims,
        lines=sale_lines,
        document_lines=document_lines,
        scheme_master=master,
    )
    actual = collect_rows(
        monitoring.strict_rules_impact(spark, data_dir),
        "invoice_id",
        "rule",
        "current_amount",
        "extra",
    )
    assert actual == [
        ("narrowed", "variety", 0, 100),
        ("one group", "all_groups", 0, 200),
    ]


def test_stacked_schemes_count_once_per_invoice_with_shared_products(spark, tmp_path):
    master = [
        slab(members="A|B"),
        slab(scheme_code="TOO", members="A|B"),
        slab(scheme_code="APART", members="C"),
    ]
    claims = [
        claim("I1", 30),
        claim("I2", 30),
        claim("I1", 4, scheme_code="TOO"),
        claim("I2", 4, scheme_code="TOO"),
    ]
    claims += [
        claim("I1", scheme_code="APART"),
        claim("I3"),
        claim("I3", -1, scheme_code="TOO"),
    ]
    lines = [
        line(invoice_id, product_id=product_id)
        for invoice_id in ("I1", "I2", "I3")
        for product_id in "ABC"
    ]
    data_dir = write_tables(tmp_path, claims=claims, lines=lines, scheme_master=master)
    assert collect_rows(rates.find_stacked_schemes(spark, data_dir)) == [
        ("202404", SCHEME_CODE, "TOO", 2, 60, 8)
    ]


def test_return_inherits_sub_channel_only_when_missing(spark, tmp_path):
    sub_channels = {"I1": "Kiosk", "I2": "Depot", "D-24-R1": "Own"}
    invoice_lines = [
        line(invoice_id, txn_customer_type=sub_channel)
        for invoice_id, sub_channel in sub_channels.items()
    ]
    document_lines = [
        return_line(return_id, original_id, 1, LATER_DATE)
        for return_id in ("D-24-R1", "D-24-R2")
        for original_id in ("I1", "I2")
    ]
    claims = [
        claim(invoice_id) for invoice_id in ("D-24-R1", "D-24-R2", "D-24-R3", "D-24-I1")
    ]
    data_dir = write_tables(
        tmp_path,
        claims=claims,
        invoice_lines=invoice_lines,
        document_lines=document_lines,
    )
    assert collect_rows(returns.resolve_return_subchannels(spark, data_dir)) == [
        ("D-24-R1", "Own", False),
        ("D-24-R2", "Depot", True),
        ("D-24-R3", None, False),
    ]


def test_line_feed_reconciliation_compares_totals(spark, tmp_path):
    invoice_lines = [
        line("same", 1),
        line("same", 2, product_id="A "),
        line("differs", 2),
        line("billed", 1, product_id=None),
    ]
    document_lines = [line("same", 3), line("differs", 3), line("documented", None)]
    data_dir = write_tables(
        tmp_path, invoice_lines=invoice_lines, document_lines=document_lines
    )
    assert collect_rows(intake.line_feed_reconciliation(spark, data_dir)) == [
        ("billed", "", "invoice_only", 1, 100, None, None),
        ("differs", "A", "different", 2, 200, 3, 300),
        ("documented", "A", "document_only", None, None, 0, 0),
    ]
