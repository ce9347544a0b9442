"""Tests for the return audit against hand-calculated results. Original invoices default to 20 units claimed at 200."""

import pytest

from claimsieve import AuditPlan, AuditRules, RunWindow, SchemeSelection
from claimsieve.operators.return_chains import return_chain_origins
from tests.builders import (
    claim,
    make_df,
    make_inputs,
    line,
    return_line,
    collect_rows,
    slab,
    two_slabs,
)

RETURN_DATE = "2024-04-10"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return_cases = {
        "lower slab": (5, 50),
        "no slab": (12, 120),
        "full": (20, 200),
        "over-reversed": (5, 150),
    }
    return_cases |= {
        "two documents": (2, 20),
        "damaged": (5, 50),
        "in reach": (5, 50),
        "too old": (5, 50),
    }
    ship_dates = dict.fromkeys(return_cases, "2024-04-05") | {
        "in reach": "2024-01-30",
        "too old": "2024-01-29",
    }
    claims, lines = [], []
    for name, (qty, amount) in return_cases.items():
        txn_type = "Damaged Return " if name == "damaged" else "Saleable RETURN"
        claims += [
            claim(name, 200, ship_dates[name]),
            claim(f"{name} back", -amount, RETURN_DATE),
        ]
        lines += [
            line(name, day=ship_dates[name]),
            return_line(f"{name} back", name, qty, RETURN_DATE, txn_type=txn_type),
        ]
    claims += [
        claim("second document", -20, RETURN_DATE),
        claim("itself", -50, RETURN_DATE),
    ]
    lines += [
        return_line("second document", "two documents", 2, RETURN_DATE),
        return_line("itself", "itself", 5, RETURN_DATE),
    ]
    for name in ("shared", "variety"):
        claims += [
            claim(name, 300, scheme_code=name),
            claim(f"{name} back", -10, RETURN_DATE, name),
        ]
        lines += [line(name, 15), line(name, 10, product_id="B")]
    lines += [
        return_line("shared back", "shared", 5, RETURN_DATE),
        return_line("variety back", "variety", 15, RETURN_DATE),
    ]
    scheme_master = [
        *two_slabs(),
        slab(rate=5, scheme_code="shared", members="A|B"),
        slab(rate=20, scheme_code="shared", group_name="Group_Level2", members="B"),
        slab(scheme_code="variety", members="A|B", min_variety=2),
    ]
    return make_inputs(
        spark,
        tmp_path_factory.mktemp("returns"),
        claims=claims,
        lines=lines,
        scheme_master=scheme_master,
    )


def test_disallows_retained_discount_above_entitlement(inputs):
    audit = AuditPlan(inputs).return_audit
    assert collect_rows(
        audit, "invoice_id", "reversed", "entitlement", "disallowance", "return_kind"
    ) == [
        ("damaged", -50, 200, 0, "Partial Return"),
        ("full", -200, 0, 0, "Full Return"),
        ("in reach", -50, 75, 75, "Partial Return"),
        ("lower slab", -50, 75, 75, "Partial Return"),
        ("no slab", -120, 0, 80, "Partial Return"),
        ("over-reversed", -150, 75, 0, "Partial Return"),
        ("shared", -10, 100, 190, "Partial Return"),
        ("two documents", -40, 80, 80, "Partial Return"),
        ("variety", -10, 100, 190, "Partial Return"),
    ]


def test_mid_month_run_applies_variety_rule_and_waiver(inputs):
    rules = AuditRules(
        enforce_variety=True, waived_returns=SchemeSelection(codes=("shared",))
    )
    audit = AuditPlan(
        inputs, RunWindow.between("2024-04-01", "2024-04-14"), rules
    ).return_audit
    disallowances = dict(collect_rows(audit, "invoice_id", "disallowance"))
    assert (
        disallowances["variety"],
        disallowances["shared"],
        disallowances["too old"],
    ) == (290, 0, 75)


def test_resolves_long_return_chains_and_detects_cycles(spark):
    parents = {f"chain {step}": f"chain {step - 1}" for step in range(1, 71)}
    parents |= {f"ring {step}": f"ring {(step + 1) % 5}" for step in range(5)}
    parents |= {"into ring": "ring 3", "itself": "itself", "stray": "last year"}
    lines = [
        line("chain 0", original_invoice_id=""),
        line("stray", original_invoice_id="zebra"),
    ]
    lines += [
        line(child, original_invoice_id=parent) for child, parent in parents.items()
    ]
    expected = {name: (None, None, "loop") for name in parents} | {
        "stray": ("last year", 1, "unknown")
    }
    expected |= {f"chain {step}": ("chain 0", step, "found") for step in range(1, 71)}
    origins = return_chain_origins(make_df(spark, "document_lines", lines * 2))
    assert collect_rows(origins) == sorted(
        (name, *resolution) for name, resolution in expected.items()
    )
