"""Tests for the override register: holds, waivers and listed schemes."""

from itertools import product
from pathlib import Path

import pytest

from claimsieve import OverrideRegister, cli
from claimsieve.operators.overrides import scheme_overrides
from claimsieve.sources.schemas import create_literal_df
from tests.builders import collect_rows

FEBRUARY, MARCH = "202402", "202403"


@pytest.fixture
def register(warehouse):
    return OverrideRegister(warehouse)


def test_overrides_apply_only_to_matching_code_period_and_action(spark, register):
    register.add(
        [
            *[(FEBRUARY, "hold", "ending", "MRI")] * 2,
            *[(FEBRUARY, "hold", "exception", code) for code in ("B_MRI", "C_MRI")],
            (FEBRUARY, "hold", "code", "C_MRI"),
            (FEBRUARY, "waive", "ending", "_MRI"),
            (FEBRUARY, "list", "pattern", "_X%I"),
            (MARCH, "hold", "code", "A%"),
        ]
    )
    codes = ["A_MRI", "B_MRI", "C_MRI", "CXMRI", "a_mri", "A_MRI ", "A%", "I"]
    schemes = create_literal_df(
        spark, product((FEBRUARY, MARCH), codes), "period string, scheme_code string"
    )
    override_flags = scheme_overrides(schemes, register.entries())
    assert override_flags.count() == 2 * len(codes)
    assert collect_rows(override_flags.where("held OR waived OR listed")) == [
        (FEBRUARY, "A_MRI", True, True, False),
        (FEBRUARY, "B_MRI", False, True, False),
        (FEBRUARY, "CXMRI", True, False, True),
        (FEBRUARY, "C_MRI", True, True, False),
        (MARCH, "A%", True, False, False),
    ]


def test_update_rewrites_only_the_affected_partition(register, warehouse):
    hold_entry = (FEBRUARY, "hold", "code", "A")
    waiver_entry = (MARCH, "waive", "code", "A")
    assert register.withdraw([hold_entry]) == [] and not register.exists()
    assert register.add([hold_entry, waiver_entry]) == [FEBRUARY, MARCH]
    february_files = sorted(
        Path(warehouse.table("overrides").folder(FEBRUARY)).iterdir()
    )
    assert register.add([hold_entry]) == []
    assert register.withdraw([waiver_entry, (FEBRUARY, "hold", "code", "a")]) == [MARCH]
    assert register.digests([FEBRUARY, MARCH]).keys() == {FEBRUARY}
    assert (
        cli.main(
            ["override", MARCH, "list", "--ending", "Z", "--warehouse", warehouse.root]
        )
        == 0
    )
    assert collect_rows(register.entries()) == [
        hold_entry,
        (MARCH, "list", "ending", "Z"),
    ]
    assert (
        sorted(Path(warehouse.table("overrides").folder(FEBRUARY)).iterdir())
        == february_files
    )


@pytest.mark.parametrize(
    "entry",
    [
        ("2024-02", "hold", "code", "A"),
        (FEBRUARY, "Hold", "code", "A"),
        (FEBRUARY, "hold", "code", None),
        (FEBRUARY, "hold", "ending", ""),
        (FEBRUARY, "hold", "pattern", "A\\"),
    ],
)
def test_rejects_entire_batch_if_any_entry_is_invalid(register, entry):
    with pytest.raises(ValueError, match="Not an override"):
        register.add([(FEBRUARY, "hold", "code", "sound"), entry])
    assert not register.exists()
