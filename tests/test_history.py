"""Tests for table versioning: snapshots, recovery from interrupted runs and time travel reads."""

import pytest

from claimsieve.operators.reports import row_changes
from claimsieve.sources.history import WarehouseHistory
from claimsieve.sources.schemas import create_literal_df
from claimsieve.sources.warehouse import PeriodTable
from tests.builders import collect_rows
from tests.outages import SimulatedFailure

MARCH, APRIL = "202403", "202404"


@pytest.fixture
def history(warehouse):
    return WarehouseHistory(warehouse, ["first", "second"])


@pytest.fixture
def store(spark, warehouse):
    def overwrite_partition(table: str, period: str, *values: int) -> None:
        df = create_literal_df(
            spark, [(period, value) for value in values], "period string, value int"
        )
        warehouse.table(table).replace(df, [period])

    return overwrite_partition


def values(tables, table: str, *periods: str) -> list[int]:
    return [value for _, value in collect_rows(tables.table(table).read(periods))]


def test_as_of_returns_table_state_at_each_version(history, store, warehouse):
    store("first", MARCH, 1)
    for period, value in ((APRIL, 2), (MARCH, 3), (APRIL, 4)):
        run = history.begin("close", [period], {})
        store("first", period, value)
        run.finish()
    assert history.as_of(0).table("first").periods() == [MARCH]
    assert [
        values(history.as_of(version), "first", MARCH, APRIL) for version in (1, 2, 3)
    ] == [[1, 2], [3, 2], [3, 4]]
    assert not history.as_of(3).table("second").exists(APRIL)


@pytest.mark.parametrize(
    ("parameters", "resume", "version", "left"),
    [
        ({"rate": 1}, True, 1, [2]),
        ({"rate": 1}, False, 2, [1]),
        ({"rate": 2}, True, 2, [1]),
    ],
    ids=["resumed", "started anew", "other parameters"],
)
def test_partial_writes_are_not_exposed_as_a_version(
    history, store, warehouse, parameters, resume, version, left
):
    store("first", APRIL, 1)
    store("second", APRIL)
    history.begin("close", [APRIL], {"rate": 1}).record("first")
    store("first", APRIL, 2)
    with pytest.raises(ValueError, match="no finished version 1"):
        history.as_of(1)
    assert values(history.as_of(), "first", APRIL) == [1]

    run = history.begin("close", [APRIL], parameters, resume)
    assert (run.version, values(warehouse, "first", APRIL)) == (version, left)
    assert run.finished_jobs() == ["first"] * (version == 1)
    store("second", APRIL, 3)
    run.finish()
    assert [values(history.as_of(0), table, APRIL) for table in history.tables] == [
        [1],
        [],
    ]


def test_run_is_not_recorded_when_snapshot_fails(history, store, monkeypatch):
    store("first", APRIL, 1, 2)
    original_replace = PeriodTable.replace

    def fail_after_partial_write(table, df, periods=()):
        original_replace(table, df.where("value = 1"), periods)
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(PeriodTable, "replace", fail_after_partial_write)
        history.begin("close", [APRIL], {})
    assert history.runs() == []
    history.begin("close", [APRIL], {}, resume=True)
    store("first", APRIL)
    assert values(history.as_of(), "first", APRIL) == [1, 2]


def test_row_changes_is_null_safe_and_counts_duplicates(spark):
    amounts_by_version = {1: [1, None, None, 5], 4: [None, 5, 5, 7]}
    snapshots = {
        version: create_literal_df(
            spark,
            [(APRIL, amount) for amount in amounts_by_version[version]],
            "period string, amount int",
        )
        for version in amounts_by_version
    }
    assert collect_rows(row_changes(snapshots, [1, 4, 6], "amount").drop("period")) == [
        (1, 4, 6, 4, 0),
        (4, 4, 17, 2, 2),
        (6, 0, 0, 0, 4),
    ]
