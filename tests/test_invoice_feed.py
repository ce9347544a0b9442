"""Tests for the stored invoice feed and its invoice headers."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimsieve import Inputs, InvoiceFeed, Warehouse, cli
from claimsieve.plans.loads import get_current_inputs
from claimsieve.sources.buckets import BucketedTable, BucketSpec
from tests.builders import make_df, line, collect_rows, write_table, write_tables
from tests.outages import SimulatedFailure
from tests.plans import NO_BROADCAST_CONF, get_physical_plan, settings

HEADER_COLUMNS = (
    "invoice_id",
    "retailer_id",
    "channel",
    "first_period",
    "last_period",
    "line_count",
    "gross",
)
JANUARY = [line("old", 1, "2024-01-10")]
FEBRUARY = [
    line("split", 2, "2024-02-28", channel="A"),
    *[line("gone", None, "2024-02-10", retailer_id=None)] * 2,
]
MARCH = [line("split", 3, "2024-02-28", channel="B", period="202403")]


@pytest.fixture
def deliver(spark, warehouse):
    return lambda period, lines: InvoiceFeed(warehouse, buckets=3).deliver(
        period, make_df(spark, "invoice_lines", lines)
    )


def test_reloading_a_period_overwrites_only_affected_partitions(
    warehouse, deliver, tmp_path
):
    assert [
        deliver(*batch)
        for batch in (("202403", MARCH), ("202401", JANUARY), ("202402", FEBRUARY))
    ] == [
        ["202403"],
        ["202401"],
        ["202402", "202403"],
    ]
    january_header = ("old", "R1", None, "202401", "202401", 1, 100)
    assert collect_rows(InvoiceFeed(warehouse).headers(), *HEADER_COLUMNS) == [
        ("gone", None, None, "202402", "202402", 2, 0),
        january_header,
        ("split", "R1", "A", "202402", "202403", 2, 500),
    ]

    january_files = set(Path(warehouse.root).glob("*/*period=202401/*.parquet"))
    # Corrupt the other periods' line files so that any attempt to read them fails.
    for path in Path(warehouse.root).glob("invoice_lines/period=20240[13]/*.parquet"):
        path.write_bytes(b"unreadable")
    write_table(tmp_path / "nothing.parquet", "invoice_lines", [])
    assert (
        cli.main(
            [
                "invoices",
                "202402",
                str(tmp_path / "nothing.parquet"),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert collect_rows(InvoiceFeed(warehouse).headers(), *HEADER_COLUMNS) == [
        january_header,
        ("split", "R1", "B", "202403", "202403", 1, 300),
    ]
    assert len(january_files) == 4 and all(path.exists() for path in january_files)


def test_partially_written_headers_are_ignored_until_next_successful_load(
    spark, warehouse, deliver, tmp_path
):
    inputs = Inputs(spark, write_tables(tmp_path / "tables"))
    original_replace = BucketedTable.replace

    def fail_after_first_header_partition(table, df, periods):
        original_replace(table, df, periods[:1])
        if table.period == "first_period":
            raise SimulatedFailure

    deliver("202402", FEBRUARY)
    deliver("202403", MARCH)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(BucketedTable, "replace", fail_after_first_header_partition)
        deliver("202402", [])
    assert get_current_inputs(inputs, warehouse).invoice_headers is None
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="line of another period"
    ):
        deliver("202403", JANUARY)
    deliver("202401", JANUARY)
    assert collect_rows(
        get_current_inputs(inputs, warehouse).invoice_headers, "invoice_id", "gross"
    ) == [
        ("old", 100),
        ("split", 300),
    ]


def test_load_does_not_shuffle_stored_history(spark, deliver, monkeypatch):
    write_plans, original_write = {}, BucketSpec.write

    def record_plan_and_write(bucket_spec, df, path, partition_by):
        write_plans[Path(path).name] = get_physical_plan(
            df.repartition(bucket_spec.count, *bucket_spec.key)
        )
        original_write(bucket_spec, df, path, partition_by)

    monkeypatch.setattr(BucketSpec, "write", record_plan_and_write)
    with settings(spark, NO_BROADCAST_CONF):
        deliver("202401", JANUARY)
    assert (
        "Bucketed: true" in write_plans["invoice_headers"]
        and "Exchange" not in write_plans["invoice_headers"]
    )


@pytest.fixture(scope="module")
def partly_loaded(spark, messy_dir, tmp_path_factory):
    """Return the messy inputs with every invoice feed period except February loaded into the warehouse."""
    inputs = Inputs(spark, messy_dir)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("feed")))
    for (period,) in (
        inputs.invoice_lines.select("period")
        .where("period != '202402'")
        .distinct()
        .collect()
    ):
        InvoiceFeed(warehouse, buckets=3).deliver(
            period, inputs.invoice_lines.where(F.col("period") == period)
        )
    return get_current_inputs(inputs, warehouse)
