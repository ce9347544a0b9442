"""Tests that audits on pre-aggregated line feeds match audits on raw lines and do not shuffle the aggregates."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimsieve import (
    AuditPlan,
    DocumentFeed,
    Inputs,
    InvoiceFeed,
    RunWindow,
    Warehouse,
    cli,
)
from claimsieve.plans.jobs import LEDGER
from claimsieve.plans.loads import get_current_inputs
from claimsieve.queries.definitions import with_definitions
from claimsieve.sources.buckets import BucketedTable
from tests.builders import make_df, line, collect_rows, write_table, write_tables
from tests.comparison import assert_tables_equal, run_sql
from tests.outages import SimulatedFailure
from tests.plans import (
    LONG_METADATA_CONF,
    NO_BROADCAST_CONF,
    get_physical_plan,
    settings,
    find_operators_before_join,
)

MARCH = RunWindow.between("2024-03-01", "2024-03-31")
LINE_ITEM_COLUMNS = ("invoice_id", "qty", "sub_brandform", "early_sub_brandform")


@pytest.fixture(scope="module")
def loaded(spark, messy_dir, tmp_path_factory):
    """Return the messy inputs with both feeds loaded into the warehouse. The first load sets the bucket count."""
    inputs = Inputs(spark, messy_dir)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("feeds")))
    for feed in (DocumentFeed(warehouse, buckets=3), InvoiceFeed(warehouse, buckets=5)):
        feed.deliver_missing(getattr(inputs, feed.name))
    return get_current_inputs(inputs, warehouse)


@pytest.mark.parametrize("audit", ["rate_audit", "return_audit"])
def test_findings_from_aggregates_match_raw_lines_in_both_cycles(
    spark, loaded, messy_dir, audit
):
    mid_month_df, month_end_df = AuditPlan(loaded, MARCH).in_both_cycles(audit)
    expected = run_sql(
        with_definitions(f"FROM {audit} WHERE period = '202403'", audit), messy_dir
    )
    assert expected.num_rows > 0
    assert_tables_equal(month_end_df, expected)
    assert collect_rows(mid_month_df) == collect_rows(
        getattr(AuditPlan(Inputs(spark, messy_dir), MARCH.first_half()), audit)
    )


def test_bucketed_feeds_are_not_shuffled_in_joins(spark, loaded):
    plan = AuditPlan(loaded, MARCH)
    with settings(spark, NO_BROADCAST_CONF | LONG_METADATA_CONF):
        sold_goods_plan = get_physical_plan(plan.sold_goods)
        original_goods_plan = get_physical_plan(plan.original_goods)
    assert (
        sold_goods_plan.count("Bucketed: true") == 2
        and "Exchange" not in sold_goods_plan
    )
    (operators,) = find_operators_before_join(original_goods_plan, "/document_goods")
    assert (
        not {"Exchange", "Sort"} & set(operators)
        and "/document_lines" not in original_goods_plan
    )


def test_unloaded_periods_fall_back_to_raw_lines(spark, messy_dir, warehouse):
    inputs = Inputs(spark, messy_dir)
    for feed in (DocumentFeed(warehouse), InvoiceFeed(warehouse)):
        feed.deliver("202402", getattr(inputs, feed.name).where("period = '202402'"))
    aggregated_plan = AuditPlan(get_current_inputs(inputs, warehouse), MARCH)
    raw_plan = AuditPlan(inputs, MARCH)
    assert (
        collect_rows(aggregated_plan.sold_goods)
        == collect_rows(raw_plan.sold_goods)
        != []
    )
    assert (
        collect_rows(aggregated_plan.remaining_baskets)
        == collect_rows(raw_plan.remaining_baskets)
        != []
    )


def test_stale_aggregates_are_ignored(spark, warehouse, tmp_path):
    def get_aggregate_status_and_goods() -> tuple[bool, list]:
        current_inputs = get_current_inputs(inputs, warehouse)
        return current_inputs.sale_forms is not None, collect_rows(
            AuditPlan(current_inputs, MARCH).sold_goods, *LINE_ITEM_COLUMNS
        )

    def fail_write(*_):
        raise SimulatedFailure

    inputs = Inputs(spark, write_tables(tmp_path / "tables"))
    feed = DocumentFeed(warehouse)
    sale_line = line("I", 2, "2024-03-05")
    late_line = line("I", 3, "2024-03-20", sub_brandform="a", period="202404")
    InvoiceFeed(warehouse).deliver(
        "202403", make_df(spark, "invoice_lines", [sale_line, sale_line])
    )
    feed.deliver("202403", make_df(spark, "document_lines", [sale_line]))
    assert get_aggregate_status_and_goods() == (True, [("I", 4, "FORM A", "FORM A")])

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(BucketedTable, "replace", fail_write)
        feed.deliver(
            "202403",
            make_df(spark, "document_lines", [sale_line | {"sub_brandform": "b"}]),
        )
    assert get_aggregate_status_and_goods() == (False, [("I", 4, "B", "B")])

    write_table(tmp_path / "april.parquet", "document_lines", [late_line])
    assert (
        cli.main(
            [
                "documents",
                "202404",
                str(tmp_path / "april.parquet"),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert get_aggregate_status_and_goods() == (True, [("I", 4, "A", "B")])
    assert feed.deliver("202403", make_df(spark, "document_lines", [])) == ["202403"]
    assert get_aggregate_status_and_goods() == (True, [("I", 4, "A", None)])


def test_skewed_invoice_id_is_distributed_across_buckets(spark, warehouse):
    repeated_df = make_df(spark, "document_lines", [line()]).withColumn(
        "n", F.expr("explode(sequence(0, 19999))")
    )
    lines_df = repeated_df.withColumns(
        {
            "product_id": F.expr("string(n % 400)"),
            "retailer_id": F.expr("string(n % 200)"),
        }
    )
    DocumentFeed(warehouse, buckets=4).deliver("202404", lines_df.drop("n"))
    for aggregate in DocumentFeed.sums:
        row_counts = [
            pq.read_metadata(path).num_rows
            for path in Path(warehouse.path(aggregate.table)).rglob("*.parquet")
        ]
        assert sum(row_counts) == 400 and max(row_counts) < 150
