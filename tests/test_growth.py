"""Tests that driver memory, shuffle volume and task size stay small as claims, schemes and retailers grow."""

import re

import pytest
from pyspark.sql import functions as F

from claimsieve import AuditPlan, Inputs, RunWindow
from claimsieve.config import SchemeSelection
from claimsieve.operators import (
    ledger,
    master,
    overrides,
    pricing,
    rates,
    readiness,
    relational,
    returns,
    risk,
)
from claimsieve.operators.relational import build_membership_filter
from claimsieve.plans import loads
from claimsieve.queries.catalog import QUERIES
from claimsieve.sources import buckets
from claimsieve.sources.staging import materialize
from tests.builders import (
    claim,
    make_inputs,
    line,
    collect_rows,
    slab,
    workbook,
    write_tables,
)
from tests.plans import (
    LONG_METADATA_CONF,
    find_broadcast_tables,
    get_physical_plan,
    settings,
    find_operators_before_join,
)
from tests.test_scale import recorded_writes
from tests.worked_month import build_worked_example_tables

SMALL_TABLES = {"products", "brand_map", "release_rules", "branches"}


@pytest.fixture(autouse=True)
def whole_paths_in_plans(spark):
    with settings(spark, LONG_METADATA_CONF):
        yield


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return Inputs(
        spark,
        write_tables(tmp_path_factory.mktemp("month"), **build_worked_example_tables()),
    )


@pytest.fixture(scope="module")
def audited(spark, inputs):
    """Return an audit of both cycles and the physical plans of every write up to the distributor statement."""
    with recorded_writes(spark, {}) as write_plans:
        plan = AuditPlan(inputs)
        plan.written("distributor_statement")
    return plan, "\n".join(write_plans)


def test_statement_broadcasts_only_small_tables(audited):
    _, write_plans = audited
    # The use_number broadcast holds only one offset per task.
    assert find_broadcast_tables(write_plans) == SMALL_TABLES | {"use_number"}


def test_reconciliation_does_not_broadcast_ledgers(audited):
    plan, _ = audited
    assert (
        find_broadcast_tables(get_physical_plan(plan.payout_reconciliation))
        <= SMALL_TABLES
    )


def test_audit_lines_do_not_broadcast_scheme_profiles(audited):
    plan, _ = audited
    assert (
        find_broadcast_tables(get_physical_plan(plan.statement_audit_lines))
        <= SMALL_TABLES
    )


def test_restatement_does_not_broadcast_claims_or_masters(inputs):
    affected_periods_df = returns.find_affected_periods(
        inputs.claims, inputs.document_lines, RunWindow()
    )
    for df in (affected_periods_df, AuditPlan(inputs).readiness_check):
        assert not find_broadcast_tables(get_physical_plan(df))


def test_bucket_count_scales_with_line_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "_ROWS_PER_BUCKET", 100)
    inputs = make_inputs(spark, tmp_path, lines=[line(f"I{i}") for i in range(1000)])
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        sold_goods_df = AuditPlan(inputs).written("sold_goods")
    row_counts = [
        count
        for _, count in sold_goods_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(row_counts) == 1000 and max(row_counts) < 150


def test_feed_aggregation_adds_no_extra_shuffle(inputs):
    plan = AuditPlan(inputs)
    assert get_physical_plan(plan.claims).count("Exchange") == 1
    assert get_physical_plan(plan.sold_goods).count("Exchange") == 3


def test_deductions_prefilter_claims_before_shuffle(audited):
    plan, _ = audited
    deductions_plan = get_physical_plan(plan.deductions)
    assert re.search(
        r"Filter .*xxhash64\(scheme_code", deductions_plan
    ) and not find_broadcast_tables(deductions_plan)
    assert len(find_operators_before_join(deductions_plan, "/ledger_amounts-")) == 1


def test_ledger_joins_findings_without_shuffling_claims(audited):
    month_end, _ = audited
    for plan in (month_end, month_end.first_half):
        ledger_plan = get_physical_plan(plan.claim_ledger)
        claim_operators = find_operators_before_join(ledger_plan, "/claims-")[0]
        assert (
            not {"Union", "Exchange"} & set(claim_operators)
            and "Bucketed: true" in ledger_plan
        )


def test_skewed_scheme_is_priced_across_partitions_without_reshuffling_goods(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(master, "_CLAIMS_PER_LANE", 5)
    qty_by_invoice = {f"I{i}": 1 + i % 20 for i in range(400)}
    # This many members saturate the approximate prefilter, so only the exact comparison rejects product B.
    members = "|".join(["A", *map(str, range(500))])
    tables = {
        "claims": [claim(invoice_id) for invoice_id in qty_by_invoice],
        "lines": [
            line(invoice_id, qty, product_id=product_id)
            for invoice_id, qty in qty_by_invoice.items()
            for product_id in "AB"
        ],
        "scheme_master": [
            slab(1, 9, 5, members=members),
            slab(10, 99, 10, members=members),
        ],
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        plan = AuditPlan(make_inputs(spark, tmp_path, **tables))
        priced_df = pricing.price_baskets(plan.eligible_baskets, plan.rate_terms)
        post_join_plan = get_physical_plan(priced_df).partition("SortMergeJoin")[0]
        partition_counts = priced_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        post_join_plan.count("Exchange") == 1
        and max(count for _, count in partition_counts) < 150
    )
    expected_discounts = {
        invoice_id: qty * (5 if qty < 10 else 10)
        for invoice_id, qty in qty_by_invoice.items()
    }
    assert (
        dict(collect_rows(plan.expected_discount, "invoice_id", "expected"))
        == expected_discounts
    )


def test_return_audit_filters_out_invoices_without_returns_before_shuffle(
    spark, tmp_path
):
    invoice_ids = [f"I{i}" for i in range(300)]
    claims = [*map(claim, invoice_ids), claim("R1", -10)]
    lines = [*map(line, invoice_ids), line("R1", -1, original_invoice_id="I7")]
    plan = AuditPlan(
        make_inputs(spark, tmp_path, claims=claims, lines=lines, scheme_master=[slab()])
    )
    candidate_invoices = collect_rows(plan.history, "invoice_id")
    assert ("I7",) in candidate_invoices and len(candidate_invoices) < 10
    assert "xxhash64(document_id" in get_physical_plan(plan.original_goods)


def test_risk_scoring_does_not_broadcast(audited):
    plan, _ = audited
    labelled_df = risk.label_claims(*plan.all_written("claims", "rate_audit"))
    scored_df = risk.RiskModel.fit(labelled_df, plan.rate_terms).score(
        labelled_df, plan.rate_terms
    )
    assert not find_broadcast_tables(get_physical_plan(scored_df))


def test_membership_filter_collects_few_bytes_per_key_to_driver(spark, monkeypatch):
    keys_df = spark.range(50_000).selectExpr("string(id) AS key")
    collected_tables = []
    original_to_arrow = type(keys_df).toArrow
    monkeypatch.setattr(
        type(keys_df),
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    assert keys_df.where(build_membership_filter(keys_df, "key")).count() == 50_000
    assert 0 < sum(table.nbytes for table in collected_tables) < 7 * 50_000


def test_ledger_amounts_join_headers_only_for_pending_date_checks(spark, messy_dir):
    month_end = AuditPlan(Inputs(spark, messy_dir))
    for plan in (month_end.first_half, month_end):
        with recorded_writes(spark, {}) as write_plans:
            amounts_df = plan.ledger_amounts
        (header_join_plan,) = [
            write_plan for write_plan in write_plans if "min(invoice_date" in write_plan
        ]
        assert (
            "IsNotNull(pending)" in header_join_plan
            and "/claims-" not in header_join_plan
        )
        assert collect_rows(amounts_df) == collect_rows(
            plan.claim_ledger.drop(*ledger.DETAIL_COLUMNS)
        )
        dated_amounts_df = amounts_df.where(
            F.input_file_name().contains("/dated_amounts-")
        )
        assert 0 < dated_amounts_df.count() < amounts_df.count() / 2


def test_channel_findings_prefilter_invoices_before_shuffle(audited):
    plan, _ = audited
    claims_df, mismatches_df = plan.all_written("claims", "channel_mismatches")
    assert re.search(
        r"Filter .*xxhash64\(invoice_id",
        get_physical_plan(ledger.with_channel_findings(claims_df, mismatches_df)),
    )


@pytest.mark.parametrize(
    "name", ["disallowance_components", "disallowance_trend", "compliance_kpis"]
)
def test_disallowance_metrics_skip_retailer_and_header_joins(spark, inputs, name):
    with recorded_writes(spark, {}) as write_plans:
        query_plan = get_physical_plan(QUERIES[name](spark, inputs.folder))
    assert "/invoice_lines.parquet" not in query_plan
    assert "/retailers.parquet" not in "\n".join([query_plan, *write_plans])


def test_pricing_partition_count_scales_with_lines_per_invoice(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "_ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(master, "_CLAIMS_PER_LANE", 1)
    invoice_ids = [f"I{i}" for i in range(100)]
    product_ids = [f"P{i}" for i in range(10)]
    tables = {
        "claims": [claim(invoice_id) for invoice_id in invoice_ids],
        "lines": [
            line(invoice_id, product_id=product_id)
            for invoice_id in invoice_ids
            for product_id in product_ids
        ],
        "scheme_master": [slab(members="|".join(product_ids))],
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        plan = AuditPlan(make_inputs(spark, tmp_path, **tables))
        partition_counts = (
            plan.eligible_baskets.groupBy(F.spark_partition_id()).count().collect()
        )
    row_counts = [count for _, count in partition_counts]
    assert (
        sum(row_counts) == plan.eligible_baskets.count() > 0
        and max(row_counts) < sum(row_counts) / 5
    )


def test_single_cycle_plan_omits_early_sub_brandform(inputs):
    assert "early_sub_brandform" not in get_physical_plan(
        AuditPlan(inputs).eligible_baskets
    )


def test_returned_goods_aggregation_adds_no_extra_shuffle(inputs):
    post_join_plan = get_physical_plan(AuditPlan(inputs).returned_goods).partition(
        "SortMergeJoin"
    )[0]
    assert post_join_plan.count("Exchange") == 1


@pytest.mark.parametrize("ranges_per_core", [1, 3])
def test_use_number_range_partitions_scale_with_row_count(
    spark, monkeypatch, ranges_per_core
):
    monkeypatch.setattr(relational, "_ROWS_PER_RANGE", 10)
    num_partitions = ranges_per_core * spark.sparkContext.defaultParallelism
    key_exprs = ("'202404' AS period", "'S' AS scheme_code", "'R' AS retailer_id")
    uses_df = spark.range(10 * num_partitions).selectExpr(
        *key_exprs, "date'2024-04-05' AS ship_date", "id AS invoice_id"
    )
    with recorded_writes(
        spark, {"spark.sql.shuffle.partitions": "1000"}
    ) as write_plans:
        numbered_df = rates.add_use_number(uses_df)
    assert re.findall(r"rangepartitioning\(.*?, (\d+)\)", "\n".join(write_plans)) == [
        str(num_partitions)
    ]
    assert collect_rows(numbered_df, "invoice_id", "use_number") == [
        (i, i + 1) for i in range(10 * num_partitions)
    ]


def test_settlement_changes_do_not_broadcast_ledgers(spark):
    def materialize_ledger(past_settlement_expr: str):
        key_exprs = (
            "'202404' AS period",
            "id AS invoice_id",
            "'S' AS scheme_code",
            "date'2024-04-05' AS ship_date",
        )
        amount_exprs = (
            "9 AS amount",
            "0 AS settlement_disallowance",
            "0 AS return_disallowance",
        )
        other_exprs = (
            "'D' AS distributor_id",
            "'' AS monthly_remark",
            f"{past_settlement_expr} AS past_settlement",
        )
        return materialize(
            spark.range(100).selectExpr(*key_exprs, *amount_exprs, *other_exprs),
            "ledger",
        )

    changes_df = ledger.settlement_changes(
        materialize_ledger("id < 3"), materialize_ledger("id < 5")
    )
    assert [row.invoice_id for row in sorted(changes_df.collect())] == [3, 4]
    assert "Broadcast" not in get_physical_plan(changes_df)


def test_load_does_not_broadcast_workbook_rows(spark, warehouse, tmp_path):
    headers = ["initiativecode", "initiativestartdate", "initiativeenddate"]
    settlement_rows = [[f"S{i}", "20240430", "20240420"] for i in range(50)]
    inputs = make_inputs(
        spark,
        tmp_path,
        workbooks=[workbook("Apr-24/Settlement.xlsx", headers, *settlement_rows)],
    )
    with recorded_writes(spark, {}) as write_plans:
        loads.load_settlements(inputs.workbooks, warehouse)
    assert collect_rows(
        warehouse.table(loads.SHEET_TABLES["settlement"]).read(), "scheme_code"
    ) == sorted((code,) for code, *_ in settlement_rows)
    assert "/settlement-rows-" in write_plans[-1] and "Broadcast" not in "\n".join(
        write_plans
    )


def test_scheme_overrides_are_not_broadcast(spark):
    schemes_df = spark.range(100).selectExpr(
        "'202404' AS period", "'S' || id AS scheme_code"
    )
    overrides_df = materialize(
        schemes_df.withColumn("held", F.col("scheme_code").like("S_7")),
        "scheme_overrides",
    )
    held_df = overrides.with_override(
        schemes_df, "held", SchemeSelection(), overrides_df
    ).where("held")
    assert sorted(row.scheme_code for row in held_df.collect()) == [
        f"S{tens}7" for tens in range(1, 10)
    ]
    assert "Broadcast" not in get_physical_plan(held_df)


def test_feed_join_partition_count_scales_with_line_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "_ROWS_PER_BUCKET", 100)
    inputs = make_inputs(spark, tmp_path, lines=[line(f"I{i}") for i in range(1000)])
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        sold_goods_df = AuditPlan(inputs).sold_goods
        assert (
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]",
                get_physical_plan(sold_goods_df),
            )
            == ["10"] * 3
        )
        assert collect_rows(sold_goods_df.groupBy("sub_brandform").count()) == [
            ("FORM A", 1000)
        ]


def test_gap_report_range_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(relational, "_ROWS_PER_RANGE", 100)
    column_exprs = (
        "'202404' AS period",
        "'S' || id AS scheme_code",
        "id * 7 % 600 AS amount",
    )
    gaps_df = materialize(
        spark.range(600).selectExpr(
            *column_exprs, "IF(id < 300, 'no_rule', 'no_master') AS gap"
        ),
        "gaps",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        report_df = readiness.gap_report(gaps_df, "no_rule")
        assert re.findall(
            r"rangepartitioning\(.*?, (\d+)\)", get_physical_plan(report_df)
        ) == ["3"]
        amounts = [row.amount for row in report_df.collect()]
    assert amounts == sorted((i * 7 % 600 for i in range(300)), reverse=True)
