"""Tests for the query plan properties that let the jobs scale far beyond the test data."""

import random
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from claimsieve import AuditPlan, Inputs, RunWindow
from claimsieve.operators.relational import (
    keep_first_per_key,
    lookup,
    build_membership_filter,
    add_row_number,
    salted_lookup,
)
from claimsieve.operators.release_rules import match_rules
from claimsieve.session import RELEASE_UNUSED, release_unused_resources
from claimsieve.sources.staging import materialize
from tests.builders import claim, make_df, make_inputs, line, collect_rows, rule
from tests.plans import (
    LONG_METADATA_CONF,
    NO_BROADCAST_CONF,
    get_physical_plan,
    settings,
    find_operators_before_join,
)

TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_lookup_uses_skew_join_when_lookup_table_is_grouped_by_join_key(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 500) AS key"
    )
    lookup_df = spark.range(500).groupBy(F.col("id").alias("key")).count()
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        joined = lookup(skewed_df, lookup_df, "key")
        assert len(joined.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined)


def test_range_partitioned_row_numbers_match_window_function(spark):
    rng = random.Random(1)
    values = [
        (rng.choice(["hot", "hot", f"cold {rng.randrange(50)}"]), rng.random())
        for _ in range(5000)
    ]
    df = spark.createDataFrame(values, "key string, time double")
    with settings(spark, TINY_PARTITIONS_CONF):
        numbered = add_row_number(df, ["key"], ["time"], "number")
        assert len(numbered.inputFiles()) > 4
        expected_row_number = F.row_number().over(
            Window.partitionBy("key").orderBy("time")
        )
        assert collect_rows(numbered) == collect_rows(
            df.withColumn("number", expected_row_number)
        )


def test_driver_with_free_memory_runs_garbage_collection_only_on_request(spark):
    assert not release_unused_resources(spark)
    with settings(spark, {RELEASE_UNUSED: "true"}):
        assert release_unused_resources(spark)


def test_keep_first_per_key_applies_group_limit_before_shuffle(spark):
    deduplicated = keep_first_per_key(
        spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(deduplicated)
    )


@contextmanager
def recorded_writes(spark, values: dict[str, str]):
    """Temporarily apply the given Spark settings and capture the physical plan of each Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, values | LONG_METADATA_CONF
    ):
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture(scope="module")
def unbroadcast_close(spark, messy_dir):
    """Return one month's site summary and the physical plans of its writes, with broadcast joins disabled."""
    with recorded_writes(spark, NO_BROADCAST_CONF) as plans:
        plan = AuditPlan(
            Inputs(spark, messy_dir), RunWindow.between("2024-03-01", "2024-03-31")
        )
        return plan.written("site_summary"), "\n".join(plans)


@pytest.mark.parametrize(
    ("table", "day"), [("claims", "ship_date"), ("document_lines", "document_date")]
)
def test_date_filter_is_pushed_down_to_every_scan(unbroadcast_close, table, day):
    _, plans = unbroadcast_close
    scans = [scan for scan in plans.splitlines() if f"/{table}.parquet" in scan]
    assert scans and all(f"LessThanOrEqual({day},2024-03-31)" in scan for scan in scans)


def test_invoice_lines_are_filtered_by_date_or_ledger_membership_before_shuffle(
    unbroadcast_close,
):
    _, plans = unbroadcast_close
    scans = [scan for scan in plans.splitlines() if "/invoice_lines.parquet" in scan]
    scans_without_date_filter = [
        scan for scan in scans if "LessThanOrEqual(invoice_date,2024-03-31)" not in scan
    ]
    assert len(scans_without_date_filter) == 1
    assert (
        "xxhash64(invoice_id"
        in plans[: plans.index(scans_without_date_filter[0])].rpartition("Aggregate")[2]
    )


@pytest.mark.parametrize("n_keys", [0, 5000])
def test_membership_filter_has_no_false_negatives_and_few_false_positives(
    spark, n_keys
):
    df = spark.range(100_000).selectExpr("id", "string(id) AS key")
    filtered = df.where(build_membership_filter(df.where(F.col("id") < n_keys), "key"))
    assert (
        filtered.where(F.col("id") < n_keys).count() == n_keys
        and filtered.count() <= n_keys + 500
    )


def test_both_statement_cycles_share_line_table_scans(spark, messy_dir):
    with recorded_writes(spark, {}) as plans:
        AuditPlan(Inputs(spark, messy_dir)).written("distributor_statement")
    assert 0 < "\n".join(plans).count("_lines.parquet") <= 7


def test_both_cycles_join_claims_and_aggregated_goods_without_shuffle(spark, messy_dir):
    with settings(spark, NO_BROADCAST_CONF | LONG_METADATA_CONF):
        month_end = AuditPlan(Inputs(spark, messy_dir), RunWindow(months=("202403",)))
        for plan in (month_end.first_half, month_end):
            rates_plan, returns_plan = get_physical_plan(
                plan.eligible_baskets
            ), get_physical_plan(plan.remaining_baskets)
            for physical_plan, table in (
                (rates_plan, "/claims_to_price-"),
                (rates_plan, "/sold_goods-"),
                (returns_plan, "/original_goods-"),
            ):
                (operators,) = find_operators_before_join(physical_plan, table)
                assert "Exchange" not in operators


def test_skewed_invoice_ids_produce_balanced_buckets(spark, tmp_path):
    repeated_lines = [line("hot", product_id=f"P{i % 5}") for i in range(2000)]
    placeholder_lines = [line("unknown", retailer_id=f"R{i}") for i in range(2000)]
    regular_lines = [line(f"I{i}") for i in range(2000)]
    inputs = make_inputs(
        spark, tmp_path, lines=repeated_lines + placeholder_lines + regular_lines
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        goods = AuditPlan(inputs).written("sold_goods")
    bucket_sizes = [
        size for _, size in goods.groupBy("_metadata.file_name").count().collect()
    ]
    assert (
        sum(bucket_sizes) == 4005 and len(bucket_sizes) == 8 and max(bucket_sizes) < 600
    )


def test_common_code_prefix_does_not_cause_rule_join_fanout(spark):
    codes = spark.range(20_000).selectExpr("format_string('Yard%05d', id) AS code")
    claims = codes.crossJoin(make_df(spark, "claims", [claim()])).withColumn(
        "scheme_code", F.col("code")
    )
    rules = codes.crossJoin(make_df(spark, "release_rules", [rule()])).withColumn(
        "pattern", F.col("code")
    )
    matches = match_rules(materialize(claims, "claims"), materialize(rules, "rules"))
    assert (
        matches.where("pattern = scheme_code").count()
        == matches.dropna(subset="pattern").count()
        == 20_000
    )
    assert set(
        re.findall(r"substring\(scheme_code#\d+, ([^)]+)\)", get_physical_plan(matches))
    ) == {"1, 9"}


def test_salted_lookup_distributes_skewed_key_without_adaptive_execution(spark):
    skewed_df = spark.range(8000).selectExpr(
        "string(id) AS invoice_id", "if(id >= 0, 'hot', '') AS code"
    )
    lookup_df = spark.createDataFrame([("hot", 1)], "code string, permit int")
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined = salted_lookup(skewed_df, lookup_df, ["code"], "invoice_id")
        partition_counts = (
            joined.groupBy(F.spark_partition_id()).sum("permit").collect()
        )
    assert (
        sum(row[1] for row in partition_counts) == 8000
        and max(row[1] for row in partition_counts) < 4000
    )
