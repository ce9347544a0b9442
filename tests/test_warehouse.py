"""Tests for warehouse tables, staging and CSV I/O."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimsieve import Inputs, cli
from claimsieve.operators.reports import require_same_totals, site_report
from claimsieve.plans import jobs, loads
from claimsieve.session import run_concurrently
from claimsieve.sources.csv_files import write_csv
from claimsieve.sources.schemas import SchemaError
from claimsieve.sources.staging import (
    materialize,
    get_checkpoint_dir,
    temporary_staging,
)
from tests.builders import claim, make_df, make_inputs, collect_rows

SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "period string, value int"
    )


@pytest.fixture(params=["by period", "by file"])
def table(request, warehouse, rows):
    numbers_table = (
        warehouse.table("numbers").by_file()
        if request.param == "by file"
        else warehouse.table("numbers")
    )
    numbers_table.replace(
        rows(("202401", 1), ("202402", 2), ("202402", None), ("202403", 3))
    )
    return numbers_table


def list_partition_files(table, period):
    return sorted(Path(table.folder(period)).rglob("*.parquet"))


def test_partition_overwrite_is_idempotent_and_preserves_other_partitions(table, rows):
    january_files = list_partition_files(table, "202401")
    for _ in range(2):
        replaced_df = table.replace(rows(("202402", 20)), ["202402", "202403"])
    assert collect_rows(replaced_df) == [("202402", 20)]
    assert collect_rows(table.read()) == [("202401", 1), ("202402", 20)]
    assert list_partition_files(table, "202401") == january_files


def test_failed_overwrite_preserves_existing_rows(table, rows):
    with pytest.raises(SPARK_JOB_ERRORS):
        table.replace(rows(("202401", 0)).withColumn("value", F.expr("int(1 / value)")))
    assert collect_rows(table.read(["202401"])) == [("202401", 1)]


def test_failed_initial_write_does_not_create_table(warehouse, rows):
    with pytest.raises(SPARK_JOB_ERRORS):
        warehouse.table("numbers").replace(
            rows(("202401", 0)).withColumn("value", F.expr("int(1 / value)"))
        )
    assert not warehouse.table("numbers").exists()


def test_empty_table_preserves_schema(warehouse, rows):
    warehouse.table("nothing").replace(rows())
    assert warehouse.table("nothing").read().dtypes == rows().dtypes


def test_appended_columns_are_null_in_earlier_partitions(table, rows):
    table.append(rows(("202404", 4)).withColumn("note", F.lit("new")))
    assert collect_rows(table.read().where("value > 2")) == [
        ("202403", 3, None),
        ("202404", 4, "new"),
    ]


def test_delete_keeps_rows_where_condition_is_null(table):
    january_files = list_partition_files(table, "202401")
    assert [table.delete_where(F.col("value") > 1) for _ in range(2)] == [2, 0]
    assert collect_rows(table.read()) == [("202401", 1), ("202402", None)]
    assert list_partition_files(table, "202401") == january_files


def test_update_changes_only_matching_rows(table):
    assert table.update_where(F.col("value") == 2, {"value": F.lit(0)}) == 1
    assert collect_rows(table.read()) == [
        ("202401", 1),
        ("202402", None),
        ("202402", 0),
        ("202403", 3),
    ]


def test_update_and_delete_rewrite_only_matching_files_and_none_on_failure(
    spark, warehouse
):
    table = warehouse.table("numbers").by_file()
    table.replace(
        spark.range(8, numPartitions=4).selectExpr("'202401' AS period", "id AS value")
    )
    files = list_partition_files(table, "202401")
    with pytest.raises(SPARK_JOB_ERRORS):
        table.update_where(F.col("value") < 5, {"value": F.expr("1 / (value - 4)")})
    assert len(files) == 4 and list_partition_files(table, "202401") == files

    assert table.update_where(F.col("value") == 0, {"value": F.lit(9)}) == 1
    assert table.delete_where(F.col("value").isin(2, 3)) == 2
    assert [path.exists() for path in files] == [False, False, True, True]
    assert [value for _, value in collect_rows(table.read())] == [1, 4, 5, 6, 7, 9]
    assert spark.read.parquet(table.path).count() == 6

    table.replace(spark.sql("SELECT '202401' AS period, 3L AS value"))
    assert collect_rows(table.read()) == [("202401", 3)]


def test_update_preserves_files_from_other_appends(warehouse, rows):
    table = warehouse.table("numbers").by_file()
    for value in (1, 2, 3):
        table.append(rows(("202401", value)).coalesce(1))
    files = list_partition_files(table, "202401")
    assert table.update_where(F.col("value") == 2, {"value": F.lit(0)}) == 1
    assert [path.exists() for path in files] == [True, False, True]
    assert [value for _, value in collect_rows(table.read())] == [0, 1, 3]


def test_modifying_partition_clears_its_marker(table, rows):
    for period in table.months():
        table.set_mark(period, "checked")
    table.append(rows(("202401", 5)))
    table.update_where(F.col("value") == 2, {"value": F.lit(0)})
    assert [table.mark(period) for period in table.months()] == ["", "", "checked"]


def test_overwrite_rejects_path_traversal_in_period(table, rows):
    with pytest.raises(ValueError):
        table.replace(rows(), ["../elsewhere"])


def test_upsert_replaces_all_rows_with_matching_key(warehouse, rows):
    snapshot = warehouse.snapshot("numbers")
    snapshot.replace(rows(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)))
    for _ in range(2):
        merged_df = snapshot.upsert(rows(("a", 9), ("c", 5)), ["period"])
    assert collect_rows(merged_df) == [
        (None, 4),
        ("a", 9),
        ("b", 3),
        ("b", 3),
        ("c", 5),
    ]


def test_failed_snapshot_write_leaves_table_unchanged(warehouse, rows):
    snapshot = warehouse.snapshot("numbers")
    failing_df = rows(("a", 0)).withColumn("value", F.expr("int(1 / value)"))
    with pytest.raises(SPARK_JOB_ERRORS):
        snapshot.replace(failing_df)
    assert not snapshot.exists()
    snapshot.replace(rows(("a", 1)))
    with pytest.raises(SPARK_JOB_ERRORS):
        snapshot.upsert(failing_df, ["period"])
    assert collect_rows(snapshot.read()) == [("a", 1)]
    snapshot.replace(rows())
    assert snapshot.read().dtypes == rows().dtypes and snapshot.read().isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    staged_df = materialize(rows(("202401", 1)), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_temporary_staging_cleans_up_only_its_own_files_across_threads(spark, rows):
    outer_df = materialize(rows(("202401", 1)), "numbers")
    with temporary_staging(spark):
        (staged_df,) = run_concurrently(
            spark, lambda label: materialize(outer_df, label), ["copy"]
        )
        files = [Path(path.removeprefix("file://")) for path in staged_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files) and collect_rows(outer_df) == [
        ("202401", 1)
    ]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_csv_round_trip_preserves_product_values(spark, warehouse, tmp_path):
    values = [
        " padded ",
        "007",
        "a,b",
        'say "hi"',
        '""',
        "two\nlines",
        "dos\r\nlines",
        "mac\rlines",
        "back\\",
    ]
    values += ["भंडार", "#1", "null", "product_id", " ", "\t", "\n"]
    products = [
        {"product_id": value, "brand": value, "sub_brandform": value, "category": ""}
        for value in values
    ]
    warehouse.snapshot("products").replace(
        make_df(spark, "products", [{"product_id": "obsolete"}])
    )
    write_csv(
        make_df(spark, "products", products).repartition(3), str(tmp_path / "delivery")
    )
    assert (
        cli.main(
            ["products", str(tmp_path / "delivery"), "--warehouse", warehouse.root]
        )
        == 0
    )
    loaded_df = warehouse.snapshot("products").read()
    assert collect_rows(loaded_df) == [
        (value, None, value, None, value) for value in sorted(values)
    ]


def test_csv_with_misordered_columns_leaves_product_master_unchanged(
    spark, warehouse, tmp_path
):
    warehouse.snapshot("products").replace(
        make_df(spark, "products", [{"product_id": "kept"}])
    )
    (tmp_path / "products.csv").write_text(
        "product_id,brand,category,brandform,sub_brandform\n1,b,c,d,e\n"
    )
    with pytest.raises(SPARK_JOB_ERRORS):
        loads.load_product_master(str(tmp_path / "products.csv"), warehouse)
    assert collect_rows(warehouse.snapshot("products").read(), "product_id") == [
        ("kept",)
    ]


def test_every_claim_row_is_accepted_or_quarantined(spark, warehouse, tmp_path):
    invalid_claim = claim("faulty", None, None, " ", distributor_id=None)
    claims = [
        claim("zero", 0),
        claim("stranger", distributor_id="D9"),
        invalid_claim,
        invalid_claim,
    ]
    branches = [{"branch_id": "B1", "distributor_id": "D1"}] * 2 + [{"branch_id": "B2"}]
    quarantined_df = loads.validate_and_store_claims(
        make_inputs(spark, tmp_path, claims=claims, branches=branches), warehouse
    )
    assert collect_rows(quarantined_df, "invoice_id", "problems") == [
        *[("faulty", "no_scheme_code,no_amount,no_ship_date,unknown_distributor")] * 2,
        ("stranger", "unknown_distributor"),
    ]
    assert collect_rows(warehouse.snapshot("accepted_claims").read(), "invoice_id") == [
        ("zero",)
    ]


def test_schema_error_names_missing_and_mistyped_columns(spark, warehouse, tmp_path):
    invalid_df = (
        make_df(spark, "claims", [claim()])
        .drop("ship_date")
        .withColumn("amount", F.lit("200"))
    )
    invalid_df.write.parquet(str(tmp_path / "claims.parquet"))
    with pytest.raises(
        SchemaError, match="ship_date is missing; column amount is string"
    ):
        Inputs(spark, str(tmp_path)).verify("claims")


def test_require_same_totals_raises_on_row_count_mismatch(rows):
    require_same_totals(
        rows(("a", 1), ("b", None)), rows(("b", None), ("a", 1)), "value"
    )
    with pytest.raises(ValueError, match="row count by 1"):
        require_same_totals(rows(("a", 1)), rows(("a", 1), ("a", 0)), "value")


def test_site_report_rounds_amounts_and_has_readable_headers(spark, tmp_path):
    summary_df = spark.sql(
        """VALUES ('202403', 'D1', 'NORTH', 1.0, -0.125), ('202404', 'D1', NULL, 1.0, 2.675)
        AS sites(period, distributor_id, site, settlement, net_payable)"""
    )
    jobs.export_by_period(site_report(summary_df), str(tmp_path), ["site"])
    reports = {
        path.parent.name: path.read_text().splitlines()
        for path in tmp_path.glob("*/*.csv")
    }
    assert reports == {
        "month=202403": [
            "period,distributor id,site,net payable",
            "202403,D1,NORTH,-0.13",
        ],
        "month=202404": ["period,distributor id,site,net payable", "202404,D1,,2.68"],
    }


def test_empty_rerun_clears_report_only_for_target_period(rows, tmp_path):
    jobs.export_by_period(rows(("202403", 1), ("202404", 2)), str(tmp_path), ["value"])
    jobs.export_by_period(rows(), str(tmp_path), ["value"], ["202404"])
    reports = {
        path.parent.name: path.read_text().splitlines()
        for path in tmp_path.glob("*/*.csv")
    }
    assert reports == {
        "month=202403": ["period,value", "202403,1"],
        "month=202404": ["period,value"],
    }
