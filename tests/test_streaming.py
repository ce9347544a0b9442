"""Tests for the streaming jobs. Each upload is one micro-batch, and each run resumes from the previous checkpoint."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimsieve import cli
from claimsieve.plans import loads
from tests.builders import (
    SCHEME_CODE,
    claim,
    make_df,
    line,
    collect_rows,
    sheet_row,
    workbook,
    write_table,
    write_tables,
)
from tests.plans import settings
from tests.workbook_samples import PRIMARY_HEADERS, approval


def test_stream_command_processes_pending_files_once(warehouse, tmp_path):
    write_table(tmp_path / "claims" / "monday" / "upload.parquet", "claims", [claim()])
    path_args = [
        "--data",
        str(tmp_path),
        "--arrivals",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
    ]
    assert [cli.main(["stream", "claim_totals", *path_args]) for _ in range(2)] == [
        0,
        0,
    ]
    assert collect_rows(
        warehouse.table("claim_totals").read(), "row_count", "claimed"
    ) == [(1, 200)]


def test_channel_alerts_use_loaded_approvals(spark, warehouse, tmp_path):
    lines = [line(invoice_id, customer_type="Kiosk") for invoice_id in ("I1", "I2")]
    data_dir = write_tables(
        tmp_path / "at rest", lines=lines, scheme_sheets=[sheet_row()]
    )
    online_only_approval = approval(
        SCHEME_CODE, 1, plan_for="Online", customer_type="All Customer Types"
    )
    workbooks = make_df(
        spark,
        "workbooks",
        [workbook("Apr-24/Channel.xlsx", PRIMARY_HEADERS, online_only_approval)],
    )
    loads.load_primary_approvals(workbooks, warehouse)
    write_table(
        tmp_path / "claims" / "upload.parquet",
        "claims",
        [claim("I1", channel="Online"), claim("I2")],
    )
    path_args = [
        "--data",
        data_dir,
        "--arrivals",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
    ]
    assert cli.main(["stream", "channel_alerts", *path_args]) == 0
    assert collect_rows(
        warehouse.snapshot("channel_alerts").read(), "invoice_id", "channel"
    ) == [("I2", "RETAIL")]
