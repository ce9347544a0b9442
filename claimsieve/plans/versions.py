"""Roll back a close and compare the outputs of close versions. Neither operation reads an input table."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.money import total
from claimsieve.operators.relational import union_by_name
from claimsieve.operators.reports import row_changes
from claimsieve.plans import jobs
from claimsieve.plans.audit import AuditPlan
from claimsieve.plans.close import CLOSE_JOBS, close_history
from claimsieve.run_window import RunWindow
from claimsieve.session import run_concurrently
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.schemas import create_literal_df
from claimsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_JOBS_WITH_FILES = (
    jobs.READINESS,
    jobs.FORTNIGHT_SITES,
    jobs.MONTHLY_SITES,
    jobs.STATEMENT,
)


def roll_back(warehouse: Warehouse, period: str, version: int) -> int:
    """Restore all tables for `period` to `version` and regenerate the period's report files.

    Creates a new version and returns its number, so the rolled-back version stays readable. Other periods,
    the loaded sheet tables and the override register are unaffected. If the rollback fails, retry it.
    """
    history = close_history(warehouse)
    snapshot = history.as_of(version)
    if not snapshot.table(jobs.LEDGER.table).exists(period):
        raise jobs.MissingResultError(
            f"{period} had not been closed in version {version}"
        )
    parameters = (
        snapshot.made_by[period].parameters if period in snapshot.made_by else {}
    )
    run = history.begin(f"back to version {version}", [period], parameters, resume=True)
    history.put_back(history.as_of(version), [period])

    def regenerate_report(job: jobs.Job) -> None:
        window = RunWindow(months=(period,))
        plan = AuditPlan(
            Inputs(warehouse.spark), job.cycle(window) if job.cycle else window
        )
        job.reuse(plan, warehouse)
        job.report(plan, warehouse)

    report_jobs = [
        job for job in _JOBS_WITH_FILES if warehouse.table(job.table).exists(period)
    ]
    run_concurrently(warehouse.spark, regenerate_report, report_jobs)
    run.finish()
    log.info("Version %d holds %s as version %d had it", run.version, period, version)
    return run.version


def compare_versions(
    warehouse: Warehouse, versions: Sequence[int], periods: Sequence[str]
) -> DataFrame:
    """Return the row count, control total and change counts per `version`, `period` and `table_name`.

    `rows_added` and `rows_removed` compare whole rows against the previous entry in `versions`, so an updated
    row counts in both. All rows of the first version count as added. A missing table is treated as empty.
    """
    history = close_history(warehouse)
    snapshots = {version: history.as_of(version) for version in versions}

    def diff_table(job: jobs.Job) -> DataFrame | None:
        tables = {
            version: snapshot.table(job.table)
            for version, snapshot in snapshots.items()
        }
        partitions = {
            version: list(filter(table.exists, periods))
            for version, table in tables.items()
        }
        dfs = {
            version: tables[version].read(partitions[version])
            for version in versions
            if partitions[version]
        }
        return (
            row_changes(dfs, versions, job.control).withColumn(
                "table_name", F.lit(job.table)
            )
            if dfs
            else None
        )

    all_keys = product(versions, periods, [job.table for job in CLOSE_JOBS])
    keys_df = create_literal_df(
        warehouse.spark, all_keys, "version int, period string, table_name string"
    )
    diff_dfs = [
        df
        for df in run_concurrently(warehouse.spark, diff_table, CLOSE_JOBS)
        if df is not None
    ]
    if not diff_dfs:
        raise jobs.MissingResultError(
            f"None of these versions holds {', '.join(periods)}"
        )
    count, added, removed = (
        total(name, as_type="bigint")
        for name in ("row_count", "rows_added", "rows_removed")
    )
    return (
        union_by_name(keys_df, *diff_dfs)
        .groupBy(keys_df.columns)
        .agg(count, total("control_total"), added, removed)
    )
