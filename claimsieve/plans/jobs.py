"""Payout jobs. Each writes one `AuditPlan` result to the warehouse and optionally reports on it."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.config import AuditRules, SchemeSelection
from claimsieve.functions.money import total
from claimsieve.operators.claims import CLAIM_KEY
from claimsieve.operators.classification import schemes_without_family
from claimsieve.operators.overrides import rules_to_entries
from claimsieve.operators.readiness import GAPS, gap_report
from claimsieve.operators.reports import format_report, format_headers, site_report
from claimsieve.operators.statement import PAYMENT_LINE, STATEMENT_KEY
from claimsieve.operators.summaries import SITE_KEY
from claimsieve.plans.audit import AuditPlan
from claimsieve.plans.loads import get_current_inputs
from claimsieve.plans.register import OverrideRegister
from claimsieve.run_window import RunWindow
from claimsieve.session import run_concurrently
from claimsieve.sources.csv_files import write_csv
from claimsieve.sources.history import Version
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNCLASSIFIED_TABLE = "schemes_without_family"


class MissingResultError(LookupError):
    """Raised when the output of a required upstream job is missing for a period."""


@dataclass(frozen=True)
class Job:
    """A job that writes one audit table.

    Attributes:
        table: Name of the target table in the warehouse.
        step: Name of the plan step that produces the rows.
        control: SQL expression that is summed to get the table's control total.
        report: Optional reporting callback, run after the table is written.
        cycle: For cycle-specific tables, a function that converts a run window to that payout cycle.
        corrected: Whether the table receives row-level updates later and should use file-level storage.
    """

    table: str
    step: str
    control: str = "0"
    report: Callable[[AuditPlan, Warehouse], None] | None = None
    cycle: Callable[[RunWindow], RunWindow] | None = None
    corrected: bool = False

    def run_alone(
        self,
        spark: SparkSession,
        data_dir: str,
        window: RunWindow,
        warehouse: str | None,
        rules: AuditRules,
    ) -> DataFrame:
        """Run the job standalone on the input tables and the warehouse's master data, and write the result."""
        store = Warehouse(spark, warehouse)
        inputs = get_current_inputs(Inputs(spark, data_dir), store)
        return self.run(
            AuditPlan(inputs, self.cycle(window) if self.cycle else window, rules),
            store,
        )

    def run(self, plan: AuditPlan, warehouse: Warehouse) -> DataFrame:
        """Overwrite the table's partitions for the plan's periods. Downstream steps read the stored result."""
        if self.cycle and self.cycle(plan.window).fortnight != plan.window.fortnight:
            raise ValueError(
                f"{self.table} cannot be stored from a run of the other cycle"
            )
        table = warehouse.table(self.table)
        stored_df = (table.by_file() if self.corrected else table).replace(
            getattr(plan, self.step), plan.periods
        )
        plan.use(self.step, stored_df)
        log.info(
            "Stored the %s %s for %s",
            plan.window.cycle,
            self.table,
            ", ".join(plan.periods),
        )
        if self.report:
            self.report(plan, warehouse)
        return stored_df

    def stored(self, plan: AuditPlan, warehouse: Warehouse) -> DataFrame:
        """Read the output of a previous run for the plan's periods."""
        self.require(plan.periods, warehouse)
        return warehouse.table(self.table).read(plan.periods)

    def require(self, periods: Sequence[str], source: Warehouse | Version) -> None:
        """Raise `MissingResultError` unless the table has been stored for all of `periods`."""
        table = source.table(self.table)
        if missing_periods := [
            period for period in periods if not table.exists(period)
        ]:
            raise MissingResultError(
                f"{self.table} has not been stored for {', '.join(missing_periods)}"
            )

    def reuse(self, plan: AuditPlan, warehouse: Warehouse) -> None:
        """Make downstream plan steps read the stored table instead of recomputing it."""
        plan.use(self.step, self.stored(plan, warehouse))

    def control_totals(self, stored_df: DataFrame) -> DataFrame:
        """Return one row with the `table_name`, `row_count` and `control_total` of the stored table."""
        table_name_col = F.lit(self.table).alias("table_name")
        return stored_df.agg(
            table_name_col,
            F.expr("count(*) AS row_count"),
            total("control_total", of=self.control),
        )


def export_by_period(
    report_df: DataFrame,
    output_dir: str,
    sort_cols: list[str],
    periods: Sequence[str] = (),
) -> None:
    """Write a small report (a few rows per site or distributor) as one sorted CSV file per period.

    The files for `periods` are overwritten even if the report has no rows for them.
    """

    def export_period(period: str) -> None:
        period_df = (
            report_df.where(F.col("period") == period)
            .coalesce(1)
            .sortWithinPartitions(*sort_cols)
        )
        write_csv(format_headers(period_df), f"{output_dir}/month={period}")

    report_periods = {
        row.period for row in report_df.select("period").distinct().collect()
    }
    run_concurrently(
        report_df.sparkSession, export_period, report_periods.union(periods)
    )


def _export_gap_reports(plan: AuditPlan, warehouse: Warehouse) -> None:
    def export_report(gap_and_period: tuple[str, str | None]) -> None:
        gap, period = gap_and_period
        gaps_df = (
            plan.readiness_check.where(F.col("period") == period)
            if period
            else plan.readiness_check
        )
        write_csv(
            gap_report(gaps_df, gap), warehouse.path(f"reports/{gap}/{period or 'all'}")
        )

    run_concurrently(
        warehouse.spark, export_report, product(GAPS, plan.window.periods or [None])
    )


def _log_class_counts(plan: AuditPlan, warehouse: Warehouse) -> None:
    warehouse.table(UNCLASSIFIED_TABLE).replace(
        schemes_without_family(plan.brand_sets), plan.periods
    )
    _log_counts(plan.classify_schemes, "scheme_class")


def _log_verdict_counts(plan: AuditPlan, _: Warehouse) -> None:
    _log_counts(plan.channel_audit, "verdict")


def _export_site_report(plan: AuditPlan, warehouse: Warehouse) -> None:
    output_dir = warehouse.path(f"reports/sites_{plan.window.cycle}")
    export_by_period(site_report(plan.site_summary), output_dir, SITE_KEY, plan.periods)


def _export_statements(plan: AuditPlan, warehouse: Warehouse) -> None:
    output_dir = warehouse.path("reports/statements")
    export_by_period(
        format_report(plan.distributor_statement),
        output_dir,
        STATEMENT_KEY,
        plan.periods,
    )


def _export_deduction_advice(plan: AuditPlan, warehouse: Warehouse) -> None:
    """Write deduction advice as CSV, partitioned by period and distributor. Large distributors get multiple files."""

    def export_period(period: str) -> None:
        df = plan.deduction_advice.where(F.col("period") == period).withColumn(
            "distributor", F.col("distributor_id")
        )
        df = format_headers(df.orderBy("distributor", "cycle", *CLAIM_KEY, "cause"))
        write_csv(
            df,
            warehouse.path(f"reports/deductions/month={period}"),
            split_by="distributor",
        )

    run_concurrently(warehouse.spark, export_period, plan.periods)


def _log_counts(df: DataFrame, group_col: str) -> None:
    for row in sorted(df.groupBy("period", group_col).count().collect()):
        log.info("%s, %s: %d rows", *row)


READINESS = Job("readiness_check", "readiness_check", "amount", _export_gap_reports)
CLASSES = Job("classify_schemes", "classify_schemes", report=_log_class_counts)
RETURN_AUDIT = Job("return_audit", "return_audit", "disallowance", corrected=True)
RATE_AUDIT = Job("rate_audit", "rate_audit", "difference")
CHANNEL_AUDIT = Job("channel_audit", "channel_audit", report=_log_verdict_counts)
LEDGER = Job("claim_ledger", "claim_ledger", "amount")
FORTNIGHT_SCHEMES = Job(
    "scheme_summary_fortnight",
    "scheme_summary",
    "total_disallowance",
    cycle=RunWindow.first_half,
)
FORTNIGHT_SITES = Job(
    "site_summary_fortnight",
    "site_summary",
    "net_payable",
    _export_site_report,
    RunWindow.first_half,
)
MONTHLY_SCHEMES = Job(
    "scheme_summary_monthly",
    "scheme_summary",
    "total_disallowance",
    cycle=RunWindow.month_end,
)
MONTHLY_SITES = Job(
    "site_summary_monthly",
    "site_summary",
    "net_payable",
    _export_site_report,
    RunWindow.month_end,
)
STATEMENT = Job(
    table="distributor_statement",
    step="distributor_statement",
    control=f"IF(line_no = {PAYMENT_LINE}, total, 0)",
    report=_export_statements,
    cycle=RunWindow.month_end,
)
ADVICE = Job(
    "deduction_advice",
    "deduction_advice",
    "deducted",
    _export_deduction_advice,
    RunWindow.month_end,
)


def waive_stored_returns(warehouse: Warehouse, waiver: SchemeSelection) -> DataFrame:
    """Waive the clawback for the selected schemes in the stored return audit, and return it with a `waived` flag.

    The waiver is also added to the override register for the stored periods, so rerunning a close preserves it.
    """
    table = warehouse.table(RETURN_AUDIT.table)
    OverrideRegister(warehouse).add(
        rules_to_entries(AuditRules(waived_returns=waiver), table.months())
    )
    table.update_where(
        waiver.matches() & (F.col("disallowance") != 0), {"disallowance": F.lit(0)}
    )
    return table.read().withColumn("waived", waiver.matches())
