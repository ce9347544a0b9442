"""The command line: `python -m claimsieve COMMAND ...`, or the same under `spark-submit`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.config import AuditRules
from claimsieve.operators.overrides import FLAGS, KINDS
from claimsieve.plans import loads, months, versions
from claimsieve.plans.audit import AuditPlan
from claimsieve.plans.close import CLOSE_JOBS, close_history, rerun_job, run_close
from claimsieve.plans.invoice_feed import InvoiceFeed
from claimsieve.plans.jobs import MissingResultError
from claimsieve.plans.line_feeds import DocumentFeed
from claimsieve.plans.register import OverrideRegister
from claimsieve.queries.catalog import QUERIES
from claimsieve.run_window import RunWindow
from claimsieve.session import build_session
from claimsieve.sources.csv_files import read_csv
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.schemas import SCHEMAS
from claimsieve.sources.warehouse import Warehouse
from claimsieve.sources.workbooks import read_delivery_folder
from claimsieve.streaming import approvals, arrivals, claims, returns

log = logging.getLogger(__name__)

STREAM_NAMES = (
    "claim_totals",
    "current_claims",
    "channel_alerts",
    "usage_breaches",
    "return_pairs",
    "current_approvals",
)
_MAX_ROWS_SHOWN = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsieve").setLevel(logging.INFO)
    try:
        return options.command(build_session(), options) or 0
    except (MissingResultError, ValueError) as error:
        log.error("%s", error)
        return 1


def close(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all jobs of a payout. An end on day 14 selects the mid-month cycle."""
    inputs = Inputs(spark, options.data)
    warehouse = Warehouse(spark, options.warehouse)
    window = RunWindow.between(options.start, options.end)
    run_close(
        inputs, warehouse, window, _load_rules(options), resume=options.resume
    ).show(truncate=False)


def job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job of a payout again, on the stored tables of the jobs before it."""
    rerun_job(
        options.table, _build_plan(spark, options), Warehouse(spark, options.warehouse)
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the delivered workbooks. Exits with status 1 if a month was refused."""
    inputs = Inputs(spark, options.data)
    warehouse = Warehouse(spark, options.warehouse)
    workbooks = (
        read_delivery_folder(spark, options.deliveries)
        if options.deliveries
        else inputs.workbooks
    )
    outcomes = loads.load_sheets(
        workbooks, inputs.scheme_sheets, warehouse, options.collapse
    )
    return int(any(outcome.refused for outcome in outcomes.values()))


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the workbooks of one month. Exits with status 1 at the first kind that is missing or refused."""
    inputs = Inputs(spark, options.data)
    warehouse = Warehouse(spark, options.warehouse)
    outcomes = loads.load_month(
        options.deliveries, options.start, inputs.scheme_sheets, warehouse
    )
    for outcome in outcomes:
        log.info("%s %s: %s, %d files, %d stored rows", *outcome[:-1])
    return int(outcomes[-1].status != loads.LOADED)


def month(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the delivered files of a month and run both of its payouts on them."""
    inputs = Inputs(spark, options.data)
    warehouse = Warehouse(spark, options.warehouse)
    reviewed = (
        read_csv(spark, options.release_rules, SCHEMAS["release_rules"])
        if options.release_rules
        else None
    )
    files = (options.deliveries, options.products, reviewed)
    months.load_and_close(
        inputs, warehouse, options.period, *files, _load_rules(options)
    ).show(truncate=False)


def resettle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load corrected settlement lists into a closed month, close it again and show the claims that changed."""
    inputs = Inputs(spark, options.data)
    warehouse = Warehouse(spark, options.warehouse)
    window = RunWindow.between(options.start, options.end)
    months.correct_settlements(
        inputs, warehouse, window, options.deliveries, _load_rules(options)
    ).show(truncate=False)


def restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Close again the months that late claims affect, and store and show each site's adjustment."""
    warehouse = Warehouse(spark, options.warehouse)
    adjustments = months.restate(
        Inputs(spark, options.data), warehouse, options.cutoff, _load_rules(options)
    )
    changed = adjustments.where("adjustment != 0").withColumn(
        "cutoff", F.lit(options.cutoff.isoformat())
    )
    table = warehouse.table("adjustments")
    if table.exists():
        table.delete_where(F.col("cutoff") == options.cutoff.isoformat())
    table.append(changed)
    changed.show(truncate=False)


def override(spark: SparkSession, options: argparse.Namespace) -> None:
    """Enter overrides of a month in the register, or withdraw them, and show the month's entries."""
    register = OverrideRegister(Warehouse(spark, options.warehouse))
    entries = [
        (options.period, options.action, kind, value)
        for kind in KINDS
        for value in getattr(options, kind)
    ]
    (register.withdraw if options.withdraw else register.add)(entries)
    register.entries().where(F.col("period") == options.period).show(
        _MAX_ROWS_SHOWN, truncate=False
    )


def reclose(spark: SparkSession, options: argparse.Namespace) -> None:
    """Close again the months whose overrides have changed, and show the schemes whose amounts did."""
    effects = months.apply_overrides(
        Inputs(spark, options.data),
        Warehouse(spark, options.warehouse),
        _load_rules(options),
    )
    effects.where("payout != old_payout OR disallowed != old_disallowed").show(
        _MAX_ROWS_SHOWN, truncate=False
    )


def history(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the closes and rollbacks of the warehouse by version."""
    for run in close_history(Warehouse(spark, options.warehouse)).runs():
        state = (
            "finished"
            if run.is_finished()
            else f"stopped after {len(run.finished_jobs())} jobs"
        )
        print(run.version, ",".join(run.periods), state, run.reason, sep="\t")


def compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show how each table of a month differs from one version to the next."""
    changes = versions.compare_versions(
        Warehouse(spark, options.warehouse), options.versions, [options.period]
    )
    changes.orderBy("table_name", "version").show(_MAX_ROWS_SHOWN, truncate=False)


def rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Put all tables and reports of a month back to an earlier version, without auditing again."""
    versions.roll_back(
        Warehouse(spark, options.warehouse), options.period, options.version
    )


def invoices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store one period's delivery of the billing feed, in place of any earlier one, and update the headers."""
    feed = InvoiceFeed(Warehouse(spark, options.warehouse), options.buckets)
    feed.deliver(options.period, spark.read.parquet(options.lines))


def documents(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store one period's delivery of the document feed, in place of any earlier one, and sum it for the closes."""
    feed = DocumentFeed(Warehouse(spark, options.warehouse), options.buckets)
    feed.deliver(options.period, spark.read.parquet(options.lines))


def products(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the stored product master with CSV files."""
    loads.load_product_master(options.csv, Warehouse(spark, options.warehouse))


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over all months, and write or show its result."""
    given = {
        "warehouse": options.warehouse,
        "rules": options.rules and _load_rules(options),
    }
    arguments = {name: value for name, value in given.items() if value}
    if unused := sorted(
        arguments.keys() - inspect.signature(QUERIES[options.name]).parameters.keys()
    ):
        raise ValueError(f"The query {options.name} takes no --{unused[0]}")
    rows = QUERIES[options.name](spark, options.data, **arguments)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=False)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a streamed table up to date with the files that have arrived."""
    warehouse = Warehouse(spark, options.warehouse)
    name = options.table
    at_rest = loads.get_current_inputs(Inputs(spark, options.data), warehouse)
    table = warehouse.table(name)
    appended = warehouse.snapshot(name)

    def feed(source: str) -> DataFrame:
        return arrivals.read_arrivals(spark, f"{options.arrivals}/{source}", source)

    writer = {
        "claim_totals": lambda: claims.track_claim_totals(feed("claims"), table),
        "current_claims": lambda: claims.upsert_claims(feed("claims"), table),
        "channel_alerts": lambda: claims.alert_wrong_channels(
            feed("claims"), at_rest, appended
        ),
        "usage_breaches": lambda: claims.track_usage_breaches(
            feed("claims"), at_rest, table
        ),
        "return_pairs": lambda: returns.match_returns(
            feed("claims"), feed("document_lines"), appended
        ),
        "current_approvals": lambda: approvals.upsert_approvals(
            feed("workbooks"), table, warehouse.table("files_set_aside")
        ),
    }[name]()
    checkpoint = warehouse.path(f"_streams/{name}")
    if options.every:
        arrivals.start(writer, checkpoint, options.every).awaitTermination()
    else:
        arrivals.catch_up(writer, checkpoint)


def _build_plan(spark: SparkSession, options: argparse.Namespace) -> AuditPlan:
    inputs = loads.get_current_inputs(
        Inputs(spark, options.data), Warehouse(spark, options.warehouse)
    )
    return AuditPlan(
        inputs, RunWindow.between(options.start, options.end), _load_rules(options)
    )


def _load_rules(options: argparse.Namespace) -> AuditRules:
    return (
        AuditRules.from_dict(json.loads(options.rules.read_text()))
        if options.rules
        else AuditRules()
    )


def _build_parser() -> argparse.ArgumentParser:
    period, data, warehouse, run, rules = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    period.add_argument("period", help="the month as yyyyMM")
    data.add_argument("--data", required=True, help="folder of the input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    run.add_argument(
        "--start", required=True, type=date.fromisoformat, help="first day audited"
    )
    run.add_argument(
        "--end", required=True, type=date.fromisoformat, help="last day audited"
    )
    rules.add_argument(
        "--rules",
        type=Path,
        help="JSON file with the audit rules that differ from the defaults",
    )

    parser = argparse.ArgumentParser(
        prog="claimsieve", description="Audit of trade-promotion claims."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            parents=shared,
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    tables = sorted(one.table for one in CLOSE_JOBS)
    dated = (data, warehouse, run, rules)
    add(close, *dated).add_argument(
        "--resume", action="store_true", help="continue a stopped close"
    )
    add(job, *dated).add_argument("table", choices=tables)
    add(resettle, *dated).add_argument(
        "deliveries", nargs="+", help="folders of month folders, loaded in this order"
    )
    add(products, warehouse).add_argument(
        "csv", help="file or folder of the delivered master"
    )

    ingesting = add(ingest, data, warehouse)
    ingesting.add_argument(
        "--deliveries",
        help="folder of month folders such as May-24, instead of the input table",
    )
    ingesting.add_argument(
        "--collapse",
        nargs="+",
        default=(),
        metavar="PERIOD",
        help="merge one-percentage rows",
    )

    loading = add(load, data, warehouse)
    loading.add_argument(
        "--start",
        required=True,
        type=date.fromisoformat,
        help="a day of the month to load",
    )
    loading.add_argument(
        "--deliveries", required=True, help="folder of month folders such as May-24"
    )

    for feed in (invoices, documents):
        delivering = add(feed, period, warehouse)
        delivering.add_argument("lines", help="Parquet file or folder of the delivery")
        delivering.add_argument(
            "--buckets",
            type=int,
            help="number of buckets, which the first delivery fixes",
        )

    overriding = add(override, period, warehouse)
    overriding.add_argument("action", choices=FLAGS)
    overriding.add_argument(
        "--withdraw",
        action="store_true",
        help="remove these entries instead of adding them",
    )
    for kind in KINDS:
        overriding.add_argument(f"--{kind}", nargs="+", default=())

    add(reclose, data, warehouse, rules)
    add(history, warehouse)
    add(compare, period, warehouse).add_argument("versions", nargs="+", type=int)
    add(rollback, period, warehouse).add_argument("version", type=int)

    restating = add(restate, data, warehouse, rules)
    restating.add_argument(
        "cutoff",
        type=datetime.fromisoformat,
        help="claims received from this time on are late",
    )

    running = add(month, period, data, warehouse, rules)
    running.add_argument(
        "--deliveries", required=True, help="folder of month folders such as May-24"
    )
    running.add_argument("--products", help="CSV files of a new product master")
    running.add_argument("--release-rules", help="CSV files of reviewed release rules")

    querying = add(query, data, rules)
    querying.add_argument(
        "--warehouse",
        help="folder of the stored tables, for a query that stores its result",
    )
    querying.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help=", ".join(sorted(QUERIES))
    )
    querying.add_argument("--output", help="new Parquet folder for the result")

    streaming = add(stream, data, warehouse)
    streaming.add_argument("table", choices=STREAM_NAMES)
    streaming.add_argument(
        "--arrivals", required=True, help="folder with a landing folder per input table"
    )
    streaming.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )
    return parser
