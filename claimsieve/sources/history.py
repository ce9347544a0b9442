"""Run history and versioned reads (time travel) for a set of warehouse tables.

Before a run overwrites a period, it backs up that period's rows to its own folder under `_history`. Runs are
numbered from 1, and **version** n is the state of the tables after run n. A period's rows for that version
are in the backup of the next run that modified the period, or in the current table if there is no such run.

An interrupted run does not create a version. Its partial writes are never backed up or read as a version.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from claimsieve.operators.relational import union_by_name
from claimsieve.session import run_concurrently
from claimsieve.sources.files import StoragePath
from claimsieve.sources.warehouse import PeriodTable, Warehouse

log = logging.getLogger(__name__)

_HISTORY = "_history"
# The started and finished markers are empty files, so they cannot be partially written.
_DESCRIPTION = "run.json"
_STARTED = "started"
_FINISHED = "finished"
_JOBS = "jobs"


@dataclass(frozen=True)
class Run:
    """A single run that modifies the tables.

    Attributes:
        version: The run's sequence number.
        folder: Location of the run's metadata and its backup of the overwritten rows.
        reason: Why the run was started.
        periods: The periods the run may overwrite.
        parameters: Additional settings that must match for the run to be resumed.
        kept: The periods backed up before the run started, by table name.
    """

    version: int
    folder: Warehouse
    reason: str
    periods: list[str]
    parameters: dict[str, Any]
    kept: dict[str, list[str]]

    def is_finished(self) -> bool:
        """Return whether the run completed."""
        return self.folder.file(_FINISHED).exists()

    def finish(self) -> None:
        """Commit the current state of the tables as this run's version."""
        self.folder.file(_FINISHED).write_text("")

    def finished_jobs(self) -> list[str]:
        """Return the names of the jobs marked as finished by `record`."""
        return sorted(self.folder.file(_JOBS).names())

    def record(self, job_name: str) -> None:
        """Mark a job in this run as finished."""
        self.folder.file(f"{_JOBS}/{job_name}").write_text("")


@dataclass(frozen=True)
class TableVersion:
    """A table as of a version, readable like a `PeriodTable`. `places` maps each period to its source table."""

    places: Mapping[str, PeriodTable]

    def exists(self, period: str) -> bool:
        """Return whether the period exists in this version."""
        return period in self.places

    def periods(self) -> list[str]:
        """List the periods in this version."""
        return sorted(self.places)

    def read(self, periods: Sequence[str]) -> DataFrame:
        """Read one or more periods, all of which must exist in this version."""
        periods_by_table: dict[PeriodTable, list[str]] = {}
        for period in periods:
            periods_by_table.setdefault(self.places[period], []).append(period)
        return union_by_name(
            *[
                table.read(table_periods)
                for table, table_periods in periods_by_table.items()
            ]
        )


@dataclass(frozen=True)
class Version:
    """The state of the tables after a run, readable like a `Warehouse`. Reload it once another run has started.

    Attributes:
        made_by: For each period, the last run that modified it as of this version.
        replaced_by: For each period, the first run that has modified it since.
    """

    warehouse: Warehouse
    made_by: Mapping[str, Run]
    replaced_by: Mapping[str, Run]

    def table(self, name: str) -> TableVersion:
        """Return the table `name` as of this version."""
        current = self.warehouse.table(name)
        next_runs = self.replaced_by
        unchanged = {
            period: current for period in current.months() if period not in next_runs
        }
        backups = {
            period: run.folder.table(name)
            for period, run in next_runs.items()
            if period in run.kept.get(name, ())
        }
        return TableVersion(unchanged | backups)


@dataclass(frozen=True)
class WarehouseHistory:
    """Version history for the given `tables` of a warehouse."""

    warehouse: Warehouse
    tables: Sequence[str]

    def runs(self) -> list[Run]:
        """List all runs that completed their backup step, oldest first."""
        folders = {
            version: self._folder(version) for version in map(int, self._root().names())
        }
        return [
            Run(version, folder, **json.loads(folder.file(_DESCRIPTION).read_text()))
            for version, folder in sorted(folders.items())
            if folder.file(_STARTED).exists()
        ]

    def latest_version(self, exclude_reason: str | None = None) -> int:
        """Return the latest finished version whose reason is not `exclude_reason`, or 0 for the initial state."""
        return max(
            (
                run.version
                for run in self.runs()
                if run.reason != exclude_reason and run.is_finished()
            ),
            default=0,
        )

    def as_of(self, version: int | None = None) -> Version:
        """Return the tables as of `version`, which defaults to the latest."""
        runs, made_by, replaced_by = self.runs(), {}, {}
        finished_versions = {0, *(run.version for run in runs if run.is_finished())}
        version = max(finished_versions) if version is None else version
        if version not in finished_versions:
            raise ValueError(f"There is no finished version {version}")
        for run in runs:
            for period in run.periods:
                if run.version in finished_versions and run.version <= version:
                    made_by[period] = run
                    replaced_by.pop(period, None)
                else:
                    replaced_by.setdefault(period, run)
        return Version(self.warehouse, made_by, replaced_by)

    def begin(
        self,
        reason: str,
        periods: Sequence[str],
        parameters: Mapping[str, Any],
        resume: bool = False,
    ) -> Run:
        """Back up the stored rows of `periods` and return a run that may overwrite them.

        With `resume`, return the last run if it was interrupted and has the same reason, periods and parameters.
        Otherwise, first roll back any changes that an interrupted run made to these periods.
        """
        runs, periods = self.runs(), sorted(set(periods))
        parameters = json.loads(json.dumps(parameters, default=str))
        if resume and runs and not runs[-1].is_finished():
            if (runs[-1].reason, runs[-1].periods, runs[-1].parameters) == (
                reason,
                periods,
                parameters,
            ):
                return runs[-1]

        latest = self.as_of()
        if dirty_periods := [
            period for period in periods if period in latest.replaced_by
        ]:
            log.warning("Undoing a stopped run in %s", ", ".join(dirty_periods))
            self.put_back(latest, dirty_periods)
        version = runs[-1].version + 1 if runs else 1
        folder = self._folder(version)

        def back_up_table(name: str) -> list[str]:
            table = self.warehouse.table(name)
            if stored_periods := [
                period
                for period in periods
                if period not in dirty_periods and table.exists(period)
            ]:
                folder.table(name).replace(table.read(stored_periods), stored_periods)
            return stored_periods

        backed_up_periods = dict(
            zip(
                self.tables,
                run_concurrently(self.warehouse.spark, back_up_table, self.tables),
            )
        )
        metadata = {
            "reason": reason,
            "periods": periods,
            "parameters": parameters,
            "kept": backed_up_periods,
        }
        folder.file(_DESCRIPTION).write_text(json.dumps(metadata, indent=2))
        folder.file(_STARTED).write_text("")
        return Run(version, folder, **metadata)

    def put_back(self, version: Version, periods: Sequence[str]) -> None:
        """Restore `periods` of the current tables to `version`, truncating any that did not exist in that version."""

        def restore_table(name: str) -> None:
            source = version.table(name)
            target = self.warehouse.table(name)
            in_source, in_target = (
                [period for period in periods if table.exists(period)]
                for table in (source, target)
            )
            if in_source or in_target:
                target.replace(
                    (
                        source.read(in_source)
                        if in_source
                        else target.read(in_target).limit(0)
                    ),
                    {*in_source, *in_target},
                )

        run_concurrently(self.warehouse.spark, restore_table, self.tables)

    def _root(self) -> StoragePath:
        return self.warehouse.file(_HISTORY)

    def _folder(self, version: int) -> Warehouse:
        return Warehouse(
            self.warehouse.spark, self.warehouse.path(f"{_HISTORY}/{version:06}")
        )
