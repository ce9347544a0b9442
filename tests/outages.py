"""Fault injection helpers for failing a run at a chosen job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from claimsieve.plans.jobs import Job


class SimulatedFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def watched_jobs(
    fails: Callable[[str, str], bool] = lambda cycle, table: False
) -> Iterator[list[tuple[str, str]]]:
    """Record the (cycle, table) of each job run. Jobs matching `fails` raise once, after writing their output."""
    job_runs, original_run = [], Job.run

    def run_and_record(job, plan, warehouse):
        result = original_run(job, plan, warehouse)
        job_key = (plan.window.cycle, job.table)
        job_runs.append(job_key)
        if fails(*job_key) and job_runs.count(job_key) == 1:
            raise SimulatedFailure
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Job, "run", run_and_record)
        yield job_runs
