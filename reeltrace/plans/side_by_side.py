"""Run jobs concurrently against one state folder, isolated as if they were separate processes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from reeltrace.plans.imports import ImportResult, daily_input
from reeltrace.plans.resolution import download_claimed_urls, match_downloaded_urls
from reeltrace.plans.run import Run
from reeltrace.runtime import concurrently
from reeltrace.sources.state import State


@dataclass(frozen=True)
class ConcurrentRunResult:
    """The import result and the outcomes of the download and match workers."""

    imported: ImportResult
    downloads: DataFrame
    matches: DataFrame


def import_beside_workers(
    run: Run, lookup_root: str | None = None
) -> ConcurrentRunResult:
    """Concurrently import due days, download claimed URLs and match downloaded URLs.

    Each worker processes the rows pending at the start; work produced by the other jobs is left for the next call.
    Lookups read media under ``lookup_root`` (such as a replica), which defaults to the run's media store.
    """

    def run_match_worker(job_run: Run) -> DataFrame:
        return match_downloaded_urls(
            replace(job_run, media_root=lookup_root or job_run.media_root)
        )

    return ConcurrentRunResult(
        *run_concurrently(run, daily_input, download_claimed_urls, run_match_worker)
    )


def run_concurrently(run: Run, *jobs: Callable[[Run], Any]) -> list[Any]:
    """Run jobs concurrently from the latest commit. Each commits independently as soon as it is ready.

    If a job fails, its error is raised after the others have finished and committed.
    """
    job_runs = [replace(run, state=State(run.spark, run.state.root)) for _ in jobs]
    tasks = [
        partial(job_run.state.retrying, partial(job, job_run), refresh=False)
        for job, job_run in zip(jobs, job_runs)
    ]
    try:
        return concurrently(run.spark, *tasks)
    finally:
        run.state.refresh()
