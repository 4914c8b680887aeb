"""Resume interrupted downloads from the partial files on disk."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from reeltrace.functions.layout import sanitize_name, task_folder
from reeltrace.operators.merges import apply_downloads
from reeltrace.operators.tasks import MATCH_QUEUE, match_body_sql
from reeltrace.operators.worklists import FAILED_DOWNLOADS
from reeltrace.plans.run import Run
from reeltrace.runtime import materialize
from reeltrace.schemas import URL_LEDGER

JOB = "resume_partial_downloads"


def resume_partial_downloads(run: Run, store_root: str | None = None) -> DataFrame:
    """Fetch the remaining bytes of each failed download, record the attempt and enqueue successes for matching.

    Files are stored under ``store_root``, which defaults to the run's media store. Scope, name reuse and fallback URLs
    are ignored. Each row is attempted once per run timestamp. Returns the outcomes, including each file's starting
    byte offset (``resumed_from``) and current ``file_size``.
    """
    run = replace(run, media_root=store_root or run.media_root)
    failed = run.ledger.listed(FAILED_DOWNLOADS).where(f"NOT {run.has_finished(JOB)}")
    path_sql = (
        f"concat({task_folder()}, '/', {sanitize_name('file_name')}) AS video_path"
    )
    download_tasks = materialize(
        failed.selectExpr(
            "id", "url", "url_date", "csv_file", "csv_file_number", path_sql
        )
    )
    run.media.unpack(download_tasks)
    outcomes = run.fetcher.resume(download_tasks, run.media).selectExpr(
        "*",
        "struct(url_date, id) AS turn",
        "id AS brother_id",
        "IF(file_md5 IS NULL, 'failed', 'fetched') AS outcome",
        "IF(elapsed_ms > 0, ((file_size - resumed_from) DIV 1024) * 1000 DIV elapsed_ms, 0) AS download_speed",
    )
    fetched = outcomes.where("outcome = 'fetched'")
    match_tasks = fetched.selectExpr(
        "turn", f"'{MATCH_QUEUE}' AS queue_name", f"{match_body_sql()} AS body"
    )
    with run.state.commit() as commit:
        commit.update(URL_LEDGER, apply_downloads(failed, outcomes, run.as_of))
        commit.send(match_tasks, ["turn"], run.now(), run.settings.dispatch.match_batch)
        run.finish(commit, JOB)
    return outcomes
