"""Enqueue tasks for ledger rows that are due. A claim and its task are always committed together."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from reeltrace.functions.sql import literal
from reeltrace.operators.merges import claim_rows, claim_batch
from reeltrace.operators.tasks import (
    DOWNLOAD_QUEUE,
    MATCH_QUEUE,
    RETRY_QUEUE,
    download_body_sql,
    match_body_sql,
    parse_download_tasks,
    build_in_progress_tasks,
)
from reeltrace.operators.worklists import (
    FAILED_MATCHES,
    IN_PROGRESS,
    WorkList,
    download_retry_due_sql,
    first_download_due_sql,
    match_retry_due_sql,
    new_urls_worklist,
    recent_downloads_worklist,
    get_retry_horizon,
    summarize_retries,
)
from reeltrace.plans.run import Run, retried
from reeltrace.runtime import materialize
from reeltrace.schemas import DOWNLOAD_TASKS, QUARANTINE, URL_LEDGER, Table
from reeltrace.sources.logs import filter_unlogged_rows
from reeltrace.sources.queues import MESSAGE_KEY, normalize_messages


@retried
def dispatch_new_downloads(run: Run) -> None:
    """Enqueue all new in-scope URLs for download, oldest first."""
    scope = run.settings.scope
    order_by = ["url_date", "id"]
    batch_size = run.settings.dispatch.download_batch
    _claim_and_enqueue(
        run,
        new_urls_worklist(scope),
        first_download_due_sql(scope),
        DOWNLOAD_QUEUE,
        download_body_sql("0"),
        order_by,
        batch_size,
    )


@retried
def dispatch_match_retries(run: Run) -> None:
    """Requeue all recent failed match tasks."""
    due_sql = match_retry_due_sql(run.settings.dispatch, run.as_of)
    batch_size = run.settings.dispatch.match_batch
    _claim_and_enqueue(
        run,
        FAILED_MATCHES,
        due_sql,
        MATCH_QUEUE,
        match_body_sql(True),
        ["id"],
        batch_size,
    )


@retried
def dispatch_download_retries(run: Run) -> None:
    """Requeue one batch of failed downloads, fewest attempts first, unless too many retries are in flight."""
    scope = run.settings.scope
    limits = run.settings.dispatch
    latest_day = run.ledger.newest_day()
    recent_downloads = run.ledger.listed(
        recent_downloads_worklist(scope, get_retry_horizon(latest_day, limits))
    )
    backlog = summarize_retries(recent_downloads, scope, limits, latest_day).first()
    if not backlog.may_retry or not backlog.n_retryable:
        return
    due_sql = download_retry_due_sql(scope, limits, backlog.horizon_day)
    order_by = ["attempts", "url_date", "id"]
    retryable_df = recent_downloads.where(due_sql).selectExpr(
        "*", "coalesce(download_count, 0) AS attempts"
    )
    tasks = (
        retryable_df.orderBy(*order_by)
        .limit(limits.retry_batch)
        .selectExpr(
            *order_by,
            "updated_at",
            f"'{RETRY_QUEUE}' AS queue_name",
            f"{download_body_sql('attempts')} AS body",
        )
    )
    batch = materialize(tasks)
    with run.state.commit() as commit:
        commit.update(
            URL_LEDGER, claim_batch(recent_downloads.where(due_sql), batch, run.as_of)
        )
        commit.send(batch, order_by, run.as_of, limits.retry_batch)


@retried
def requeue_stalled_tasks(run: Run, patience: timedelta = timedelta(days=1)) -> None:
    """Requeue tasks for in-progress rows not updated within the ``patience`` timeout, e.g. after a queue is lost."""
    stalled_df = run.ledger.listed(IN_PROGRESS).where(
        f"updated_at < {literal(run.as_of - patience)}"
    )
    with run.state.commit() as commit:
        commit.send(
            build_in_progress_tasks(stalled_df),
            ["url_date", "id"],
            run.as_of,
            run.settings.dispatch.download_batch,
        )


def validate_download_tasks(run: Run, messages: DataFrame) -> None:
    """Append valid download tasks to a typed table, and quarantine invalid ones with their raw body."""
    tasks = materialize(
        parse_download_tasks(
            deduplicate_messages(run, messages, DOWNLOAD_TASKS, QUARANTINE)
        )
    )
    with run.state.commit() as commit:
        commit.append(DOWNLOAD_TASKS, tasks.where("verdict = 'valid'"))
        commit.append(QUARANTINE, tasks.where("verdict != 'valid'"))


def deduplicate_messages(
    run: Run, messages: DataFrame, *log_tables: Table
) -> DataFrame:
    """Deduplicate messages by source, queue and id, dropping those already recorded in any of ``log_tables``."""
    return filter_unlogged_rows(
        run.state, normalize_messages(messages), MESSAGE_KEY, *log_tables
    )


def _claim_and_enqueue(
    run: Run,
    worklist: WorkList,
    due_sql: str,
    queue: str,
    body_sql: str,
    order_by: Sequence[str],
    batch_size: int,
) -> None:
    due_df = run.ledger.listed(worklist).where(due_sql)
    with run.state.commit() as commit:
        commit.update(URL_LEDGER, claim_rows(due_df, due_sql, run.as_of))
        tasks = due_df.selectExpr(
            *order_by, f"'{queue}' AS queue_name", f"{body_sql} AS body"
        )
        commit.send(tasks, order_by, run.as_of, batch_size)
