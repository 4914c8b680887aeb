"""Consume the download and match queues.

Each micro-batch writes its outcomes, ledger updates, log rows and downstream tasks in a single commit. The log of
processed messages makes redeliveries and batch replays idempotent.

A task may conflict with its ledger row, in which case it overwrites the row. The workers therefore record the owners
and donors they create or overwrite in two small tables, and exclude their own ledger updates from lookups. This makes
results independent of batch boundaries while keeping all writes from other jobs visible.

A batch reads only the buckets and partitions that contain its keys, and filters them at scan time. Its cost therefore
doesn't grow with the ledger or the index, and a small batch never shuffles a stored table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reeltrace.functions.layout import task_folder
from reeltrace.functions.sql import literal, is_in
from reeltrace.operators.downloads import download, is_reusable, ledger_owners
from reeltrace.operators.matching import DONOR_COLUMNS, get_label_donors
from reeltrace.operators.merges import apply_downloads, apply_matches
from reeltrace.operators.narrowing import LookupKeys
from reeltrace.operators.tasks import (
    DOWNLOAD_QUEUES,
    MATCH_QUEUE,
    match_body_sql,
    parse_download_tasks,
    parse_match_tasks,
)
from reeltrace.plans.dispatch import deduplicate_messages
from reeltrace.plans.resolution import process_match_tasks, store_files
from reeltrace.plans.run import Run
from reeltrace.runtime import materialize, materialize_with_metric, union_all
from reeltrace.schemas import (
    DOWNLOAD_LOG,
    FINGERPRINT_INDEX,
    MATCH_LOG,
    QUARANTINE,
    STREAM_DONORS,
    STREAM_OWNERS,
    URL_LEDGER,
)
from reeltrace.sources.guides import DONOR_LOOKUP, OWNER_LOOKUP
from reeltrace.sources.queues import (
    MESSAGE_KEY,
    RELAYED_SOURCE,
    normalize_messages,
    stream_queues,
)
from reeltrace.streaming.runner import for_each_batch

# Multiple messages may fetch a file for the same row, so each message gets its own folder.
_MESSAGE_FOLDER_SQL = f"concat({task_folder()}, '/', left(md5(to_json(turn)), 16))"


def consume_downloads(
    run: Run, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Reuse or fetch a file for each new or retried download task, and enqueue successful tasks for matching."""
    download_messages = messages.where(is_in("queue_name", DOWNLOAD_QUEUES))
    return for_each_batch(run, "downloads", download_messages, download_batch, interval)


def consume_matches(
    run: Run, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Label the file of each match task. Each batch reads the latest state of the index."""
    return for_each_batch(
        run,
        "matches",
        messages.where(f"queue_name = '{MATCH_QUEUE}'"),
        match_batch,
        interval,
    )


def start_workers(
    run: Run,
    external_messages: DataFrame | None = None,
    interval: str | None = None,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Run both workers as one service, consuming the state's queues and the optional ``external_messages`` stream.

    External match tasks are relayed to the match queue by the download worker, which preserves their order relative to
    the tasks it emits. Without an ``interval``, this blocks until all available messages have been processed. With
    ``max_files``, each batch reads at most that many files per queue, oldest first.
    """
    read_queues = partial(
        stream_queues, run.spark, run.state.queue_root, max_files=max_files
    )
    messages = union_all(
        normalize_messages(stream)
        for stream in (read_queues(*DOWNLOAD_QUEUES), external_messages)
        if stream is not None
    )
    download_query = for_each_batch(
        run, "served_downloads", messages, download_batch, interval
    )
    if not interval:
        download_query.awaitTermination()
    match_query = for_each_batch(
        run, "served_matches", read_queues(MATCH_QUEUE), match_batch, interval
    )
    if not interval:
        match_query.awaitTermination()
        run.state.refresh()
    return [download_query, match_query]


def download_batch(run: Run, messages: DataFrame) -> None:
    new_messages, n_messages = materialize_with_metric(
        deduplicate_messages(run, messages, DOWNLOAD_LOG, QUARANTINE), "count(*)"
    )
    if not n_messages:
        return
    tasks = materialize(parse_download_tasks(new_messages))
    relayed_messages = new_messages.where(f"queue_name = '{MATCH_QUEUE}'").selectExpr(
        *MESSAGE_KEY, "body", "'relayed' AS outcome"
    )
    run.state.keep_guides(URL_LEDGER)
    owners = lookup_owners(run, tasks)
    outcomes = download(
        _filter_valid_tasks(tasks),
        owners,
        run.fetcher,
        run.media,
        run.settings.download,
        _MESSAGE_FOLDER_SQL,
    )
    store_files(run, outcomes)
    processed_tasks = outcomes.selectExpr("*", "turn.*")
    match_messages = union_all(
        [
            processed_tasks.where("outcome != 'failed'").selectExpr(
                "*", f"{match_body_sql()} AS body"
            ),
            relayed_messages,
        ]
    )

    def commit_batch() -> None:
        affected_rows = materialize(run.ledger.with_ids(outcomes))
        with run.state.commit() as commit:
            commit.append(DOWNLOAD_LOG, union_all([processed_tasks, relayed_messages]))
            commit.append(QUARANTINE, tasks.where("verdict != 'valid'"))
            commit.append(
                STREAM_OWNERS,
                union_all(
                    [
                        _select_owners(affected_rows),
                        processed_tasks.where("outcome = 'fetched'"),
                    ]
                ),
            )
            commit.append(STREAM_DONORS, _select_donors(affected_rows))
            commit.update(
                URL_LEDGER,
                apply_downloads(affected_rows, outcomes, run.as_of, streamed=True),
            )
            envelope = (
                f"{RELAYED_SOURCE} AS source",
                f"'{MATCH_QUEUE}' AS queue_name",
                "message_id",
                "body",
            )
            commit.relay(
                match_messages.selectExpr(*envelope, f"{literal(run.now())} AS sent_at")
            )

    run.state.retrying(commit_batch)


def match_batch(run: Run, messages: DataFrame) -> None:
    tasks, n_tasks = materialize_with_metric(
        parse_match_tasks(deduplicate_messages(run, messages, MATCH_LOG, QUARANTINE)),
        "count(*)",
    )
    if not n_tasks:
        return
    run.state.keep_guides(URL_LEDGER, FINGERPRINT_INDEX)
    outcomes = materialize(
        process_match_tasks(run, _filter_valid_tasks(tasks), lookup_donors(run, tasks))
    )
    processed_tasks = outcomes.selectExpr("*", "turn.*")

    def commit_batch() -> None:
        affected_rows = materialize(run.ledger.with_ids(outcomes))
        with run.state.commit() as commit:
            commit.append(MATCH_LOG, processed_tasks)
            commit.append(QUARANTINE, tasks.where("verdict != 'valid'"))
            commit.append(
                STREAM_DONORS,
                union_all(
                    [
                        _select_donors(affected_rows),
                        processed_tasks.where("outcome = 'matched'"),
                    ]
                ),
            )
            commit.update(
                URL_LEDGER,
                apply_matches(affected_rows, outcomes, run.as_of, streamed=True),
            )

    run.state.retrying(commit_batch)


def lookup_owners(run: Run, tasks: DataFrame) -> DataFrame:
    """Look up the owners of the tasks' reusable names in the ledger and in earlier batches."""
    name_keys = LookupKeys(
        tasks.where(is_reusable(run.settings.download)), *OWNER_LOOKUP.columns
    )
    return union_all(
        [
            ledger_owners(run.ledger.find(OWNER_LOOKUP, name_keys)),
            run.state.find(STREAM_OWNERS, name_keys),
        ]
    )


def lookup_donors(run: Run, tasks: DataFrame) -> DataFrame:
    """Return the ledger's first label donor for each task digest, plus the donors from earlier batches."""
    digest_keys = LookupKeys(tasks, *DONOR_LOOKUP.columns)
    first_donors = run.ledger.find_first(DONOR_LOOKUP, digest_keys, DONOR_COLUMNS)
    return union_all(
        [get_label_donors(first_donors), run.state.find(STREAM_DONORS, digest_keys)]
    )


def _filter_valid_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.where("verdict = 'valid'").selectExpr(
        "*", f"struct({', '.join(MESSAGE_KEY)}) AS turn"
    )


def _select_owners(ledger: DataFrame) -> DataFrame:
    return ledger_owners(ledger.where(OWNER_LOOKUP.where))


def _select_donors(ledger: DataFrame) -> DataFrame:
    return get_label_donors(ledger.where(DONOR_LOOKUP.where))
