"""Command-line interface for scheduled and manual runs: ``python -m reeltrace JOB --state FOLDER ...``."""

from __future__ import annotations

import argparse
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltrace.operators.calendar import filter_by_days, parse_day
from reeltrace.operators.fingerprints import make_extractor, signature_text
from reeltrace.operators.tasks import DOWNLOAD_QUEUES, MATCH_QUEUE
from reeltrace.plans import (
    backfill,
    cycle,
    delivery,
    dispatch,
    enquiries,
    handoff,
    imports,
    index_service,
    ingestion,
    resolution,
    resumption,
    side_by_side,
    staged_delivery,
    training,
    upkeep,
)
from reeltrace.plans.bookkeeping import create_daily_df
from reeltrace.plans.reports import CREATIVE_REPORT, URL_REPORT
from reeltrace.plans.run import Run
from reeltrace.runtime import build_session, qualify_path
from reeltrace.schemas import (
    CREATIVE_LEDGER,
    FETCH_RESPONSES,
    FINGERPRINT_INDEX,
    LEDGERS,
    MATCHER_RESULTS,
    URL_LEDGER,
)
from reeltrace.settings import MatchRule, Settings
from reeltrace.sources.contents import file_location_sql, with_size_and_md5
from reeltrace.sources.fetching import Fetcher
from reeltrace.sources.http import HttpTransfer
from reeltrace.sources.inbox import Inbox
from reeltrace.sources.index import IndexUnavailableError
from reeltrace.sources.outbox import DeliveryResult
from reeltrace.sources.queues import stream_queues
from reeltrace.sources.state import State
from reeltrace.streaming import arrivals, monitors, workers


def adopt(run: Run, tables: str) -> None:
    """Initialize the state from NAME.parquet tables and optimize the ledger and index layout for lookups."""
    upkeep.register_existing_tables(run, tables)
    run.state.keep_guides(URL_LEDGER, FINGERPRINT_INDEX)


def create_index(run: Run, entries: str) -> None:
    """Create the index from a Parquet table of labels and hashes, unless it already exists."""
    index_service.create_index(run, FINGERPRINT_INDEX.read(run.spark, entries))


def look_up(run: Run, paths: list[str]) -> None:
    """Print the matching index entry, if any, for each given media file."""
    paths_df = create_daily_df(
        run.spark,
        "file_path STRING",
        [(qualify_path(run.spark, path),) for path in dict.fromkeys(paths)],
    )
    _print_json_lines(
        index_service.look_up(
            run,
            with_size_and_md5(
                paths_df.selectExpr(
                    "*", f"{file_location_sql('file_path')} AS location"
                )
            ),
        )
    )


def trace(run: Run, keys: list[str]) -> None:
    """Print the state of the given records and the history of their names, digests and labels."""
    _print_json_lines(
        enquiries.trace_records(
            run.ledger,
            create_daily_df(run.spark, "ad_idc STRING", [(key,) for key in keys]),
        )
    )


def adopt_database(run: Run, tables: str, placeholder: str | None) -> None:
    """Initialize the state from NAME.parquet dumps of the five ledgers in their database schema."""
    dumps = {
        table: run.spark.read.parquet(f"{tables}/{table.name}.parquet")
        for table in LEDGERS
    }
    upkeep.import_database_ledgers(run, dumps, placeholder)


def upload_staged(run: Run, days: list[date] | None, staging: str) -> DeliveryResult:
    """Export uncompressed results to a staging directory, then compress and upload them day by day."""
    return staged_delivery.upload_staged(run, days, staging, run.outbox)


def export_results(run: Run, days: list[date] | None) -> None:
    """Publish URL results and manifests for the given days (default: all), ignoring the delivery schedule."""
    URL_REPORT.deliver(
        filter_by_days(run.state.read(URL_LEDGER), "url_date", days), run.outbox
    )


def export_creatives(run: Run, days: list[date] | None) -> None:
    """Publish creative reports and manifests from the creative ledger for the given days (default: all)."""
    CREATIVE_REPORT.deliver(
        filter_by_days(run.state.read(CREATIVE_LEDGER), "video_date", days), run.outbox
    )


def merge_matcher_log(run: Run, log: str) -> None:
    """Merge a plug-in matcher's Parquet log into the URL ledger."""
    resolution.merge_matcher_runs(run, MATCHER_RESULTS.read(run.spark, log))


def watch(run: Run, every: str | None) -> None:
    """Import feeds and ingest creatives as their list files arrive."""
    _run_streams(run, every, arrivals.watch_feeds, arrivals.watch_creatives)


def work(run: Run, every: str | None, max_files: int | None) -> None:
    """Consume the download queues and the match queue."""
    workers.start_workers(run, interval=every, max_files=max_files)
    if every:
        run.spark.streams.awaitAnyTermination()


def monitor(run: Run, every: str | None, max_files: int | None) -> None:
    """Update the hourly queue volume and hand-off latency metrics."""
    messages_df = stream_queues(
        run.spark,
        run.state.queue_root,
        *DOWNLOAD_QUEUES,
        MATCH_QUEUE,
        max_files=max_files,
    )
    trackers = (monitors.track_queue_volume, monitors.track_handoffs)
    _run_streams(
        run, every, *(partial(tracker, messages=messages_df) for tracker in trackers)
    )


OPTIONS = {
    "tables": {"required": True, "help": "folder of NAME.parquet tables"},
    "entries": {
        "required": True,
        "help": "Parquet table with a label and hashes in each row",
    },
    "keys": {"required": True, "nargs": "+", "metavar": "AD_IDC"},
    "day": {"required": True, "metavar": "yyyyMMdd"},
    "days": {
        "nargs": "+",
        "type": parse_day,
        "metavar": "yyyyMMdd",
        "help": "default: all days",
    },
    "log": {"required": True, "help": "Parquet log of matcher calls"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute'; default: stop when idle",
    },
    "max_files": {
        "type": int,
        "help": "queue files that one batch takes at most; default: all",
    },
    "paths": {"required": True, "nargs": "+", "metavar": "FILE"},
    "given_day": {
        "metavar": "yyyyMMdd",
        "help": "default: the day in each file's name",
    },
    "placeholder": {
        "help": "what stands before the record key in a blank name or publisher"
    },
    "staging": {"required": True, "help": "folder for the plain result files"},
    "store_root": {
        "required": True,
        "help": "folder for the downloads and their features",
    },
    "extractor": {
        "type": pkgutil.resolve_name,
        "default": handoff.write_signature_features,
        "metavar": "MODULE:FUNCTION",
        "help": "writes a file's features, given both paths; default: files hold frame signatures",
    },
    "percent": {
        "type": int,
        "default": MatchRule.sample_percent,
        "help": "share of features that makes a match",
    },
    "folder": {"required": True, "help": "new folder for the model"},
    "first_held_out_day": {"required": True, "type": parse_day, "metavar": "yyyyMMdd"},
}
JOBS = {
    "adopt": (adopt, "tables"),
    "adopt-database": (adopt_database, "tables", "placeholder"),
    "compact": (upkeep.compact,),
    "merge-labels": (upkeep.merge_duplicate_labels, "percent"),
    "daily-cycle": (cycle.daily_cycle,),
    "feed-to-report": (cycle.feed_to_report,),
    "daily-input": (imports.daily_input,),
    "import-beside-workers": (side_by_side.import_beside_workers,),
    "load-feeds": (imports.load_all_feeds,),
    "import-files": (imports.import_files, "paths", "given_day"),
    "resolve": (resolution.resolve_urls,),
    "dispatch-new": (dispatch.dispatch_new_downloads,),
    "dispatch-download-retries": (dispatch.dispatch_download_retries,),
    "dispatch-match-retries": (dispatch.dispatch_match_retries,),
    "requeue": (dispatch.requeue_stalled_tasks,),
    "download": (resolution.download_claimed_urls,),
    "resume-downloads": (resumption.resume_partial_downloads,),
    "hand-off": (handoff.hand_off_media, "store_root", "extractor"),
    "match": (resolution.match_downloaded_urls,),
    "merge-matcher-log": (merge_matcher_log, "log"),
    "ingest": (ingestion.ingest_creatives,),
    "ingest-day": (ingestion.rerun_day, "day"),
    "rebuild-index": (ingestion.rebuild_index,),
    "create-index": (create_index, "entries"),
    "serve-index": (index_service.serve_media_store,),
    "look-up": (look_up, "paths"),
    "trace": (trace, "keys"),
    "backfill": (backfill.backfill_unmatched,),
    "propagate-labels": (backfill.propagate_creative_labels,),
    "daily-return": (delivery.daily_return,),
    "redeliver": (delivery.redeliver_stale,),
    "upload-staged": (upload_staged, "days", "staging"),
    "export-results": (export_results, "days"),
    "export-creatives": (export_creatives, "days"),
    "watch": (watch, "every"),
    "work": (work, "every", "max_files"),
    "monitor": (monitor, "every", "max_files"),
    "train-match-rule": (training.train_match_rule, "folder"),
    "train-failure-model": (
        training.train_failure_model,
        "folder",
        "first_held_out_day",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("reeltrace").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, *options = JOBS[args.job]
    run = _build_run(build_session(), args)
    if job not in (adopt, look_up, trace):
        run.state.keep_guides(URL_LEDGER, FINGERPRINT_INDEX)
    try:
        result = run.state.retrying(
            partial(job, run, **{option: getattr(args, option) for option in options})
        )
    except (ingestion.InvalidDayError, IndexUnavailableError) as exc:
        parser.exit(1, f"{exc}\n")
    if isinstance(result, DeliveryResult) and result.failed:
        parser.exit(
            1,
            "".join(
                f"{day} failed: {error}\n"
                for day, error in sorted(result.failed.items())
            ),
        )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--state", required=True, help="folder of the ledgers, the index and the queues"
    )
    common.add_argument(
        "--inbox", help="folder that the customer delivers to; default: STATE/inbox"
    )
    common.add_argument(
        "--outbox", help="folder that the customer collects from; default: STATE/outbox"
    )
    common.add_argument(
        "--media", help="folder of downloads and local copies; default: STATE/media"
    )
    common.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="ISO run time, UTC unless it says otherwise; default: now",
    )
    common.add_argument(
        "--settings", type=Path, help="TOML file that overrides rules and limits"
    )
    common.add_argument(
        "--responses",
        help="Parquet store of landed responses; default: fetch from the hosts",
    )
    common.add_argument(
        "--per-host",
        type=int,
        default=Fetcher.per_host,
        help="transfers from one host at a time",
    )
    plugin_kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    common.add_argument(
        "--transfer",
        help="fetches a URL; default: HTTP, unless --responses is given",
        **plugin_kwargs,
    )
    common.add_argument(
        "--decoder",
        help="gives a file's frame signatures; default: files hold them",
        **plugin_kwargs,
    )

    parser = argparse.ArgumentParser(
        prog="reeltrace", description="Find the creative behind each ad URL."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, *options) in JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def _print_json_lines(df: DataFrame) -> None:
    """Collect a small result to the driver and print each row as a JSON line."""
    for (line,) in df.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).collect():
        print(line)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_run(spark: SparkSession, args: argparse.Namespace) -> Run:
    responses_df = (
        FETCH_RESPONSES.read(spark, args.responses) if args.responses else None
    )
    return Run(
        state=State(spark, args.state),
        as_of=args.as_of or datetime.now(UTC),
        inbox=Inbox(spark, args.inbox or f"{args.state}/inbox"),
        outbox=args.outbox or f"{args.state}/outbox",
        fetcher=Fetcher(
            responses_df,
            args.transfer or (None if args.responses else HttpTransfer()),
            args.per_host,
        ),
        extractor=make_extractor(args.decoder) if args.decoder else signature_text,
        settings=Settings.from_mapping(
            tomllib.loads(args.settings.read_text()) if args.settings else {}
        ),
        media_root=args.media,
    )


def _run_streams(
    run: Run, every: str | None, *query_starters: Callable[..., StreamingQuery]
) -> None:
    """Run the streams to completion sequentially or, if ``every`` is set, concurrently until one fails."""
    for start_query in query_starters:
        query = start_query(run, interval=every)
        if not every:
            query.awaitTermination()
    if every:
        run.spark.streams.awaitAnyTermination()
