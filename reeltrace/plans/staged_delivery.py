"""Two-step delivery: write uncompressed result files to a staging folder, then gzip and upload them to the customer."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.layout import in_day_folder, sanitize_name
from reeltrace.functions.sql import is_in
from reeltrace.operators.calendar import filter_by_days
from reeltrace.plans.bookkeeping import record_alerts
from reeltrace.plans.delivery import (
    deliver_with_daily_fallback,
    record_export,
    record_upload,
)
from reeltrace.plans.reports import URL_REPORT
from reeltrace.plans.run import Run
from reeltrace.runtime import materialize
from reeltrace.schemas import STAGED_DAYS, URL_LEDGER
from reeltrace.sources import files
from reeltrace.sources.batches import Record
from reeltrace.sources.contents import Opener, blocks, map_contents
from reeltrace.sources.exports import GZIP_LEVEL
from reeltrace.sources.outbox import DeliveryResult, Outbox

PLAIN_REPORT = replace(URL_REPORT, compress=False)


def upload_staged(
    run: Run, days: Iterable[date] | None, staging: str, destination: str
) -> DeliveryResult:
    """Stage the results for ``days`` (all days if None) and upload the ``.csv`` files, isolating failures by day.

    ``STAGED_DAYS`` tracks each day's progress. Reruns never stage a day twice and retry only the failed uploads.
    """
    days = None if days is None else list(days)
    statuses = dict(
        filter_by_days(run.state.read(STAGED_DAYS), "daily", days)
        .select("daily", "status")
        .collect()
    )
    unstaged = filter_by_days(run.state.read(URL_LEDGER, days), "url_date", days).where(
        f"NOT {is_in('url_date', statuses)}"
    )
    uncompressed_name = F.regexp_replace("csv_file", r"\.gz\z", "")
    started_at = run.epoch_now()
    with PLAIN_REPORT.render(
        unstaged.withColumn("csv_file", uncompressed_name)
    ) as export:
        staged = PLAIN_REPORT.upload(export, staging, announce=False)
    record_export(run, STAGED_DAYS, staged.published, started_at, staging)

    source, target = (
        Outbox(run.spark, folder, URL_REPORT.root) for folder in (staging, destination)
    )

    def upload_days(batch_days: list[date]) -> DeliveryResult:
        names = list_staged_files(source, batch_days).selectExpr(
            "day", "uploaded_name AS name"
        )
        return target.deliver(
            batch_days,
            names,
            lambda valid_days: _compress(list_staged_files(source, valid_days), target),
        )

    pending_days = sorted(
        [
            *staged.days,
            *(day for day, status in statuses.items() if status != "upload_ok"),
        ]
    )
    started_at = run.epoch_now()
    result = deliver_with_daily_fallback(pending_days, upload_days)
    with run.state.commit() as commit:
        record_upload(commit, run, STAGED_DAYS, pending_days, result, started_at)
        record_alerts(commit, run, [(day, "export_error") for day in staged.failed])
    return replace(result, failed=staged.failed | result.failed)


def list_staged_files(staging: Outbox, days: list[date] | None = None) -> DataFrame:
    """List the staged ``.csv`` files to upload, with each file's destination name in ``uploaded_name``."""
    csv_files = staging.listing(days).where("endswith(name, '.csv')")
    return csv_files.selectExpr(
        "*", f"""{sanitize_name("concat(name, '.gz')")} AS uploaded_name"""
    )


def _compress(staged: DataFrame, target: Outbox) -> DataFrame:
    root = target.target

    def upload_file(row: Record, open_content: Opener) -> Iterator[Record]:
        digest = hashlib.md5()
        try:
            with files.create(f"{root}/{row['file']['path']}") as sink:
                for block in _gzip_chunks(blocks(open_content)):
                    sink.write(block)
                    digest.update(block)
        except OSError as error:
            yield row | {"error": str(error)}
        else:
            yield row | {"file_md5": digest.hexdigest()}

    path = in_day_folder(target.root_dir, "day", "uploaded_name")
    uploads = staged.selectExpr(f"struct({path} AS path, day) AS file", "location")
    return materialize(
        map_contents(
            uploads,
            upload_file,
            "file STRUCT<path: STRING, day: DATE>, file_md5 STRING, error STRING",
        )
    )


def _gzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()
