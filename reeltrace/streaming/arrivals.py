"""Import feeds and ingest creatives as soon as a day's manifest appears.

The manifest is uploaded last and atomically, so the stream only has to detect it. The day ledgers record what has
already been processed, which makes replaying a batch idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reeltrace.functions.layout import CREATIVE_ROOT, FEED_ROOT, LIST_NAME
from reeltrace.plans.imports import import_days, verify_days
from reeltrace.plans.ingestion import ingest_days
from reeltrace.plans.run import Run
from reeltrace.schemas import CREATIVE_DAYS, INPUT_DAYS
from reeltrace.sources.folders import folder_day
from reeltrace.streaming.runner import for_each_batch


def watch_feeds(run: Run, interval: str | None = None) -> StreamingQuery:
    """Verify and import each day whose manifest appears. Failed days are left to the daily job."""
    return for_each_batch(
        run, "feeds", _stream_arriving_days(run, FEED_ROOT), import_arrived, interval
    )


def watch_creatives(run: Run, interval: str | None = None) -> StreamingQuery:
    """Ingest each day whose creative list appears. Later batches match against creatives registered by earlier ones."""
    return for_each_batch(
        run,
        "creatives",
        _stream_arriving_days(run, CREATIVE_ROOT),
        ingest_arrived,
        interval,
    )


def import_arrived(run: Run, days: DataFrame) -> None:
    verify_days(
        run, _get_unrecorded_days(days, run.state.read(INPUT_DAYS).selectExpr("daily"))
    )
    import_days(run)


def ingest_arrived(run: Run, days: DataFrame) -> None:
    ingest_days(
        run,
        _get_unrecorded_days(
            days, run.state.read(CREATIVE_DAYS).selectExpr("video_date")
        ),
    )


def _stream_arriving_days(run: Run, root_dir: str) -> DataFrame:
    manifests = (
        run.spark.readStream.format("binaryFile")
        .schema(
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        .load(f"{run.inbox.root}/{root_dir}/*/*/{LIST_NAME}")
    )
    return manifests.selectExpr(f"{folder_day('path')} AS day").where("day IS NOT NULL")


def _get_unrecorded_days(days: DataFrame, recorded_days: DataFrame) -> list[date]:
    return sorted(day for (day,) in days.subtract(recorded_days).collect())
