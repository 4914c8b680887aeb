"""The URL and creative reports delivered to the customer."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.layout import (
    CREATIVE_REPORT_ROOT,
    RESULT_ROOT,
    in_day_folder,
    result_name,
    sanitize_name,
)
from reeltrace.functions.sql import is_in
from reeltrace.functions.text import day_key
from reeltrace.operators.calendar import filter_by_days
from reeltrace.sources.exports import Export, FileLayout, read_published, render_csv
from reeltrace.sources.feeds import get_feed_records, parse_feeds
from reeltrace.sources.outbox import LISTED_FILE_SUFFIX, DeliveryResult, Outbox

# The customer's placeholder for a missing label.
NO_LABEL = "Fail"

_META_ID = f"coalesce(match_meta, '{NO_LABEL}')"


@dataclass(frozen=True)
class Report:
    """A CSV report in day folders under ``root``, with one file per ``day`` and combination of ``split_by`` values.

    ``name`` is a SQL expression over those columns, and ``columns`` maps header names to row-level SQL expressions.
    With ``compress``, every file is gzipped regardless of its extension. The ``file`` struct holds the intended
    ``name`` and the actual ``path``; their file names differ only when the intended name has to be sanitized.
    """

    root: str
    day: str
    split_by: Sequence[str]
    name: str
    order: Sequence[str]
    columns: Mapping[str, str]
    compress: bool = True

    def export(
        self, ledger: DataFrame, target: str, days: date | Iterable[date] | None = None
    ) -> DataFrame:
        """Write the files for ``days`` (all by default), overwriting existing ones. Return one row per file."""
        with self.render(filter_by_days(ledger, self.day, days)) as export:
            return _get_published(self.upload(export, target, announce=False))

    def deliver(self, df: DataFrame, target: str) -> DataFrame:
        """Write files as :meth:`export` does, then each day's manifest. Raise for failed days after the rest finish."""
        with self.render(df) as export:
            return _get_published(self.upload(export, target))

    def listable(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose file would be listed in a manifest. The customer collects only those files."""
        return df.where(f"endswith({self.name}, '{LISTED_FILE_SUFFIX}')")

    def render(self, df: DataFrame) -> AbstractContextManager[Export]:
        path_sql = in_day_folder(self.root, self.day, sanitize_name(self.name))
        fields_sql = ", ".join(
            [
                f"{path_sql} AS path",
                f"{self.day} AS day",
                f"{self.name} AS name",
                *self.split_by,
            ]
        )
        layout = FileLayout(
            [self.day, *self.split_by],
            self.order,
            f"struct({fields_sql})",
            str(self.compress),
        )
        return render_csv(df.where(f"{self.day} IS NOT NULL"), layout, self.columns)

    def upload(
        self, export: Export, target: str, announce: bool = True
    ) -> DeliveryResult:
        """Publish rendered files to ``target``. Each day succeeds or fails independently."""

        def write_days(days: list[date]) -> DataFrame:
            return replace(
                export, slices=export.slices.where(is_in("file.day", days))
            ).publish(target, strict=False)

        rendered_days = [
            day for (day,) in export.slices.selectExpr("file.day").distinct().collect()
        ]
        file_names = export.slices.selectExpr(
            "file.day", "substring_index(file.path, '/', -1) AS name"
        )
        return Outbox(export.slices.sparkSession, target, self.root).deliver(
            rendered_days, file_names, write_days, announce
        )

    def read(self, published: DataFrame, target: str) -> DataFrame:
        """Read the records of published files, each with its ``file`` and ``record_no``."""
        return read_published(published, target, list(self.columns))

    def read_files(self, files: DataFrame) -> DataFrame:
        """Read the records of result files from any run, given each file's ``day``, ``name`` and ``location``."""
        feed_files = files.selectExpr(
            "day AS folder_day", "name AS csv_file", "location"
        )
        records = get_feed_records(parse_feeds(feed_files, fields=list(self.columns)))
        return records.toDF("day", "name", "record_no", *self.columns)

    def check_manifests(self, published: DataFrame, target: str) -> DataFrame:
        """Verify published files against their manifests, as the customer would. Return one row per manifest line."""
        manifest_lines = Outbox(
            published.sparkSession, target, self.root
        ).manifest_lines()
        record_counts = (
            self.read(published, target)
            .groupBy("file")
            .agg(F.expr("count(*) AS n_records"))
        )
        join_condition = F.expr(
            f"{in_day_folder(self.root, 'day', 'name')} = file.path"
        )
        return manifest_lines.join(record_counts, join_condition, "left").select(
            "file", "listed_md5", "verified", "n_records"
        )


def _get_published(result: DeliveryResult) -> DataFrame:
    if result.failed:
        raise OSError(
            "; ".join(f"{day}: {error}" for day, error in sorted(result.failed.items()))
        )
    return result.published


URL_REPORT = Report(
    root=RESULT_ROOT,
    day="url_date",
    split_by=("csv_file",),
    name=result_name("csv_file"),
    order=("csv_file_number", "id"),
    columns={
        "ad_idc": "ad_idc",
        "url": "url",
        "filename": "file_name",
        "publisher_name": "domain",
        "metaID": _META_ID,
    },
)
CREATIVE_REPORT = Report(
    root=CREATIVE_REPORT_ROOT,
    day="video_date",
    split_by=(),
    name=f"concat('ads_', {day_key('video_date')}, '-1.csv.gz')",
    order=("number", "id"),
    columns={"filename": "filename", "metaID": _META_ID},
)
