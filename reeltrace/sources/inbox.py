"""Read customer deliveries: manifests, feed files, creative lists and creatives."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.layout import CREATIVE_ROOT, FEED_ROOT, day_path
from reeltrace.functions.sql import literal, is_in
from reeltrace.runtime import qualify_path
from reeltrace.schemas import FEED_FILES, LIST_LINES, MEDIA_FILES, Table
from reeltrace.sources import folders
from reeltrace.sources.contents import locate_blobs, with_size_and_md5
from reeltrace.sources.media import MediaStore


class Inbox:
    """Reader for deliveries stored in day folders under ``root``.

    If an upstream loader has already landed a delivery type as a Parquet table, pass its path in
    ``tables`` under ``LIST_LINES``, ``FEED_FILES`` or ``MEDIA_FILES`` to read that table instead.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[Table, str] | None = None
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.tables = dict(tables or {})

    def list_days(self, root_dir: str) -> list[date]:
        """Return the days that may have a list file, oldest first."""
        if LIST_LINES not in self.tables:
            return folders.list_folder_days(self.root, root_dir)
        days_df = (
            self._table(LIST_LINES)
            .where(f"root_dir = {literal(root_dir)}")
            .select("folder_day")
        )
        return sorted(day for (day,) in days_df.distinct().collect())

    def lines(self, root_dir: str, days: Collection[date]) -> DataFrame:
        """Read the manifests or creative lists for the given days, with the ``LIST_LINES`` schema."""
        if LIST_LINES not in self.tables:
            return folders.read_lists(self.spark, self.root, root_dir, days)
        predicate = f"root_dir = {literal(root_dir)} AND {is_in('folder_day', days)}"
        return self._table(LIST_LINES).where(predicate)

    def feeds(
        self, days: Collection[date] | None = None, digested: bool = False
    ) -> DataFrame:
        """Return the ``folder_day``, ``csv_file`` and ``location`` of the feed files for ``days`` (default: all).

        File contents are read only if ``digested`` is set, which adds ``file_md5``.
        """
        if FEED_FILES in self.tables:
            return locate_blobs(self._table(FEED_FILES)).where(
                "true" if days is None else is_in("folder_day", days)
            )
        if days is None:
            days = folders.list_folder_days(self.root, FEED_ROOT)
        files_df = folders.list_day_files(self.spark, self.root, FEED_ROOT, days).toDF(
            "folder_day", "csv_file", "location"
        )
        return with_size_and_md5(files_df) if digested else files_df

    def creatives(self, days: Collection[date]) -> DataFrame:
        """List the source creatives for the given days, with the media store's file metadata schema."""
        has_media_table = MEDIA_FILES in self.tables
        store = (
            MediaStore.of(self._table(MEDIA_FILES))
            if has_media_table
            else MediaStore(self.spark, self.root)
        )
        return store.below(sorted({day_path(CREATIVE_ROOT, day) for day in days}))

    def _table(self, table: Table) -> DataFrame:
        return table.read(self.spark, self.tables[table])
