"""The media store: downloads and local copies of creatives, as regular files that any tool can open by path."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.layout import sanitize_path
from reeltrace.functions.sql import literal
from reeltrace.operators.skew import filter_by_keys
from reeltrace.runtime import materialize, exprs, union_all
from reeltrace.schemas import Table
from reeltrace.sources import files
from reeltrace.sources.batches import Record
from reeltrace.sources.contents import (
    Opener,
    blocks,
    file_location_sql,
    locate_blobs,
    map_contents,
    with_size_and_md5,
)
from reeltrace.sources.folders import list_files
from reeltrace.sources.transfers import INCOMPLETE_FILE_PATTERN

_FILE_METADATA = Table(
    "files",
    "file_path STRING, modified_at TIMESTAMP, file_size BIGINT, file_md5 STRING",
)


@dataclass(frozen=True)
class MediaStore:
    """Regular files under ``root``, with a fallback to blobs in an imported ``packed`` table like ``MEDIA_FILES``.

    File metadata consists of ``file_path``, ``file_size``, ``file_md5`` and ``location``. The checksum is computed from
    the stored bytes, so it differs from the ledger's if a file was corrupted later.
    """

    spark: SparkSession
    root: str | None = None
    packed: DataFrame | None = None

    @classmethod
    def of(cls, packed: DataFrame) -> MediaStore:
        return cls(packed.sparkSession, packed=packed)

    def uri(self, path_sql: str) -> str:
        """Build the SQL expression for a file's URI. The path is sanitized so it cannot escape the root."""
        return f"concat({literal(f'{self.root}/')}, {sanitize_path(path_sql)})"

    def below(self, folders: Collection[str] = ("",)) -> DataFrame:
        """Return all files under ``folders``, with their ``modified_at``. Unreadable files have a null checksum."""
        regular_files = [
            with_size_and_md5(listing.drop("listed_size"))
            for listing in self._ordinary(folders)
        ]
        return self._first_of(regular_files + self._packed(folders))

    def listing(self) -> DataFrame:
        """List each file's path, modification time, location and, if regular, ``listed_size``, without opening it."""
        columns = (
            "file_path",
            "modified_at",
            "bigint(NULL) AS listed_size",
            "location",
        )
        listings = self._ordinary([""]) + [
            blobs.selectExpr(*columns) for blobs in self._packed([""])
        ]
        return (
            self._first_of(listings)
            if listings
            else self._first_of([]).selectExpr(*columns)
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Return the readable files referenced by the ``video_path`` column, materialized for reuse."""
        paths = df.selectExpr("video_path AS file_path").where("file_path IS NOT NULL")
        listings = []
        if self.root and files.is_folder(self.root):
            listings.append(
                with_size_and_md5(
                    paths.distinct().selectExpr(
                        "*", f"{file_location_sql(self.uri('file_path'))} location"
                    )
                )
            )
        if self.packed is not None:
            listings.append(
                filter_by_keys(
                    locate_blobs(self.packed).drop("modified_at"), paths, "file_path"
                )
            )
        readable = self._first_of(
            [listing.where("file_md5 IS NOT NULL") for listing in listings]
        )
        return materialize(readable.select("file_path", "file_md5", "location"))

    def put(self, df: DataFrame, best_effort: bool = False) -> None:
        """Atomically copy each row's content from its ``location`` to its ``file_path``.

        With ``best_effort``, existing files are not overwritten and files that can't be copied are skipped.
        """

        def copy_file(row: Record, open_content: Opener) -> Iterator[Record]:
            if not (best_effort and files.exists(row["target"])):
                with suppress(OSError) if best_effort else suppress(), files.create(
                    row["target"]
                ) as sink:
                    for block in blocks(open_content):
                        sink.write(block)
            yield from ()

        files_to_copy = df.selectExpr(
            f"{self.uri('file_path')} AS target", "location"
        ).where("target != location.file")
        map_contents(files_to_copy, copy_file, "target STRING").write.format(
            "noop"
        ).mode("append").save()

    def unpack(self, df: DataFrame) -> None:
        """Extract the packed blobs referenced by the ``video_path`` column to regular files."""
        if self.packed is not None:
            self.put(
                filter_by_keys(
                    locate_blobs(self.packed),
                    df.selectExpr("video_path AS file_path"),
                    "file_path",
                ),
                True,
            )

    def _ordinary(self, folders: Collection[str]) -> list[DataFrame]:
        existing_folders = [
            folder
            for folder in folders
            if self.root and files.is_folder(f"{self.root}/{folder}")
        ]
        is_complete = f"file_path NOT RLIKE r'{INCOMPLETE_FILE_PATTERN}'"
        return (
            [list_files(self.spark, self.root, existing_folders).where(is_complete)]
            if existing_folders
            else []
        )

    def _packed(self, folders: Collection[str]) -> list[DataFrame]:
        predicates = [
            f"startswith(file_path, {literal(f'{folder}/')})" if folder else "true"
            for folder in folders
        ]
        return (
            []
            if self.packed is None
            else [locate_blobs(self.packed).where(" OR ".join(predicates) or "false")]
        )

    def _first_of(self, listings: list[DataFrame]) -> DataFrame:
        if not listings:
            return _FILE_METADATA.empty(self.spark).selectExpr(
                "*", f"{file_location_sql('file_path')} AS location"
            )
        if len(listings) == 1:
            return listings[0]
        prefer_regular_file = exprs(
            "min_by(struct(*), location.row IS NOT NULL) AS file"
        )
        return (
            union_all(listings)
            .groupBy("file_path")
            .agg(*prefer_regular_file)
            .select("file.*")
        )
