"""Daily delivery folders that the customer reads from. A day's manifest signals that its files are complete.

Files are published by rename, so every file in a folder is complete. A manifest is built from its folder's contents,
so it keeps the entries of earlier deliveries even if a run was interrupted in between.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.layout import LIST_NAME, day_path, in_day_folder
from reeltrace.functions.sql import literal, literals, is_in
from reeltrace.runtime import exprs, qualify_path, union_all
from reeltrace.sources import files, folders
from reeltrace.sources.contents import file_location_sql, with_size_and_md5
from reeltrace.sources.exports import FileLayout, render_lines

# The customer's manifest format: the suffix of listed files, and the separator between file name and checksum.
LISTED_FILE_SUFFIX = ".csv.gz"
MANIFEST_SEPARATOR = "    "

# Escape sequence for a newline in a listed file name. It is unambiguous because names cannot contain a slash.
_ESCAPED_NEWLINE = "/n"
_LISTED_NAME_SQL = rf"replace(left(line_text, length(line_text) - {len(MANIFEST_SEPARATOR) + 32}), '{_ESCAPED_NEWLINE}', '\n')"


@dataclass(frozen=True)
class DeliveryResult:
    """The ``published`` files of the completed ``days``, and the error for each ``failed`` day."""

    published: DataFrame
    days: list[date]
    failed: dict[date, str]


class Outbox:
    """The daily delivery folders under ``target/root_dir``."""

    def __init__(self, spark: SparkSession, target: str, root_dir: str):
        self.spark = spark
        self.target = qualify_path(spark, target)
        self.root_dir = root_dir

    def deliver(
        self,
        days: Collection[date],
        file_names: DataFrame,
        write_files: Callable[[list[date]], DataFrame],
        publish_manifests: bool = True,
    ) -> DeliveryResult:
        """Remove the ``(day, name)`` entries from their manifests, write those files, and republish the manifests.

        ``write_files`` returns materialized rows with each ``file``'s ``path`` and ``day``, its ``file_md5`` and its
        ``error``. If any write fails for a day, its manifest lists only the untouched files; other days are unaffected.
        """
        existing_days = [day for day in days if files.is_folder(self._folder(day))]
        manifest_days = [
            day
            for day in existing_days
            if files.exists(f"{self._folder(day)}/{LIST_NAME}")
        ]
        errors_by_day = (
            _collect_errors_by_day(self._withdraw(file_names, manifest_days))
            if manifest_days
            else {}
        )

        def exclude_failed(candidate_days: Collection[date]) -> list[date]:
            return sorted(set(candidate_days) - set(errors_by_day))

        write_results = write_files(exclude_failed(days))
        errors_by_day |= _collect_errors_by_day(write_results)
        if publish_manifests and exclude_failed(days):
            errors_by_day |= _collect_errors_by_day(
                self._announce(
                    write_results, exclude_failed(days), exclude_failed(existing_days)
                )
            )
        return DeliveryResult(
            write_results.where(is_in("file.day", exclude_failed(days))),
            exclude_failed(days),
            errors_by_day,
        )

    def listing(self, days: Collection[date] | None = None) -> DataFrame:
        """List the ``day``, ``name`` and ``location`` of each file for the given days, or for all days by default."""
        days = (
            folders.list_folder_days(self.target, self.root_dir)
            if days is None
            else days
        )
        return folders.list_day_files(self.spark, self.target, self.root_dir, days)

    def manifest_lines(self) -> DataFrame:
        """Read all manifests as the customer would, returning each line's ``listed_md5`` and a ``verified`` flag."""
        days = folders.list_folder_days(self.target, self.root_dir)
        uri_sql = f"concat({literal(f'{self.target}/')}, {in_day_folder(self.root_dir, 'day', 'name')})"
        entries = (
            folders.read_lists(self.spark, self.target, self.root_dir, days)
            .selectExpr(
                "folder_day AS day",
                f"{_LISTED_NAME_SQL} AS name",
                "right(line_text, 32) AS listed_md5",
            )
            .selectExpr("*", f"{file_location_sql(uri_sql)} AS location")
        )
        return with_size_and_md5(entries).selectExpr(
            *entries.columns, "listed_md5 <=> file_md5 AS verified"
        )

    def _withdraw(self, file_names: DataFrame, days: list[date]) -> DataFrame:
        lines = folders.read_lists(self.spark, self.target, self.root_dir, days).where(
            is_in("folder_day", days)
        )
        entries = lines.selectExpr(
            "folder_day AS day",
            f"{_LISTED_NAME_SQL} AS name",
            "right(line_text, 32) AS file_md5",
        )
        return self._write_manifests(
            [entries.join(file_names, ["day", "name"], "anti")], days
        )

    def _announce(
        self, write_results: DataFrame, days: list[date], existing_days: list[date]
    ) -> DataFrame:
        new_files = write_results.where(is_in("file.day", days)).selectExpr(
            "file.day", "substring_index(file.path, '/', -1) AS name", "file_md5"
        )
        has_listed_suffix = f"endswith(name, '{LISTED_FILE_SUFFIX}')"
        entries = [new_files.where(has_listed_suffix)]
        if existing_days:
            entries.append(
                with_size_and_md5(
                    self.listing(existing_days)
                    .where(has_listed_suffix)
                    .join(new_files, ["day", "name"], "anti")
                )
            )
        return self._write_manifests(entries, days)

    def _write_manifests(self, entries: list[DataFrame], days: list[date]) -> DataFrame:
        entries = [
            *entries,
            self.spark.sql(f"SELECT explode(array({literals(days)})) AS day"),
        ]
        line_sql = rf"coalesce(concat(replace(name, '\n', '{_ESCAPED_NEWLINE}'), '{MANIFEST_SEPARATOR}', file_md5, '\n'), '')"
        manifest_sql = f"struct({in_day_folder(self.root_dir, 'day', literal(LIST_NAME))} AS path, day)"
        with render_lines(
            union_all(entries), FileLayout(["day"], ["name"], manifest_sql), line_sql
        ) as export:
            return export.publish(self.target, strict=False)

    def _folder(self, day: date) -> str:
        return f"{self.target}/{day_path(self.root_dir, day)}"


def _collect_errors_by_day(write_results: DataFrame) -> dict[date, str]:
    return dict(
        write_results.where("error IS NOT NULL")
        .groupBy("file.day")
        .agg(*exprs("min(error)"))
        .collect()
    )
