"""List, read and write folders of files as DataFrames.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``. Verification has
to distinguish those from missing files, so tasks list the folders directly.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from datetime import date

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.layout import LIST_NAME, day_path
from reeltrace.functions.sql import literal, literals
from reeltrace.functions.text import parse_day_key
from reeltrace.operators.calendar import parse_day
from reeltrace.operators.skew import (
    add_daily_row_numbers,
    repartition_across_cores,
    get_task_count,
)
from reeltrace.runtime import materialize_with_metric, qualify_path, union_all
from reeltrace.schemas import LIST_LINES
from reeltrace.sources import files
from reeltrace.sources.batches import Record, flat_map
from reeltrace.sources.contents import file_location_sql

_LISTING_SCHEMA = (
    "file_path STRING, modified_at TIMESTAMP, listed_size BIGINT, is_folder BOOLEAN"
)


def list_files(
    spark: SparkSession,
    root: str,
    subfolders: Collection[str] = ("",),
    deep: bool = True,
) -> DataFrame:
    """List the files in ``subfolders`` with their ``file_path``, ``modified_at``, ``listed_size`` and ``location``.

    If ``deep`` is set, the tree is traversed breadth-first, with each level's folders distributed across tasks.
    """
    root = qualify_path(spark, root)

    def list_entries(row: Record) -> Iterator[Record]:
        for name, info in files.list_folder(f"{root}/{row['file_path']}".rstrip("/")):
            path = f"{row['file_path']}/{name}".lstrip("/")
            is_folder = info.type == FileType.Directory
            yield {
                "file_path": path,
                "modified_at": info.mtime,
                "listed_size": info.size,
                "is_folder": is_folder,
            }

    subfolder_sql = (
        f"CAST(array({literals(subfolders)}) AS ARRAY<STRING>)[int(id)] AS file_path"
    )
    subfolders_df = spark.range(
        0, len(subfolders), 1, max(min(len(subfolders), get_task_count(spark)), 1)
    ).selectExpr(subfolder_sql)
    level_dfs = [flat_map(subfolders_df, list_entries, _LISTING_SCHEMA)]
    while deep:
        level_dfs[-1], deep = materialize_with_metric(
            level_dfs[-1], "count_if(is_folder) > 0"
        )
        if deep:
            level_dfs.append(
                flat_map(
                    repartition_across_cores(
                        level_dfs[-1].where("is_folder"), "file_path"
                    ),
                    list_entries,
                    _LISTING_SCHEMA,
                )
            )
    location_sql = file_location_sql(f"concat({literal(f'{root}/')}, file_path)")
    return (
        union_all(level_dfs)
        .where("NOT is_folder")
        .selectExpr("* EXCEPT (is_folder)", f"{location_sql} AS location")
    )


def list_day_files(
    spark: SparkSession, root: str, root_dir: str, days: Collection[date]
) -> DataFrame:
    """Return the ``day``, ``name`` and ``location`` of files directly in the day folders, excluding list files."""
    paths = sorted({day_path(root_dir, day) for day in days})
    files_df = list_files(
        spark,
        root,
        [path for path in paths if files.is_folder(f"{root}/{path}")],
        deep=False,
    )
    day_sql = folder_day("file_path")
    name_sql = "substring_index(file_path, '/', -1)"
    return files_df.selectExpr(
        f"{day_sql} AS day", f"{name_sql} AS name", "location"
    ).where(f"name != '{LIST_NAME}'")


def write_files(blobs_df: DataFrame, root: str) -> None:
    """Write each ``(file_path, content)`` row as a file under ``root``."""
    root = qualify_path(blobs_df.sparkSession, root)

    def write_file(row: Record) -> Iterator[Record]:
        files.write_bytes(below(root, row["file_path"]), row["content"])
        yield {"file_path": row["file_path"]}

    written_df = flat_map(
        blobs_df.select("file_path", "content"), write_file, "file_path STRING"
    )
    written_df.write.format("noop").mode("append").save()


def below(root: str, path: str) -> str:
    """Join an untrusted relative path to ``root``, rejecting path traversal."""
    if any(segment in ("", ".", "..") for segment in path.split("/")):
        raise ValueError(f"{path!r} is no path inside {root}")
    return f"{root}/{path}"


def list_folder_days(root: str, root_dir: str) -> list[date]:
    """Return the days that have a folder, oldest first."""
    days = []
    for month, info in files.list_folder(f"{root}/{root_dir}"):
        for name, _ in (
            [] if info.is_file else files.list_folder(f"{root}/{root_dir}/{month}")
        ):
            try:
                days.append(parse_day(name))
            except ValueError:
                continue
    return sorted(set(days))


def folder_day(path: str) -> str:
    """Return SQL that parses the date from the name of a file's parent folder."""
    return parse_day_key(f"split_part({path}, '/', -2)")


def read_lists(
    spark: SparkSession, root: str, root_dir: str, days: Collection[date]
) -> DataFrame:
    """Read each day's list file into lines numbered from 1. Large files are split across tasks."""
    paths = {f"{root}/{day_path(root_dir, day)}/{LIST_NAME}" for day in days}
    existing_paths = sorted(filter(files.exists, paths))
    if not existing_paths:
        return LIST_LINES.empty(spark)
    lines_df = spark.read.text(existing_paths, lineSep="\n").selectExpr(
        f"{literal(root_dir)} AS root_dir",
        f"{folder_day('_metadata.file_path')} AS folder_day",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS split_line",
        "value AS line_text",
    )
    return LIST_LINES.conform(
        add_daily_row_numbers(
            lines_df, "folder_day", ["split_start", "split_line"], "line_no"
        )
    )
