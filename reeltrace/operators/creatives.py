"""Number and verify the customer's creative lists, apply the failure threshold and build failure notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.layout import (
    CREATIVE_ROOT,
    LOCAL_COPY_ROOT,
    in_day_folder,
    local_copy_path,
)
from reeltrace.functions.sql import literals, is_in
from reeltrace.functions.statuses import CREATIVE_FAILURES
from reeltrace.functions.text import strip_whitespace
from reeltrace.operators.skew import lookup_join, add_daily_row_numbers
from reeltrace.runtime import exprs
from reeltrace.settings import FailureThreshold
from reeltrace.sources.contents import locate_blobs

_NAMES_PER_PIECE = 4_096


def listed_names(list_lines: DataFrame) -> DataFrame:
    """Extract file names from the creative lists, trimming whitespace and dropping blank lines."""
    lines = list_lines.where(f"root_dir = '{CREATIVE_ROOT}'")
    names = lines.selectExpr(
        "folder_day AS video_date",
        "line_no",
        f"{strip_whitespace('line_text')} AS filename",
    )
    return names.where("filename != ''")


def verify_creatives(list_lines: DataFrame, blobs: DataFrame) -> DataFrame:
    """Number each day's listed files and verify each against the MD5 digest at the start of its name.

    ``verdict`` is ``present``, ``md5_err`` or ``no_exists``. For a present file, ``file_md5`` and
    ``location`` identify a valid copy. ``stale`` means the local copy should be fetched from ``source_location``.
    """
    names = add_daily_row_numbers(
        listed_names(list_lines), "video_date", ["line_no"], "number"
    )
    valid_copy = """CASE WHEN source.file_md5 IS NULL THEN NULL
                         WHEN local.file_md5 = left(filename, 32) THEN local
                         WHEN source.file_md5 = left(filename, 32) THEN source END"""
    checked = _with_copies(names, blobs).selectExpr("*", f"{valid_copy} AS sound")
    return checked.selectExpr(
        "video_date",
        "number",
        "filename",
        """CASE WHEN source.file_md5 IS NULL THEN 'no_exists'
                WHEN sound IS NULL THEN 'md5_err'
                ELSE 'present' END AS verdict""",
        "coalesce(sound.file_size, source.file_size, 0) AS file_size",
        "sound.file_md5",
        "sound.location",
        "position",
        "source.location AS source_location",
        "local_path",
        "stale",
    )


def find_stale_copies(list_lines: DataFrame, blobs: DataFrame) -> DataFrame:
    """Find listed files that exist at the source but whose local copy is missing or has the wrong digest."""
    names = listed_names(list_lines).drop("line_no").distinct()
    stale_copies = _with_copies(names, blobs).where("stale")
    return stale_copies.selectExpr(
        "video_date",
        "filename",
        "IF(local.file_md5 IS NULL, 'absent', 'wrong_digest') AS reason",
        "source.file_size AS source_bytes",
    )


def get_latest_results(creative_ledger: DataFrame) -> DataFrame:
    """Return the latest ledger row for each day and list position."""
    dated = creative_ledger.where("video_date IS NOT NULL")
    latest = dated.groupBy("video_date", "number").agg(
        F.expr("max_by(struct(status, filename), id) AS row")
    )
    return latest.selectExpr("video_date", "number", "row.*")


def flag_held_days(
    results: DataFrame, threshold: FailureThreshold = FailureThreshold()
) -> DataFrame:
    """Count failures per day and flag days over the threshold as ``held``, meaning withheld from the customer."""
    daily_counts = results.groupBy("video_date").agg(
        *exprs(
            "count(*) AS n_files",
            "count_if(status = 'no_exists') AS n_missing",
            "count_if(status = 'md5_err') AS n_corrupt",
            "count_if(status = 'dna_err') AS n_unreadable",
        )
    )
    n_failures = "(n_missing + n_corrupt + n_unreadable)"
    return daily_counts.selectExpr(
        "*",
        f"100 * {n_failures} / n_files AS failure_percent",
        f"n_files > {threshold.small_day} AND 100 * {n_failures} > {threshold.max_percent} * n_files AS held",
    )


def build_failure_notices(results: DataFrame) -> DataFrame:
    """Concatenate each day's failed file names into one string, ordered by failure type and then list position.

    Chunks are sorted and built in parallel, so the final aggregation only has to concatenate them.
    """
    failed = results.where(is_in("status", CREATIVE_FAILURES)).selectExpr(
        "*",
        f"array_position(array({literals(CREATIVE_FAILURES)}), status) AS kind",
        f"number DIV {_NAMES_PER_PIECE} AS piece",
    )
    chunks = failed.groupBy("video_date", "kind", "piece").agg(
        *exprs(
            "count(*) AS n",
            r"array_join(sort_array(collect_list(struct(number, filename))).filename, '\n') AS names",
        )
    )
    return chunks.groupBy("video_date").agg(
        *exprs(
            "sum(n) AS n_problems",
            r"array_join(sort_array(collect_list(struct(kind, piece, names))).names, '\n') AS problem_files",
        )
    )


def labels_by_digest(creative_ledger: DataFrame) -> DataFrame:
    """Return the latest ``label`` for each customer-supplied ``file_md5``."""
    labelled = creative_ledger.where(
        "status IN ('dna_ok', 'insert_ok') AND match_meta IS NOT NULL"
    )
    digest = F.expr("left(filename, 32) AS file_md5")
    return labelled.groupBy(digest).agg(F.expr("max_by(match_meta, id) AS label"))


def _with_copies(names: DataFrame, blobs: DataFrame) -> DataFrame:
    enriched = names.selectExpr(
        "*",
        f"{in_day_folder(CREATIVE_ROOT, 'video_date', 'filename')} AS source_path",
        f"{local_copy_path('video_date', 'filename')} AS local_path",
    )
    for copy_type, root in (("source", CREATIVE_ROOT), ("local", LOCAL_COPY_ROOT)):
        stored_files = locate_blobs(blobs).where(f"startswith(file_path, '{root}/')")
        file_metadata = stored_files.selectExpr(
            f"file_path AS {copy_type}_path", f"struct(*) AS {copy_type}"
        )
        enriched = lookup_join(enriched, file_metadata, f"{copy_type}_path")
    is_stale = "source.file_md5 IS NOT NULL AND local.file_md5 IS DISTINCT FROM left(filename, 32)"
    return enriched.selectExpr("*", f"{is_stale} AS stale")
