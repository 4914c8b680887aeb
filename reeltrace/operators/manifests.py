"""Validate a day's feed files against its manifest of ``name digest`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltrace.functions.layout import FEED_ROOT
from reeltrace.functions.text import words
from reeltrace.operators.skew import anti_join, lookup_join
from reeltrace.runtime import exprs, union_all
from reeltrace.sources.contents import digests


def validate_entries(list_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Classify each non-blank manifest line as ``ok``, ``bad_line``, ``missing_file`` or ``md5_mismatch``."""
    actual_digests = digests(feed_files).selectExpr(
        "folder_day", "csv_file", "file_md5 AS actual_md5"
    )
    return lookup_join(
        entries(list_lines), actual_digests, "folder_day", "csv_file"
    ).selectExpr(
        "*",
        """CASE WHEN csv_file IS NULL THEN 'bad_line'
                WHEN actual_md5 IS NULL THEN 'missing_file'
                WHEN actual_md5 = listed_md5 THEN 'ok'
                ELSE 'md5_mismatch' END AS verdict""",
    )


def entries(list_lines: DataFrame) -> DataFrame:
    """Parse the non-blank manifest lines. Name and digest are null unless a line has exactly two fields."""
    tokenized = _filter_manifest_lines(list_lines).selectExpr(
        "line_no", "folder_day", f"{words('line_text')} AS fields"
    )
    return tokenized.where("size(fields) > 0").selectExpr(
        "folder_day",
        "line_no",
        "IF(size(fields) = 2, fields[0], NULL) AS csv_file",
        "IF(size(fields) = 2, fields[1], NULL) AS listed_md5",
    )


def validate_days(list_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Return a verdict for each day with a manifest entry. The first invalid entry fails the whole day."""
    return _aggregate_by_day(validate_entries(list_lines, feed_files))


def describe_days(list_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Extend :func:`validate_days` to every day with a feed file or manifest line, and count unlisted files."""
    file_names = feed_files.selectExpr("folder_day", "csv_file")
    unlisted = anti_join(file_names, entries(list_lines), "folder_day", "csv_file")
    inputs = [
        validate_entries(list_lines, feed_files),
        unlisted.selectExpr("folder_day", "true AS unlisted"),
        _filter_manifest_lines(list_lines).selectExpr("folder_day"),
    ]
    return _aggregate_by_day(union_all(inputs), "count(unlisted) AS n_unlisted")


def _filter_manifest_lines(list_lines: DataFrame) -> DataFrame:
    return list_lines.where(f"root_dir = '{FEED_ROOT}'")


def _aggregate_by_day(validated: DataFrame, *extra_aggs: str) -> DataFrame:
    invalid_filter = "FILTER (WHERE verdict != 'ok')"
    default_verdict = "IF(count(verdict) = 0, 'no_manifest', 'ok')"
    return validated.groupBy("folder_day").agg(
        *exprs(
            f"coalesce(min_by(verdict, line_no) {invalid_filter}, {default_verdict}) AS verdict",
            f"min(line_no) {invalid_filter} AS first_bad_line",
            "count(verdict) AS n_entries",
            f"count(*) {invalid_filter} AS n_bad",
            *extra_aggs,
        )
    )
