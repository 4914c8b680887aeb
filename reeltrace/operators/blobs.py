"""Duplicate detection for stored files. Only paths, digests and locations are shuffled, never file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltrace.functions.text import content_id
from reeltrace.operators.skew import lookup_join
from reeltrace.runtime import materialize, exprs
from reeltrace.sources.contents import digests


def copies(blobs: DataFrame) -> DataFrame:
    """Return each file's size, digest and content ID, and the number of files with identical content."""
    files = materialize(digests(blobs).select("file_path", "file_size", "file_md5"))
    counts = files.groupBy("file_md5").agg(*exprs("count(*) AS n_copies"))
    return lookup_join(
        files.selectExpr("*", f"{content_id('file_md5')} AS content_id"),
        counts,
        "file_md5",
    )


def deduplicate_by_content(files: DataFrame) -> DataFrame:
    """Deduplicate readable files by digest, keeping one location, the file count and the earliest modification time."""
    return (
        files.where("file_md5 IS NOT NULL")
        .groupBy("file_md5")
        .agg(
            *exprs(
                "min(location) AS location",
                "count(*) AS n_files",
                "min(modified_at) AS first_seen",
            )
        )
    )
