"""Test file reads and writes, verifying the results with only the standard library."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from reeltrace.operators.blobs import copies
from reeltrace.queries.exports import manifest_publish
from reeltrace.schemas import CREATIVE_LEDGER, URL_LEDGER
from reeltrace.sources.archive import read_days, write_by_day
from reeltrace.sources.folders import read_lists, write_files
from tests.model import md5
from tests.snapshots import TODAY, days_ago


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="no path inside"):
        write_files(
            spark.sql("SELECT '../escaped' AS file_path, binary('x') AS content"),
            str(tmp_path / "in"),
        )
    assert not list(tmp_path.iterdir())


def test_archive_reads_only_requested_day_partitions(spark, frame, tmp_path):
    rows = [
        {"id": row_id, "video_date": day}
        for row_id, day in enumerate([TODAY, days_ago(1), None])
    ]
    folder = str(tmp_path / "archive")
    write_by_day(CREATIVE_LEDGER, frame(CREATIVE_LEDGER, rows), folder)
    today_df = read_days(spark, CREATIVE_LEDGER, folder, TODAY)
    assert today_df.count() == 1 and all(
        "2024-04-30" in path for path in today_df.inputFiles()
    )
    day_filters = (None, [TODAY, TODAY, days_ago(1), days_ago(5)], [])
    assert [
        read_days(spark, CREATIVE_LEDGER, folder, days).count() for days in day_filters
    ] == [3, 2, 0]
