"""Queries for result files, extracts and archives. Each writes real files and returns the data read back from them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.sql import is_in
from reeltrace.plans import delivery
from reeltrace.plans.reports import CREATIVE_REPORT, URL_REPORT
from reeltrace.queries.snapshot import read, create_trial_run
from reeltrace.runtime import concurrently, new_scratch_path
from reeltrace.schemas import CREATIVE_LEDGER, URL_LEDGER, Table
from reeltrace.sources.archive import read_days, write_by_day
from reeltrace.sources.exports import export_groups, read_published

RESULT_FIELDS = ("url", "filename", "publisher_name", "metaID AS meta_id")
SCANNED_DAYS = (
    date(2024, 2, 20),
    date(2024, 3, 10),
    date(2024, 3, 12),
    date(2024, 4, 28),
)


def url_match_report(spark: SparkSession, tables: str) -> DataFrame:
    """Export the whole URL ledger as one result file per feed file, in feed order."""
    target = new_scratch_path(spark, "results")
    records = URL_REPORT.read(
        URL_REPORT.export(read(spark, tables, URL_LEDGER), target), target
    )
    position_columns = ("file.day AS url_date", "file.name AS result_name", "record_no")
    return records.selectExpr(*position_columns, "ad_idc", *RESULT_FIELDS)


def creative_match_report(spark: SparkSession, tables: str) -> DataFrame:
    """Export each day's creatives with their labels, in list order."""
    target = new_scratch_path(spark, "results")
    published = CREATIVE_REPORT.export(read(spark, tables, CREATIVE_LEDGER), target)
    return CREATIVE_REPORT.read(published, target).selectExpr(
        "file.path AS result_path",
        "record_no",
        "file.day AS video_date",
        "filename",
        "metaID AS meta_id",
    )


def manifest_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each day's gzipped result files followed by its manifest, and verify each manifest entry."""
    target = new_scratch_path(spark, "results")
    published = URL_REPORT.deliver(
        URL_REPORT.listable(read(spark, tables, URL_LEDGER)), target
    )
    return URL_REPORT.check_manifests(published, target).selectExpr(
        "file.day AS url_date",
        "file.name AS result_name",
        "listed_md5",
        "verified",
        "n_records",
    )


def daily_return(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily delivery and return the records in the published files."""
    run = create_trial_run(spark, tables)
    result = delivery.daily_return(run)
    return URL_REPORT.read(result.published, run.outbox).selectExpr(
        "file.path AS result_path",
        "record_no",
        "ad_idc",
        *RESULT_FIELDS,
        f"{is_in('file.day', result.resumed)} AS resumed",
    )


def grouped_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write one sorted, uncompressed extract of the URL ledger for each publisher."""
    target = new_scratch_path(spark, "extracts")
    columns = ["ad_idc", "url_date", "url", "status"]
    ledger = read(spark, tables, URL_LEDGER)
    published = export_groups(
        ledger, target, "domain", ["url_date", "id"], columns, compress=False
    )
    return read_published(published, target, columns).selectExpr(
        "file.group_key",
        "record_no",
        "ad_idc",
        "date(url_date) AS url_date",
        "url",
        "status",
    )


def ledger_scan(
    spark: SparkSession, tables: str, days: date | Iterable[date] | None = SCANNED_DAYS
) -> DataFrame:
    """Archive both ledgers partitioned by day, and read back only the requested days."""
    folder = new_scratch_path(spark, "archive")

    def archive_and_scan(
        table: Table, ledger_name: str, number_column: str, name_column: str
    ) -> DataFrame:
        write_by_day(table, read(spark, tables, table), f"{folder}/{table.name}")
        return read_days(spark, table, f"{folder}/{table.name}", days).selectExpr(
            f"'{ledger_name}' AS ledger",
            "id",
            f"{table.day} AS ledger_day",
            f"{number_column} AS item_no",
            f"{name_column} AS item_name",
            "status",
            "match_meta",
            "updated_at",
        )

    urls, creatives = concurrently(
        spark,
        lambda: archive_and_scan(URL_LEDGER, "url", "csv_file_number", "file_name"),
        lambda: archive_and_scan(CREATIVE_LEDGER, "creative", "number", "filename"),
    )
    return urls.union(creatives)
