"""Queries that read, validate and import customer feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.sql import literals
from reeltrace.operators.feeds import find_key_conflicts, find_overlong_records
from reeltrace.operators.manifests import validate_entries, describe_days
from reeltrace.operators.skew import lookup_join
from reeltrace.plans import imports
from reeltrace.queries.snapshot import read, create_trial_run
from reeltrace.schemas import FEED_FILES, LIST_LINES, URL_LEDGER
from reeltrace.sources.feeds import get_feed_records, parse_feeds, with_filename_date

PREVIEW_RECORDS = 10
DATE_OVERRIDES = {date(2024, 4, 12): date(2024, 4, 30)}
IMPORTED_COLUMNS = (
    "url",
    "file_name",
    "domain",
    "url_date",
    "csv_file",
    "csv_file_number",
    "status",
)


def feed_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return all records from readable feed files, with their source file, position and filename date."""
    return with_filename_date(imports.scan_feeds(create_trial_run(spark, tables)))


def feed_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first ten records of each readable feed file."""
    return get_feed_records(
        parse_feeds(read(spark, tables, FEED_FILES), first=PREVIEW_RECORDS)
    )


def overlength_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find feed records with an unusually long file name, publisher or URL."""
    return find_overlong_records(
        get_feed_records(parse_feeds(read(spark, tables, FEED_FILES)))
    )


def feed_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find record keys that conflict within the feeds or with the ledger, for the customer to fix."""
    records = get_feed_records(parse_feeds(read(spark, tables, FEED_FILES)))
    return find_key_conflicts(records, read(spark, tables, URL_LEDGER))


def manifest_verify(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each manifest entry against the checksum of the received file."""
    return validate_entries(
        read(spark, tables, LIST_LINES), read(spark, tables, FEED_FILES)
    )


def feed_day_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each feed day can be imported and, if not, its first validation error."""
    return describe_days(
        read(spark, tables, LIST_LINES), read(spark, tables, FEED_FILES)
    )


def feed_import(spark: SparkSession, tables: str) -> DataFrame:
    """Bulk-load all pending files, each atomically, and return the import result per file."""
    return imports.load_all_feeds(create_trial_run(spark, tables))


def daily_input(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily import and return the rows appended to the ledger."""
    run = create_trial_run(spark, tables)
    return (
        imports.daily_input(run).rows(run).selectExpr("ad_idc", "id", *IMPORTED_COLUMNS)
    )


def loose_feed_import(
    spark: SparkSession,
    tables: str,
    date_overrides: Mapping[date, date] = DATE_OVERRIDES,
) -> DataFrame:
    """Import each feed file ad hoc and return its appended records, or just its import result if there are none.

    ``date_overrides`` maps a folder date to the operator-supplied date for that folder's files.
    """
    run = create_trial_run(spark, tables)
    override_sql = f"try_element_at(CAST(map({literals(chain(*date_overrides.items()))}) AS MAP<DATE, DATE>), folder_day)"
    results = imports.import_ad_hoc_files(
        run,
        run.inbox.feeds().selectExpr(
            "*", "folder_day AS turn", f"{override_sql} given_day"
        ),
    )
    positions = results.selectExpr(
        "*", "explode(sequence(least(n_loaded, 1), n_loaded)) AS csv_file_number"
    )
    ledger = run.state.read(URL_LEDGER).select(
        "id", "ad_idc", "url", "file_name", "domain"
    )
    return lookup_join(
        positions.selectExpr("*", "last_id + csv_file_number AS id"), ledger, "id"
    ).selectExpr(
        "turn AS folder_day",
        "csv_file",
        "csv_file_number",
        "url_date",
        "verdict",
        *ledger.columns[1:],
    )
