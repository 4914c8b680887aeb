"""Validate feed files for loading into the URL ledger, and audit their records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.sql import literal
from reeltrace.operators.first_come import (
    CLAIMS_PER_BLOCK,
    CONTESTED,
    FREE,
    resolve_claims_in_order,
)
from reeltrace.operators.skew import lookup_join
from reeltrace.runtime import materialize, exprs, union_all
from reeltrace.settings import FieldLimits

FILE = ("folder_day", "csv_file")

_FILES_PER_BLOCK = 65_536


def validate_feed_files(
    parsed: DataFrame,
    ledger: DataFrame,
    day_order: str = "folder_day",
    block_size: int = CLAIMS_PER_BLOCK,
) -> DataFrame:
    """Assign each parsed file a ``verdict``, as if files were loaded sequentially by ``day_order`` and name.

    Each file loads atomically, and a rejected file reserves no keys. ``item`` increases in load order.
    ``parsed`` is read several times, so it should be materialized. ``ledger`` only needs the rows
    whose keys occur in ``parsed``.
    """
    key_counts = parsed.groupBy("ad_idc", *FILE).agg(
        *exprs("count(ad_idc) AS n", "count(damage) AS n_damaged")
    )
    existing = parsed.join(ledger.selectExpr("ad_idc"), "ad_idc", "semi").selectExpr(
        *FILE, "true AS known"
    )
    error_sql = """CASE WHEN sum(n_damaged) > 0 THEN 'unreadable'
                   WHEN bool_or(ad_idc = '') THEN 'empty_key'
                   WHEN max(n) > 1 THEN 'repeated_key'
                   WHEN bool_or(known) THEN 'known_key' END"""
    checked = (
        union_all([key_counts, existing])
        .groupBy(*FILE)
        .agg(*exprs(f"{error_sql} AS flaw", "sum(n) AS n_records"))
    )
    ordered = checked.orderBy(F.expr(day_order), "csv_file")
    files = materialize(
        ordered.selectExpr("*", "monotonically_increasing_id() AS item")
    )

    valid_keys = lookup_join(
        parsed.where("csv_file_number > 0"),
        files.where("flaw IS NULL"),
        *FILE,
        how="inner",
    )
    claim_results = resolve_claims_in_order(
        _build_shared_key_claims(valid_keys).selectExpr("*", "item AS turn"), block_size
    )
    file_results = files.join(claim_results, "item", "left").selectExpr(
        *FILE,
        "coalesce(flaw, IF(won IS FALSE, 'taken_key', 'loaded')) AS verdict",
        "n_records",
        "item",
    )
    return materialize(
        file_results.selectExpr(
            "* EXCEPT (item)",
            "IF(verdict = 'loaded', n_records, 0) AS n_loaded",
            "item",
        )
    )


def build_ledger_rows(
    parsed: DataFrame,
    file_results: DataFrame,
    last_id: int,
    as_of: datetime,
    date_sql: str = "folder_day",
) -> DataFrame:
    """Build ledger rows for the loaded files, dated by ``date_sql``, with sequential ids after ``last_id`` in load order.

    Empty names and publishers become null so that they never match each other.
    """
    offsets = compute_record_offsets(file_results.where("n_loaded > 0"))
    numeric_columns = (
        "brother_id",
        "error_code",
        "download_speed",
        "download_count",
        "file_size",
        "duration",
    )
    return lookup_join(
        parsed.where("csv_file_number > 0"), offsets, *FILE, how="inner"
    ).selectExpr(
        f"{last_id} + n_before + csv_file_number AS id",
        "ad_idc",
        "url",
        "nullif(filename, '') AS file_name",
        "nullif(publisher_name, '') AS domain",
        f"{date_sql} AS url_date",
        "csv_file",
        "csv_file_number",
        "'new' AS status",
        "true AS is_valid_url",
        "true AS is_valid_file",
        *(
            f"false AS {column}"
            for column in ("is_ingested", "file_from_stream", "label_from_stream")
        ),
        *(f"0 AS {column}" for column in (*numeric_columns, "query_count")),
        *(
            f"string(NULL) AS {column}"
            for column in ("file_md5", "video_path", "feature_dir", "match_meta")
        ),
        *(f"{literal(as_of)} AS {column}" for column in ("created_at", "updated_at")),
    )


def compute_record_offsets(loaded_files: DataFrame) -> DataFrame:
    """Compute each file's record offset as a running total within its block plus the totals of earlier blocks."""
    files = loaded_files.selectExpr("*", f"item DIV {_FILES_PER_BLOCK} AS block")
    block_totals = files.groupBy("block").agg(F.expr("sum(n_loaded) AS n")).coalesce(1)
    block_offsets = block_totals.selectExpr(
        "block", "sum(n) OVER (ORDER BY block) - n AS start"
    )
    running_total = "sum(n_loaded) OVER (PARTITION BY block ORDER BY item)"
    return files.join(block_offsets, "block").selectExpr(
        *FILE, f"start + {running_total} - n_loaded AS n_before"
    )


def find_overlong_records(
    records: DataFrame, limits: FieldLimits = FieldLimits()
) -> DataFrame:
    """Find records with a field over its length limit. These records are reported but still loaded."""
    field_lengths = records.selectExpr(
        *FILE,
        "csv_file_number",
        "ad_idc",
        "octet_length(filename) AS filename_bytes",
        "octet_length(publisher_name) AS publisher_bytes",
        "octet_length(url) AS url_bytes",
    )
    return field_lengths.where(
        f"greatest(filename_bytes, publisher_bytes) > {limits.name_bytes} OR url_bytes > {limits.url_bytes}"
    )


def find_key_conflicts(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find feed record keys that are duplicated in the feeds or already exist in the ledger."""
    keyed = records.where("ad_idc != ''").selectExpr(
        "ad_idc",
        *FILE,
        "csv_file_number",
        "md5(to_json(array(url, filename, publisher_name))) AS version",
    )
    keyed = materialize(keyed)
    all_keys = keyed.selectExpr("ad_idc", "false AS stored").union(
        ledger.selectExpr("ad_idc", "true AS stored")
    )
    key_counts = all_keys.groupBy("ad_idc").agg(
        *exprs("count_if(NOT stored) AS n", "bool_or(stored) AS in_ledger")
    )
    conflicts = lookup_join(
        keyed, key_counts.where("n > IF(in_ledger, 0, 1)"), "ad_idc", how="inner"
    )
    summary = conflicts.groupBy("ad_idc").agg(
        *exprs(
            "count(*) AS n_records",
            "count(DISTINCT folder_day, csv_file) AS n_files",
            "count(DISTINCT version) AS n_versions",
            "bool_or(in_ledger) AS in_ledger",
            "min(struct(folder_day first_day, csv_file first_file, csv_file_number first_number)) AS place",
        )
    )
    return summary.selectExpr("* EXCEPT (place)", "place.*")


def _build_shared_key_claims(keys: DataFrame) -> DataFrame:
    """Build claims for keys that occur in multiple files. Keys shared by the same set of files form one resource."""
    key_stats = keys.groupBy("ad_idc").agg(
        *exprs(
            "count(*) AS n",
            "min(item) AS low",
            "max(item) AS high",
            "bit_xor(xxhash64(item)) AS mix",
        )
    )
    shared_keys = key_stats.where("n > 1").selectExpr(
        "ad_idc", "low", "concat_ws(':', n, low, high, mix) AS resource"
    )
    claims = lookup_join(
        keys.selectExpr("item", "ad_idc"), shared_keys, "ad_idc", how="inner"
    )
    return claims.selectExpr(
        "item", "resource", f"IF(item = low, {FREE}, {CONTESTED}) AS standing"
    ).distinct()
