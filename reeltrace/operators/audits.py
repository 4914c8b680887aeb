"""Check the URL ledger's integrity and reconcile it with the index, the media store and past deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.layout import DOWNLOAD_ROOT
from reeltrace.functions.statuses import HAS_FILE, IS_OWNER
from reeltrace.operators.downloads import NAME_COLUMNS, is_reusable
from reeltrace.operators.skew import lookup_join, add_row_numbers
from reeltrace.runtime import materialize, exprs, union_all
from reeltrace.settings import DownloadRule
from reeltrace.sources.contents import digests


def find_ledger_problems(ledger: DataFrame, index: DataFrame) -> DataFrame:
    """Return one ``(id, problem)`` row per broken owner link, missing digest, suspect label or duplicate position."""
    links = ledger.where("brother_id > 0 AND brother_id != id").selectExpr(
        "id", "brother_id", "file_md5"
    )
    targets = ledger.selectExpr(
        "id AS brother_id", f"{IS_OWNER} IS TRUE AS owns", "file_md5 AS owner_md5"
    )
    link_problems = lookup_join(links, targets, "brother_id").selectExpr(
        "id",
        """CASE WHEN owns IS NULL THEN 'owner_missing'
                WHEN NOT owns THEN 'owner_not_owner'
                WHEN file_md5 IS DISTINCT FROM owner_md5 THEN 'digest_differs' END AS problem""",
    )

    labelled = ledger.where("match_meta IS NOT NULL").selectExpr(
        "id", "file_md5", "match_meta"
    )
    label_counts = labelled.groupBy("file_md5", "match_meta").agg(
        F.expr("count(*) AS n")
    )
    conflicts = (
        label_counts.groupBy("file_md5")
        .agg(
            *exprs(
                "count(*) AS n_labels",
                "min(struct(-n, match_meta)).match_meta AS majority",
            )
        )
        .where("n_labels > 1")
    )
    position_key = ("url_date", "csv_file", "csv_file_number")
    duplicates = (
        ledger.groupBy(*position_key).agg(F.expr("count(*) AS n")).where("n > 1")
    )
    rows_by_problem = {
        "digest_missing": ledger.where(f"{HAS_FILE} AND file_md5 IS NULL"),
        "label_unknown": lookup_join(
            labelled, index.selectExpr("label AS match_meta"), "match_meta", how="anti"
        ),
        "label_minority": lookup_join(
            labelled, conflicts, "file_md5", how="inner"
        ).where("match_meta != majority"),
        "position_repeated": lookup_join(
            ledger.selectExpr("id", *position_key),
            duplicates,
            *position_key,
            how="semi",
        ),
    }
    other_problems = (
        df.selectExpr("id", f"'{problem}' AS problem")
        for problem, df in rows_by_problem.items()
    )
    return union_all([link_problems.where("problem IS NOT NULL"), *other_problems])


def find_ambiguous_names(
    ledger: DataFrame, rule: DownloadRule = DownloadRule()
) -> DataFrame:
    """Find file names with multiple digests from one publisher, where reuse by name may have mislabelled rows."""
    owners = ledger.where(
        f"{IS_OWNER} AND file_md5 IS NOT NULL AND {is_reusable(rule)}"
    ).selectExpr("id", *NAME_COLUMNS, "url_date", "file_md5", "match_meta")
    ambiguous = (
        owners.groupBy(*NAME_COLUMNS)
        .agg(F.expr("min(file_md5) != max(file_md5) AS mixed"))
        .where("mixed")
    )
    # Self-join on consecutive row numbers to find each owner's predecessor, avoiding a window over a skewed key.
    history, _ = add_row_numbers(
        lookup_join(owners, ambiguous, *NAME_COLUMNS, how="semi"),
        [*NAME_COLUMNS, "url_date", "id"],
        "position",
    )
    previous = history.selectExpr(
        "position + 1 AS position", "struct(file_name, domain, file_md5) AS before"
    )
    reuse_counts = (
        ledger.where("brother_id != id")
        .groupBy(F.expr("brother_id AS id"))
        .agg(F.expr("count(*) AS n"))
    )
    digest_changed = "before.file_name = file_name AND before.domain = domain AND before.file_md5 != file_md5"
    return (
        history.join(previous, "position", "left")
        .join(reuse_counts, "id", "left")
        .groupBy(*NAME_COLUMNS)
        .agg(
            *exprs(
                "count(*) AS n_owners",
                "count(DISTINCT file_md5) AS n_digests",
                f"count_if({digest_changed}) AS n_changes",
                f"min(IF({digest_changed}, url_date, NULL)) AS first_change_day",
                "count(DISTINCT match_meta) AS n_labels",
                "coalesce(sum(n), 0) AS n_reusers",
            )
        )
    )


def audit_store(blobs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each stored or expected download as ``orphan``, ``lost``, ``damaged``, ``duplicate`` or ``ok``."""
    referenced_paths = (
        ledger.where("video_path IS NOT NULL")
        .groupBy(F.expr("video_path AS file_path"))
        .agg(
            *exprs(
                "count(*) AS n_urls",
                f"min(struct(id, file_md5)) FILTER (WHERE {IS_OWNER}) AS owner",
            )
        )
    )
    paths = digests(blobs).join(referenced_paths, "file_path", "full")
    audited = paths.where(
        f"owner IS NOT NULL OR (startswith(file_path, '{DOWNLOAD_ROOT}/') AND file_size >= 0)"
    )
    audited = materialize(
        audited.selectExpr(
            "file_path",
            "owner.id AS owner_id",
            """CASE WHEN owner IS NULL THEN 'orphan'
                    WHEN file_md5 IS NULL THEN 'lost'
                    WHEN file_md5 IS DISTINCT FROM owner.file_md5 THEN 'damaged' END AS flaw""",
            "coalesce(file_size, 0) AS file_size",
            "coalesce(n_urls, 0) AS n_urls",
            "file_md5",
        )
    )
    first_owners = (
        audited.where("flaw IS NULL")
        .groupBy("file_md5")
        .agg(F.expr("min(owner_id) AS first_owner"))
    )
    verdict_expr = (
        "coalesce(flaw, IF(first_owner < owner_id, 'duplicate', 'ok')) AS verdict"
    )
    return lookup_join(audited, first_owners, "file_md5").selectExpr(
        "file_path", "owner_id", verdict_expr, "file_size", "n_urls"
    )


def with_changed_flag(ledger: DataFrame, return_days: DataFrame) -> DataFrame:
    """Return the rows of delivered days, with a ``changed`` flag for those updated after the export started.

    Assumes ``return_days`` has one record per day.
    """
    delivered_days = return_days.where(
        "status = 'upload_ok' AND ex_start > 0"
    ).selectExpr(
        "daily AS url_date", "try_multiply(ex_start, 1000000) AS exported_micros"
    )
    changed_expr = "(unix_micros(updated_at) > exported_micros) IS TRUE AS changed"
    return ledger.join(F.broadcast(delivered_days), "url_date").selectExpr(
        "* EXCEPT (exported_micros)", changed_expr
    )


def find_outdated_results(ledger: DataFrame, return_days: DataFrame) -> DataFrame:
    """Find delivered result files with rows that were updated after the export started."""
    file_stats = (
        with_changed_flag(ledger, return_days)
        .groupBy("url_date", "csv_file")
        .agg(
            *exprs(
                "count(*) AS n_urls",
                "count_if(changed) AS n_changed",
                "count_if(changed AND match_meta IS NOT NULL) AS n_changed_labelled",
                "max(updated_at) AS last_change",
            )
        )
    )
    return file_stats.where("n_changed > 0")
