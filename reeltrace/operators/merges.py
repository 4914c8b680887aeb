"""Ledger updates and upserts, as functions that take existing rows and changes and return the new row versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.sql import literal
from reeltrace.operators.skew import anti_join, lookup_join, materialize_with_join_hint
from reeltrace.runtime import exprs


def update_where(
    target: DataFrame,
    assignments: Mapping[str, str],
    as_of: datetime,
    where: str = "true",
) -> DataFrame:
    """Set the given columns and ``updated_at`` on rows that meet a condition, like SQL's ``UPDATE``."""
    assignments = {**assignments, "updated_at": literal(as_of)}
    return target.selectExpr(
        *(
            (
                f"IF({where}, {assignments[name]}, {name}) AS {name}"
                if name in assignments
                else name
            )
            for name in target.columns
        )
    )


def update(
    target: DataFrame,
    changes: DataFrame,
    assignments: Mapping[str, str],
    as_of: datetime,
    where: str = "true",
) -> DataFrame:
    """Apply changes by ``id`` and return only the updated rows. Expressions refer to the change as ``new``."""
    joined = target.join(changes.selectExpr("id", "struct(*) AS new"), "id").where(
        where
    )
    return update_where(joined, assignments, as_of).drop("new")


def upsert(
    target: DataFrame,
    changes: DataFrame,
    on: Sequence[str],
    as_of: datetime,
    full_table: DataFrame | None = None,
) -> DataFrame:
    """Update all ``target`` rows that match a change's key and insert unmatched changes. Other rows are unchanged.

    Updated rows keep ``id`` and ``created_at``. Each change must have a distinct positive ``slot``; an inserted
    row's id is the maximum id plus its slot. Pass ``full_table`` if ``target`` is only a subset of the table.
    """
    write_columns = [column for column in changes.columns if column in target.columns]
    joined = lookup_join(target, changes.selectExpr(*on, "struct(*) AS new"), *on)
    updated = update_where(
        joined,
        {column: f"new.{column}" for column in write_columns},
        as_of,
        "new IS NOT NULL",
    ).drop("new")
    max_id = (
        (target if full_table is None else full_table)
        .agg(F.expr("greatest(max(id), 0)"))
        .scalar()
    )
    inserts = anti_join(changes, target, *on).withColumn("id", max_id + F.expr("slot"))
    timestamps = (
        f"{literal(as_of)} AS {column}" for column in ("created_at", "updated_at")
    )
    return updated.unionByName(
        inserts.selectExpr("id", *write_columns, *timestamps), allowMissingColumns=True
    )


def claim_rows(ledger: DataFrame, where: str, as_of: datetime) -> DataFrame:
    """Claim the rows that meet a condition: failed lookups move to ``query``, all others to ``downloading``."""
    return update_where(
        ledger,
        {"status": "IF(status = 'query_failed', 'query', 'downloading')"},
        as_of,
        where,
    )


def claim_batch(ledger: DataFrame, batch: DataFrame, as_of: datetime) -> DataFrame:
    """Claim a selected batch for download, skipping rows modified after the batch's latest ``updated_at``."""
    selected = batch.selectExpr("id").withColumn(
        "seen_at", batch.agg(F.expr("max(updated_at)")).scalar()
    )
    return update(
        ledger,
        selected,
        {"status": "'downloading'"},
        as_of,
        "updated_at <= new.seen_at",
    )


def apply_downloads(
    ledger: DataFrame, outcomes: DataFrame, as_of: datetime, streamed: bool = False
) -> DataFrame:
    """Record download outcomes, in ``turn`` order if a row has several. Reuse doesn't count as an attempt."""
    attempt_filter = "FILTER (WHERE outcome != 'reused')"
    changes = outcomes.groupBy("id").agg(
        *exprs(
            "max_by(outcome, turn) = 'failed' AS failed",
            "max_by(struct(brother_id, file_md5, video_path), turn) FILTER (WHERE outcome != 'failed') AS file",
            f"count(*) {attempt_filter} AS n_attempts",
            f"max_by(file_size, turn) {attempt_filter} AS file_size",
            "max_by(download_speed, turn) FILTER (WHERE outcome = 'fetched') AS download_speed",
        )
    )
    assignments = {
        "status": "IF(new.failed, 'download_failed', 'download_success')",
        "download_count": _increment_attempts_sql("download_count"),
        "file_size": "coalesce(new.file_size, file_size)",
        "download_speed": "coalesce(try_cast(new.download_speed AS INT), download_speed)",
        "file_from_stream": f"IF(new.file IS NULL, file_from_stream, {streamed})",
    }
    for column in ("brother_id", "file_md5", "video_path"):
        assignments[column] = f"IF(new.file IS NULL, {column}, new.file.{column})"
    return update(ledger, changes, assignments, as_of)


def apply_matches(
    ledger: DataFrame, outcomes: DataFrame, as_of: datetime, streamed: bool = False
) -> DataFrame:
    """Record match outcomes, in ``turn`` order if a row has several. A failure leaves the label unchanged."""
    is_success = "outcome IN ('reused', 'matched', 'unmatched')"
    changes = outcomes.groupBy("id").agg(
        *exprs(
            f"max_by(struct({is_success} AS answered, outcome != 'invalid' AS readable), turn) AS last",
            f"max_by(struct(match_meta), turn) FILTER (WHERE {is_success}) AS answer",
            "max_by(feature_dir, turn) FILTER (WHERE feature_dir IS NOT NULL) AS feature_dir",
            "count_if(outcome != 'reused') AS n_attempts",
        )
    )
    assignments = {
        "status": "IF(new.last.answered, 'query_success', 'query_failed')",
        "is_valid_file": "new.last.readable",
        "match_meta": "IF(new.answer IS NULL, match_meta, new.answer.match_meta)",
        "feature_dir": "coalesce(new.feature_dir, feature_dir)",
        "query_count": _increment_attempts_sql("query_count"),
        "label_from_stream": f"IF(new.answer IS NULL, label_from_stream, {streamed})",
    }
    return update(ledger, changes, assignments, as_of)


def apply_labels(
    ledger: DataFrame, labels: DataFrame, as_of: datetime, key: str = "file_md5"
) -> DataFrame:
    """Apply each ``key``'s ``label`` to all its rows regardless of status, skipping rows that already have it."""
    current = ledger.where(f"id IS NOT NULL AND {key} IS NOT NULL")
    new_labels = materialize_with_join_hint(labels.select(key, "label"))
    outdated = lookup_join(
        current, new_labels, key, how="inner", where="match_meta IS DISTINCT FROM label"
    )
    return update_where(
        outdated, {"match_meta": "label", "label_from_stream": "false"}, as_of
    ).drop("label")


def _increment_attempts_sql(counter: str) -> str:
    return f"IF(new.n_attempts = 0, {counter}, int(coalesce({counter}, 0) + new.n_attempts))"
