"""Find the days due for each daily job and report on past runs from the day ledgers."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from reeltrace.functions.layout import FEED_ROOT, RESULT_ROOT, in_day_folder
from reeltrace.functions.sql import literal, is_in
from reeltrace.functions.text import split_names
from reeltrace.runtime import exprs, union_all
from reeltrace.settings import Schedule


def parse_day(text: str) -> date:
    """Parse a date in strict ``yyyyMMdd`` format."""
    if not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"{text!r} is no yyyyMMdd day")
    return date.fromisoformat(text)


def as_days(days: date | Iterable[date]) -> list[date]:
    return [days] if isinstance(days, date) else sorted(set(days))


def filter_by_days(
    df: DataFrame, column: str, days: date | Iterable[date] | None
) -> DataFrame:
    """Filter to the given day or days. Return all rows if ``days`` is None."""
    return df if days is None else df.where(is_in(column, as_days(days)))


def due_input_days(
    input_days: DataFrame, today: date, schedule: Schedule = Schedule()
) -> DataFrame:
    """Return recent days with an unfinished or missing import. Today is excluded as its feeds are still arriving."""
    start_date = today - timedelta(schedule.input_days)
    end_date = today - timedelta(1)
    is_unfinished = f"daily >= {literal(start_date)} AND status != 'import_ok'"
    return _find_due_days(
        input_days.selectExpr("daily AS due_day", f"{is_unfinished} AS unfinished"),
        start_date,
        end_date,
    )


def due_return_days(
    return_days: DataFrame, today: date, schedule: Schedule = Schedule()
) -> DataFrame:
    """Return days with an interrupted delivery, and undelivered days whose delivery lag has just elapsed."""
    end_date = today - timedelta(schedule.return_lag_days + 1)
    start_date = end_date - timedelta(schedule.return_days - 1)
    is_unfinished = f"daily >= {literal(start_date - timedelta(1))} AND status IN ('export_ok', 'upload_err')"
    return _find_due_days(
        return_days.selectExpr("daily AS due_day", f"{is_unfinished} AS unfinished"),
        start_date,
        end_date,
    )


def due_creative_days(
    creative_days: DataFrame, today: date, schedule: Schedule = Schedule()
) -> DataFrame:
    """Return recent days, including today, with no recorded run. Held days must be rerun manually."""
    start_date = today - timedelta(schedule.creative_days - 1)
    return _find_due_days(
        creative_days.selectExpr("video_date AS due_day", "false AS unfinished"),
        start_date,
        today,
    )


def closed_creative_days(creative_days: DataFrame) -> DataFrame:
    """Return recorded days that are not held. These cannot be rerun, even manually."""
    days = creative_days.groupBy("video_date").agg(
        *exprs("bool_or(status IS FALSE) AS held")
    )
    return days.where("NOT held").select("video_date")


def work_calendar(
    input_days: DataFrame,
    return_days: DataFrame,
    creative_days: DataFrame,
    today: date,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Return the due days of all three ledgers, with their run order within each job."""
    due_by_ledger = {
        "input": due_input_days(input_days, today, schedule),
        "return": due_return_days(return_days, today, schedule),
        "creative": due_creative_days(creative_days, today, schedule),
    }
    days = union_all(
        df.selectExpr(f"'{ledger}' AS ledger", "*")
        for ledger, df in due_by_ledger.items()
    )
    order_by = "reason = 'missing', IF(ledger = 'creative', -1, 1) * unix_date(due_day)"
    return days.selectExpr(
        "*", f"row_number() OVER (PARTITION BY ledger ORDER BY {order_by}) AS run_order"
    )


def listed_files(input_days: DataFrame, return_days: DataFrame) -> DataFrame:
    """Return one row per file listed in the day ledgers, with its full path and a ``pending`` flag."""

    def explode_files(
        days: DataFrame, ledger: str, root: str, completed_column: str
    ) -> DataFrame:
        listed = split_names("files")
        completed = split_names(completed_column)
        groups = days.selectExpr(
            "daily",
            "IF(local_dir = '' OR endswith(local_dir, '/'), local_dir, concat(local_dir, '/')) AS base",
            f"""stack(2, true, array_except({listed}, {completed}), false, array_intersect({listed}, {completed}))
                AS (pending, names)""",
        )
        return groups.selectExpr(
            "daily", "base", "pending", "explode(names) AS file_name"
        ).selectExpr(
            f"'{ledger}' AS ledger",
            "daily",
            "file_name",
            f"concat(base, {in_day_folder(root, 'daily', 'file_name')}) AS file_path",
            "pending",
        )

    imports = explode_files(input_days, "input", FEED_ROOT, "im_files")
    return imports.unionByName(
        explode_files(return_days, "return", RESULT_ROOT, "ul_files")
    )


def stage_times(input_days: DataFrame, return_days: DataFrame) -> DataFrame:
    """Return elapsed seconds per day and stage. A timestamp of 0 means the stage hasn't started or hasn't ended."""
    input_stages = input_days.selectExpr(
        "daily",
        "status",
        "stack(2, 'download', dl_start, dl_end, 'import', im_start, im_end)",
    )
    return_stages = return_days.selectExpr(
        "daily",
        "status",
        "stack(2, 'export', ex_start, ex_end, 'upload', ul_start, ul_end)",
    )
    stages = input_stages.union(return_stages).toDF(
        "daily", "status", "stage", "started", "ended"
    )
    return stages.selectExpr(
        "daily",
        "stage",
        "status",
        "ended - started AS elapsed_seconds",
        "(started > 0 AND ended > 0) IS TRUE AS finished",
    )


def _find_due_days(
    recorded_days: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    date_range = f"sequence({literal(start_date)}, {literal(end_date)})"
    expected_days = recorded_days.sparkSession.sql(
        f"SELECT explode({date_range}) AS due_day WHERE {start_date <= end_date}"
    )
    all_days = union_all([recorded_days, expected_days]).coalesce(1)
    days = all_days.groupBy("due_day").agg(*exprs("bool_or(unfinished) AS unfinished"))
    reason_expr = "IF(unfinished, 'resume', 'missing') AS reason"
    return days.where("unfinished IS NOT FALSE").selectExpr("due_day", reason_expr)
