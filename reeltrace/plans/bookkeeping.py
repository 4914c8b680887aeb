"""Operational metadata written by the daily jobs: day ledgers, alerts and problem records."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.sql import Value, literal, literals, is_in
from reeltrace.operators.merges import update_where
from reeltrace.plans.run import Run
from reeltrace.schemas import ALERTS, PROBLEMS, Table
from reeltrace.sources.state import Commit

# Alert kinds that are also sent to the customer. Operators receive all kinds.
CUSTOMER_ALERTS = ("no_manifest", "creatives_delivered", "results_delivered")


def create_daily_df(
    spark: SparkSession, ddl: str, rows: Sequence[Sequence[Value]]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and a small list of per-day rows."""
    table = Table("days", ddl)
    if not rows:
        return table.empty(spark)
    values = ", ".join(f"({literals(row)})" for row in rows)
    return table.conform(
        spark.sql(f"VALUES {values} AS days({', '.join(table.types)})")
    )


def upsert_day_ledger(
    commit: Commit, run: Run, table: Table, days: Collection[date], changes: DataFrame
) -> None:
    """Upsert into a day ledger. ``changes`` is keyed by its first column and has at most one row for each of ``days``.

    Updated rows keep ``id`` and ``created_at``. With at most one row per day, both sides are small enough to join
    in a single partition.
    """
    if not days:
        return
    day_column = changes.columns[0]
    updates = changes.selectExpr(day_column, "struct(*) AS new").repartition(1)
    joined_df = run.state.read(table).coalesce(1).join(updates, day_column, "full")
    new_id = f"greatest(max(id) OVER (), 0) + array_position(array({literals(sorted(days))}), {day_column})"
    assignments = {column: f"new.{column}" for column in changes.columns}
    assignments |= {
        "id": f"coalesce(id, {new_id})",
        "created_at": f"IF(id IS NULL, {literal(run.as_of)}, created_at)",
    }
    commit.replace(
        table, update_where(joined_df, assignments, run.as_of, "new IS NOT NULL")
    )


def record_alerts(
    commit: Commit, run: Run, alerts: DataFrame | Sequence[tuple[date, str]]
) -> None:
    """Append each ``(day, kind)`` alert once per audience, for a downstream mailer to send."""
    if not isinstance(alerts, DataFrame):
        if not alerts:
            return
        alerts = create_daily_df(run.spark, "alert_day DATE, kind STRING", alerts)
    audiences_sql = f"IF({is_in('kind', CUSTOMER_ALERTS)}, array('operators', 'customer'), array('operators'))"
    audience_alerts = alerts.toDF("alert_day", "kind").selectExpr(
        "*",
        f"explode({audiences_sql}) AS audience",
        f"{literal(run.as_of)} AS raised_at",
    )
    commit.append(ALERTS, audience_alerts)


def record_problems(commit: Commit, run: Run, job: str, problems: DataFrame) -> None:
    """Append the ``(day, subject, position, problem)`` details for a job's alerts and warnings."""
    renamed_df = problems.toDF("day", "subject", "position", "problem")
    commit.append(
        PROBLEMS,
        renamed_df.selectExpr(
            "*", f"'{job}' AS job", f"{literal(run.as_of)} AS raised_at"
        ),
    )
