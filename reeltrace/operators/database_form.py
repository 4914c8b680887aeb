"""Convert ledgers from their relational database representation to the typed tables used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltrace.functions.sql import literal, evaluate_once, is_in
from reeltrace.functions.text import parse_day_key
from reeltrace.schemas import URL_LEDGER, Table

# Sentinel values the database uses for missing dates and timestamps.
ZERO_TIMES = ("0000-00-00", "00000000", "0000-00-00 00:00:00")
# Maps database column names to ledger column names where they differ.
DATABASE_NAMES = {"start": "started_at", "end": "ended_at"}

_PLACEHOLDER_COLUMNS = ("file_name", "domain")


def as_text(table: Table, df: DataFrame) -> DataFrame:
    """Select exactly the table's columns, cast to strings. Missing columns are filled with nulls."""
    renamed = df.withColumnsRenamed(DATABASE_NAMES)
    return renamed.selectExpr(
        *(
            f"string({name if name in renamed.columns else 'NULL'}) AS {name}"
            for name in table.types
        )
    )


def cast_to_schema(
    table: Table, raw_df: DataFrame, placeholder: str | None = None
) -> DataFrame:
    """Cast :func:`as_text` output to the table's schema, adding each row's ``raw`` values as JSON and its ``problem``.

    Zero dates and timestamps become null. So does a file name or domain equal to ``placeholder`` followed by the row's
    record key, which a database that forbids nulls uses to keep blank values distinct. A value that fails to cast
    becomes null and is reported in ``problem``, as is a missing ID or, in the URL ledger, a missing date.
    """
    column_exprs = {
        name: _try_cast(name, data_type) for name, data_type in table.types.items()
    }
    non_string_columns = (
        name for name, data_type in table.types.items() if data_type != "STRING"
    )
    checks = {
        f"bad_{name}": f"row.{name} IS NULL AND NOT {is_in(f'raw.{name}', ZERO_TIMES)}"
        for name in non_string_columns
    }
    checks["no_id"] = "row.id IS NULL"
    if table == URL_LEDGER:
        checks["no_day"] = "row.url_date IS NULL"
        column_exprs |= {
            name: f"nullif({name}, concat({literal(placeholder)}, ad_idc))"
            for name in _PLACEHOLDER_COLUMNS
        }
    struct_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in column_exprs.items()
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in checks.items()
    )
    raw_and_typed = raw_df.selectExpr(
        "struct(*) AS raw", f"{evaluate_once(f'struct({struct_fields})')} AS row"
    )
    return raw_and_typed.selectExpr(
        "to_json(raw) AS raw",
        f"{evaluate_once(f'CASE {when_clauses} END')} AS problem",
        "row.*",
    )


def restore_raw_values(table: Table, quarantined: DataFrame) -> DataFrame:
    """Restore one ledger's quarantined rows to their :func:`as_text` form so they can be fixed and reprocessed."""
    schema_ddl = ", ".join(f"{name} STRING" for name in table.types)
    ledger_rows = quarantined.where(f"ledger = {literal(table.name)}")
    return ledger_rows.selectExpr(f"from_json(raw, '{schema_ddl}') AS row").select(
        "row.*"
    )


def _try_cast(column: str, data_type: str) -> str:
    if data_type == "BOOLEAN":
        return f"CASE {column} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type == "DATE":
        return parse_day_key(
            rf"regexp_replace({column}, r'\A(....)-(..)-(..)\z', '$1$2$3')"
        )
    if data_type == "TIMESTAMP":
        return (
            f"try_to_timestamp(concat({column}, 'Z'), 'yyyy-MM-dd HH:mm:ss[.SSSSSS]X')"
        )
    return f"try_cast({column} AS {data_type})"
