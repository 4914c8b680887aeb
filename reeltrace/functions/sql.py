"""Helpers for safely embedding Python values in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

Value = str | int | float | bool | date | datetime | None

# The dollar sign is escaped because Spark would otherwise expand ${name} inside the literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Timestamps must be timezone-aware."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} has no time zone")
        return f"TIMESTAMP_LTZ'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value}D"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def literals(values: Iterable[Value]) -> str:
    return ", ".join(map(literal, values))


def is_in(column: str, values: Iterable[Value]) -> str:
    """Build an IN predicate, or ``false`` if there are no values."""
    in_list = literals(values)
    return f"({column} IN ({in_list}))" if in_list else "false"


def evaluate_once(expression: str) -> str:
    """Evaluate an expensive expression only once per row.

    Spark inlines a plain projection into every filter that uses it, but never inlines a generator's output.
    """
    return f"explode(array({expression}))"
