"""Archive ledgers as plain day-partitioned Parquet for analysts and other engines."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltrace.operators.calendar import as_days
from reeltrace.runtime import qualify_path
from reeltrace.schemas import Table
from reeltrace.sources import files


def write_by_day(table: Table, df: DataFrame, folder: str) -> None:
    """Write a ledger to a new folder, partitioned by day. Large partitions are split across tasks."""
    table.conform(df).hint("rebalance", table.day).write.partitionBy(table.day).parquet(
        folder
    )


def read_days(
    spark: SparkSession,
    table: Table,
    folder: str,
    days: date | Iterable[date] | None = None,
) -> DataFrame:
    """Read the partitions for ``days`` (all by default) without listing any other partition."""
    folder = qualify_path(spark, folder)
    paths = (
        [folder]
        if days is None
        else [f"{folder}/{table.day}={day}" for day in as_days(days)]
    )
    existing_paths = list(filter(files.exists, paths))
    if not existing_paths:
        return table.empty(spark)
    return table.conform(
        spark.read.schema(table.ddl).option("basePath", folder).parquet(*existing_paths)
    )
