"""Joins and row numbering that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.sql import literal, literals
from reeltrace.runtime import materialize, materialize_with_metric

BROADCAST_BYTES = 48 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_INDEX_BITS = 33


def lookup_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "left", where: str = "true"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with at most one match per row.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which an
    aggregated table doesn't. Adding the key hash to the join keys forces a shuffle of the lookup table.
    Rows with a null key can't match, so they are salted to avoid skewing one partition.
    """
    left_columns = df.columns
    key_hash = f"xxhash64({', '.join(keys)})"
    lookup_columns = (
        []
        if how in ("semi", "anti")
        else [column for column in lookup.columns if column not in keys]
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    right = lookup.selectExpr(
        *lookup_columns, f"{key_hash} AS _hash", *(f"{key} AS _{key}" for key in keys)
    )
    conditions = [
        f"IF({has_null_key}, xxhash64({left_columns[0]}), {key_hash}) = _hash",
        *(f"{key} = _{key}" for key in keys),
    ]
    return df.join(
        right, F.expr(" AND ".join([*conditions, f"({where})"])), how
    ).selectExpr(*left_columns, *lookup_columns)


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and hint a broadcast or sort-merge join based on its measured size."""
    return with_join_hint(*materialize_with_metric(df, broadcast_size_sql(df)))


def filter_by_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter a large or wide table to rows whose ``key`` occurs in ``other``. A small key set avoids shuffling it.

    The key range is pushed down to the scan. Ids and paths increase over time, so most row groups are skipped.
    """
    keys = other.selectExpr(key).where(f"{key} IS NOT NULL").distinct()
    materialized, (n_bytes, min_key, max_key) = materialize_with_metric(
        keys, f"struct({broadcast_size_sql(keys)}, min({key}), max({key}))"
    )
    in_range = f"{key} >= {literal(min_key)} AND {key} <= {literal(max_key)}"
    # Use an inner join: Spark would push a semi join below the projection that hashes content and shuffle the content.
    return (
        df.where(in_range)
        .join(with_join_hint(materialized, n_bytes), key)
        .selectExpr(*df.columns)
    )


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys occur in ``other``. Both sides may be skewed."""
    return lookup_join(df, other.selectExpr(*keys).distinct(), *keys, how="semi")


def anti_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys don't occur in ``other``. Both sides may be skewed."""
    return lookup_join(df, other.selectExpr(*keys).distinct(), *keys, how="anti")


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, before work that costs far more than the data size suggests."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for file processing, high enough that retrying a lost task repeats little work."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return each key's first ``limit`` rows by a unique ``order_by``, with their 1-based rank as ``place``.

    Rows are first ranked within salted buckets, so only each bucket's top rows are shuffled to the key's final task.
    """

    def take_top_n(candidates: DataFrame, *partition_by: str) -> DataFrame:
        row_number = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
        return candidates.withColumn("place", F.expr(row_number)).where(
            f"place <= {limit}"
        )

    salted = df.selectExpr(
        "*", f"pmod(xxhash64({order_by}), {get_task_count(df.sparkSession)}) AS _salt"
    )
    return take_top_n(take_top_n(salted, *keys, "_salt").drop("_salt", "place"), *keys)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add global 1-based row numbers without a single-partition sort. Also return the row count.

    Each range partition numbers its own rows; only the partition sizes are collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        partitioned.selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    partition_id = f"int(shiftright(_place, {_INDEX_BITS}))"
    row_index = f"(_place & {2**_INDEX_BITS - 1})"
    sizes = dict(with_ids.groupBy(F.expr(partition_id)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    row_number = f"array({literals(offsets)})[{partition_id}] + {row_index} + 1"
    return (
        with_ids.selectExpr("* EXCEPT (_place)", f"{row_number} AS {output_column}"),
        offsets[-1],
    )


def add_daily_row_numbers(
    df: DataFrame, day_column: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add 1-based row numbers within each day, tolerating skewed days. ``position`` is the global row number."""
    numbered, _ = add_row_numbers(df, [day_column, *order_by], "position")
    day_starts = numbered.groupBy(day_column).agg(F.expr("min(position) AS _start"))
    # Safe to broadcast: there is only one row per day.
    joined = numbered.join(F.broadcast(day_starts), day_column)
    return joined.selectExpr(
        "* EXCEPT (_start)", f"position - _start + 1 AS {output_column}"
    )


def broadcast_size_sql(df: DataFrame) -> str:
    """Return SQL that estimates the DataFrame's broadcast size in bytes."""
    string_columns = ", ".join(f"string({column})" for column in df.columns)
    return f"coalesce(sum(octet_length(concat_ws('', {string_columns})) + {_ROW_OVERHEAD_BYTES}), 0)"


def with_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size allows it, else a sort-merge join, overriding Spark's estimate."""
    return F.broadcast(df) if n_bytes <= BROADCAST_BYTES else df.hint("merge")
