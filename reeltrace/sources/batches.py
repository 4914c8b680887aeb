"""Return rows from Python code running in a task to Spark as size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES = 32 * 1024 * 1024


def flat_map(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results. Intended for per-file work such as a transfer or copy."""
    return map_partitions(
        df, lambda records: chain.from_iterable(map(func, records)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str | StructType,
) -> DataFrame:
    """Like :func:`flat_map`, but ``func`` receives an iterator over all rows of a partition."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            n_bytes += sum(
                len(value)
                for value in result.values()
                if isinstance(value, (bytes, str, list))
            )
            if len(buffer) >= _MAX_BATCH_ROWS or n_bytes >= _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches, such as one per file, because each batch sent to Spark has a fixed overhead."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows = n_rows + batch.num_rows
        n_bytes = n_bytes + batch.get_total_buffer_size()
        if n_rows >= _MAX_BATCH_ROWS or n_bytes >= _MAX_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)
