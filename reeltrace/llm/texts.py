"""Hand texts to vectorised Python code in slices, so that its memory follows the slice and not the partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reeltrace.llm.arrays import from_binary, run_offsets

MEGABYTE = 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """A text as every operator sees it: never null, and valid UTF-8."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key() -> Column:
    """Tells documents apart even where ``doc_id`` is null or repeated. It sorts by id, null ids last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def slices(texts: pa.Array, size: int = MEGABYTE) -> Iterator[slice]:
    """Cut a column into stretches that exceed ``size`` bytes by less than their last text."""
    _, offsets = from_binary(texts)
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(offsets[:-1] // size).tolist())
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """A task's rows in :func:`slices` of their ``text``."""
    return (batch[part] for batch in batches for part in slices(batch["text"], size))


def sum_counts(tables: list[pa.Table]) -> pa.Table:
    """Add up ``count``, the last column, by the others."""
    names = tables[0].column_names
    groups = pa.concat_tables(tables).group_by(names[:-1], use_threads=False)
    return (
        groups.aggregate([("count", "sum")])
        .select([*names[:-1], "count_sum"])
        .rename_columns(names)
    )


def sum_counts_streaming(
    partials: Iterable[pa.Table], rows: int = 500_000
) -> Iterator[pa.RecordBatch]:
    """:func:`added_up` for a stream. A task holds about so many ``rows`` and then passes them on."""
    held = []
    for partial in partials:
        held.append(partial)
        if (
            sum(map(len, held)) >= rows
            or sum(table.nbytes for table in held) >= 64 * rows
        ):
            held = [sum_counts(held)]
            if 2 * len(held[0]) >= rows or held[0].nbytes >= 32 * rows:
                yield from held.pop().to_batches()
    if held:
        yield from sum_counts(held).to_batches()


def map_texts(
    text: Column | str,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    slice_bytes: int = MEGABYTE,
) -> Column:
    """A column with one value of ``compute`` for each whole text."""

    def by_slice(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in slices(texts, slice_bytes)]
        )

    by_slice.__name__ = compute.__name__
    # Spark would evaluate a function that it takes for deterministic again at each use of its column.
    return F.arrow_udf(by_slice, returns).asNondeterministic()(sanitize_text(text))


def prefer_small_batches(spark: SparkSession) -> None:
    """Have Spark send Python 8 MB at a time instead of 64 MB, unless the session has a setting of its own."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 8 * MEGABYTE)
