"""Write a corpus as shards of token ids, pre-shuffled into training order.

Documents are sorted by id, each followed by a separator token, and concatenated into one stream that is split into
fixed-length *sequences*. A keyed permutation assigns each sequence its *slot* in the training order, and each *shard*
file stores a range of slots as little-endian integers without any framing. Training can therefore read the shards
sequentially and resume at any slot with a single seek.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.sql import literals
from reeltrace.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    to_binary,
    to_lists,
)
from reeltrace.llm.bpe import SLICE_BYTES, Tokenizer
from reeltrace.llm.feistel import Permutation
from reeltrace.llm.staging import (
    Stage,
    releasing_shuffles,
    shuffle_partitions,
    workspace,
)
from reeltrace.llm.texts import MEGABYTE, row_key, slices, sanitize_text
from reeltrace.runtime import exprs, qualify_path
from reeltrace.sources import files

MANIFEST = "manifest.json"
DOCUMENT_INDEX = "documents.parquet"


@dataclass(frozen=True)
class Layout:
    """Metadata needed to read the shards. ``n_tokens`` includes separators, but not the last sequence's padding."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    separator: int
    key: str

    @classmethod
    def load(cls, folder: str) -> Layout:
        return cls(**json.loads(files.read_bytes(f"{folder}/{MANIFEST}")))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return Permutation(self.n_sequences, self.key)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    key: str = "",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    waves: int = 3,
) -> Layout:
    """Write the shards, an index of each document's start offset in the stream and, finally, the manifest.

    The output bytes depend only on the rows, the vocabulary and the parameters, not on how ``docs`` is partitioned.
    The separator is the first id after the vocabulary, and also pads the last sequence. Every row is written,
    including duplicates. Long texts span multiple sequences, and a null or empty text produces only a separator. Null
    ids sort last, and ties on id are broken by a hash of the text. Other columns are ignored. Empty input produces a
    manifest and no shards.

    Texts are tokenized once. The shards are then written in ``waves`` passes, so only a fraction of the tokens is
    shuffled at a time. Files are committed by rename. Raises ``FileExistsError`` if the folder is not empty.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    dtype = "<u2" if tokenizer.size < 2**16 else "<u4"
    if files.list_folder(folder):
        raise FileExistsError(f"{folder} is not empty")

    with workspace(spark) as stage:
        stream, n_tokens = _build_token_stream(
            docs, tokenizer, dtype, sequence_length, stage
        )
        layout = Layout(
            n_tokens, sequence_length, shard_sequences, dtype, tokenizer.size, key
        )
        doc_index = stream.where("doc_tokens IS NOT NULL").selectExpr(
            "doc_id", "start", "doc_tokens AS n_tokens"
        )
        doc_index.write.parquet(f"{folder}/{DOCUMENT_INDEX}")
        fragments = _pieces(stream, layout)
        for start_shard, end_shard in pairwise(
            sorted({layout.n_shards * wave // waves for wave in range(waves + 1)})
        ):
            _write_shard_range(fragments, folder, layout, start_shard, end_shard)
    files.write_bytes(
        f"{folder}/{MANIFEST}", json.dumps(asdict(layout), indent=2).encode()
    )
    return layout


def read_sequences(spark: SparkSession, folder: str, start_slot: int = 0) -> DataFrame:
    """Read the sequences from ``start_slot`` onward, without scanning earlier bytes.

    Columns: ``slot``, ``shard``, ``byte_offset``, the ``sequence`` index in the stream, its ``n_tokens`` excluding
    padding, and ``token_ids``.
    """
    folder = qualify_path(spark, folder)
    layout = Layout.load(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, tokens in read_shard(folder, layout, shard, start_slot):
                ids = to_lists(
                    tokens.ravel().astype(np.int32),
                    np.arange(len(slots) + 1) * layout.sequence_length,
                )
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence": layout.order.backward(slots),
                        "token_ids": ids,
                    }
                )

    start_shard = min(start_slot // layout.shard_sequences, layout.n_shards)
    shards = spark.range(
        start_shard,
        layout.n_shards,
        1,
        max(min(layout.n_shards - start_shard, shuffle_partitions(spark)), 1),
    )
    return shards.mapInArrow(
        read_partition, "slot BIGINT, sequence BIGINT, token_ids ARRAY<INT>"
    ).selectExpr(
        "slot",
        f"slot div {layout.shard_sequences} AS shard",
        f"slot % {layout.shard_sequences} * {layout.stride} AS byte_offset",
        "sequence",
        f"least({layout.n_tokens}L - sequence * {layout.sequence_length}, {layout.sequence_length}) AS n_tokens",
        "token_ids",
    )


def read_shard(
    folder: str, layout: Layout, shard: int, start_slot: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of slots and their token id rows from one shard. A data loader can call this without Spark."""
    base_slot = shard * layout.shard_sequences
    end_slot = min(base_slot + layout.shard_sequences, layout.n_sequences)
    batch_size = math.ceil(MEGABYTE / layout.stride)
    with files.open_file(shard_path(folder, shard)) as source:
        for batch_start in range(max(base_slot, start_slot), end_slot, batch_size):
            slots = np.arange(batch_start, min(batch_start + batch_size, end_slot))
            data = source.read_at(
                len(slots) * layout.stride, (batch_start - base_slot) * layout.stride
            )
            yield slots, np.frombuffer(data, layout.dtype).reshape(
                len(slots), layout.sequence_length
            )


def _build_token_stream(
    docs: DataFrame, tokenizer: Tokenizer, dtype: str, chunk_tokens: int, stage: Stage
) -> tuple[DataFrame, int]:
    """Return the stream as chunks of ``tokens`` with their ``start`` offsets, and its total token count.

    Offsets are computed within each range partition, so the driver collects only one total per partition.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["text"], SLICE_BYTES)
        ):
            ids, offsets = tokenizer.encode_slice(rows["text"])
            ids = np.insert(ids, offsets[1:], tokenizer.size).astype(dtype)
            lengths = np.diff(offsets) + 1
            n_chunks = -(-lengths // chunk_tokens)
            doc_idx = offsets_to_row_ids(counts_to_offsets(n_chunks))
            chunk_offsets = concat_ranges(0, n_chunks) * chunk_tokens
            bounds = np.append(
                counts_to_offsets(lengths)[doc_idx] + chunk_offsets, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_idx),
                    "doc_tokens": pa.array(lengths[doc_idx], mask=chunk_offsets > 0),
                    "start": position + bounds[:-1],
                    "length": np.diff(bounds),
                    "tokens": to_binary(ids, bounds * ids.itemsize).cast(pa.binary()),
                }
            )
            position += len(ids)

    texts = docs.select(row_key().alias("doc"), sanitize_text("text").alias("text"))
    sorted_texts = (
        texts.repartitionByRange("doc")
        .sortWithinPartitions("doc")
        .select("doc.doc_id", "text")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chunks = sorted_texts.mapInArrow(
        encode_partition,
        f"doc_id {id_type}, doc_tokens LONG, start LONG, length LONG, tokens BINARY",
    )
    chunks = stage(chunks.withColumn("part", F.spark_partition_id()))
    totals = dict(chunks.groupBy("part").agg(*exprs("sum(length)")).collect())
    partition_offsets = list(
        accumulate(
            (
                totals.get(partition, 0)
                for partition in range(max(totals, default=0) + 1)
            ),
            initial=0,
        )
    )
    return (
        chunks.withColumn(
            "start", F.expr(f"start + array({literals(partition_offsets)})[part]")
        ),
        partition_offsets[-1],
    )


def _pieces(stream: DataFrame, layout: Layout) -> DataFrame:
    """Split chunks at sequence boundaries. Each fragment has its ``slot`` and its ``start`` offset in the stream."""
    length = layout.sequence_length
    token_bytes = layout.token_bytes
    permutation = layout.order

    def feistel_slot(sequences: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequences.to_numpy()))

    spanned_sequences = f"explode(sequence(start div {length}, (start + length - 1) div {length})) AS sequence"
    slot = F.arrow_udf(feistel_slot, "BIGINT").asNondeterministic()("sequence")
    start = f"greatest(start, sequence * {length})"
    end = f"(sequence + 1) * {length}"
    tokens = f"substr(tokens, int({start} - start) * {token_bytes} + 1, int({end} - {start}) * {token_bytes}) AS tokens"
    with_slots = stream.selectExpr("start", "tokens", spanned_sequences).withColumn(
        "slot", slot
    )
    return with_slots.selectExpr(
        f"slot div {layout.shard_sequences} AS shard",
        "slot",
        tokens,
        f"{start} AS start",
    )


def _write_shard_range(
    fragments: DataFrame, folder: str, layout: Layout, start_shard: int, end_shard: int
) -> None:
    """Write the shards in ``[start_shard, end_shard)``. Slots are dense, so range partitioning needs no sampling."""
    padding = np.full(
        -layout.n_tokens % layout.sequence_length, layout.separator, layout.dtype
    ).tobytes()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            with files.create(shard_path(folder, shard)) as sink:
                for _, start, tokens in shard_rows:
                    is_last = (
                        start + len(tokens) // layout.token_bytes == layout.n_tokens
                    )
                    sink.write(tokens + padding if is_last else tokens)
            yield pa.record_batch({"shard": [shard]})

    spark = fragments.sparkSession
    n_partitions = min(end_shard - start_shard, shuffle_partitions(spark))
    partition_id = F.expr(
        f"int((shard - {start_shard}) * {n_partitions} div {end_shard - start_shard})"
    )
    partitioned = fragments.where(
        f"shard >= {start_shard} AND shard < {end_shard}"
    ).repartitionById(n_partitions, partition_id)
    sorted_fragments = partitioned.sortWithinPartitions("slot", "start").select(
        "shard", "start", "tokens"
    )
    with releasing_shuffles(spark):
        sorted_fragments.mapInArrow(write_partition, "shard BIGINT").write.format(
            "noop"
        ).mode("append").save()
