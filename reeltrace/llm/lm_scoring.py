"""Score documents with a neural language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. All training tokens
are counted exactly, in a table that grows with the corpus. The most frequent ones are the vocabulary *units* of a
log-bilinear model. The rest, plus a placeholder for unseen words, share a final out-of-vocabulary unit by count.

Training runs one epoch, split into a few rounds. In each round, every task trains a model replica on its own
partition, and Spark averages the replicas (McDonald, Hall and Mann, NAACL 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.llm.arrays import from_binary, row_sums, offsets_to_row_ids, to_lists
from reeltrace.llm.log_bilinear import LogBilinear
from reeltrace.llm.staging import releasing_shuffles, stored, workspace
from reeltrace.llm.texts import (
    MEGABYTE,
    map_texts,
    slice_batches,
    sum_counts_streaming,
    sanitize_text,
)
from reeltrace.llm.words import is_not_space, dictionary_encode_words, word_bounds
from reeltrace.operators.skew import lookup_join
from reeltrace.runtime import exprs

# End-of-text marker. The empty string cannot collide with a real word.
END_TOKEN = ""

_SMOOTHING = 0.5
_SLICE_BYTES = 4 * MEGABYTE
_COMMON_TOKEN_BYTES = 64
_COUNTS_SCHEMA = "token STRING, count BIGINT"
_SCORES_SCHEMA = """STRUCT<n_tokens: BIGINT, n_known: BIGINT, known_gain: DOUBLE, context_gain: DOUBLE,
    others: ARRAY<STRUCT<token: STRING, n: BIGINT>>>"""


@dataclass(frozen=True)
class ModelConfig:
    """Vocabulary size (``units``), embedding ``dimensions`` (must be even), ``context`` length and training ``rounds``.

    Counts for up to ``common_tokens`` tokens of at most 64 bytes are shipped in the task closure; the rest are joined.
    """

    units: int = 16_384
    dimensions: int = 16
    context: int = 3
    rounds: int = 3
    common_tokens: int = 262_144
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.units,
                self.dimensions,
                self.context,
                self.rounds,
                self.common_tokens,
            )
            < 1
            or self.dimensions % 2
        ):
            raise ValueError(f"{self} is out of range")


@dataclass(frozen=True)
class CorpusModel:
    """A fitted model: materialised ``token`` and ``count`` rows, their totals, the common tokens and the network."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: pa.Table
    network: LogBilinear

    @classmethod
    def fit(
        cls, docs_df: DataFrame, config: ModelConfig = ModelConfig()
    ) -> CorpusModel:
        """Count tokens and train the network on the ``text`` column.

        Texts are neither truncated nor deduplicated, and a null or empty text yields only the end token. Frequency
        ties in the vocabulary are broken by byte order. Other columns are ignored. An empty table produces a model
        with no known tokens, which assigns probability 1 to the unseen token.
        """

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenised = (
                _tokens(batch["text"]) for batch in slice_batches(batches, _SLICE_BYTES)
            )
            return sum_counts_streaming(
                pa.table({"token": tokens, "count": np.bincount(token_ids)})
                for tokens, token_ids, _ in tokenised
            )

        texts_df = docs_df.select(sanitize_text("text").alias("text"))
        partial_counts_df = texts_df.mapInArrow(count_tokens, _COUNTS_SCHEMA)
        counts_df = stored(
            partial_counts_df.groupBy("token").agg(*exprs("sum(count) AS count"))
        )
        n_tokens, n_distinct, common_counts = _summarise_counts(
            counts_df, config.common_tokens
        )
        smoothed_total = n_tokens + _SMOOTHING * (n_distinct + 1)
        vocab_counts = (
            common_counts["count"].to_numpy()[: config.units - 1] + _SMOOTHING
        )
        prior = (
            np.append(vocab_counts, smoothed_total - vocab_counts.sum())
            / smoothed_total
        )
        network = LogBilinear.untrained(
            prior, config.context, config.dimensions, config.seed
        )
        for round_idx in range(config.rounds):
            shard_df = texts_df.where(
                f"pmod(xxhash64(text), {config.rounds}) = {round_idx}"
            )
            network = _train_round(
                network,
                common_counts["token"][: len(vocab_counts)].combine_chunks(),
                shard_df,
                (config.seed, round_idx),
            )
        return cls(counts_df, n_tokens, n_distinct, common_counts, network)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CorpusModel:
        """Load a model written by :meth:`save`. Counts are read lazily, so their table must outlive the model."""
        counts_df = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts")
        common_counts = (
            spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/common").toArrow()
        )
        (state,) = spark.read.parquet(f"{path}/network").toArrow().to_pylist()
        accumulators = np.array(state["effort"], np.float32)
        vectors = np.array(state["vectors"], np.float32).reshape(len(accumulators), -1)
        network = LogBilinear(
            np.array(state["prior"]), state["context"], vectors, accumulators
        )
        return cls(
            counts_df,
            state["n_tokens"],
            state["n_distinct"],
            _sort_by_frequency(common_counts),
            network,
        )

    def save(self, path: str) -> None:
        """Write the model to three new Parquet tables so later applications can score without retraining.

        Existing data is never overwritten. The network is written last, so a partially saved model cannot be loaded.
        """
        spark = self.counts.sparkSession
        network = self.network
        metadata = {
            "n_tokens": self.n_tokens,
            "n_distinct": self.n_distinct,
            "context": network.context,
        }
        weights = {
            "prior": network.prior,
            "vectors": network.vectors.ravel(),
            "effort": network.effort,
        }
        network_table = pa.table(
            {name: [value] for name, value in (metadata | weights).items()}
        )
        self.counts.write.parquet(f"{path}/counts", compression="zstd")
        for name, table in (("common", self.common), ("network", network_table)):
            spark.createDataFrame(table).write.parquet(f"{path}/{name}")

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

        ``score`` is the model's log10 probability of the full, untruncated ``text``. ``base_score`` is the unigram
        equivalent with add-0.5 smoothing. A null or empty text is scored on its end token alone. Null and duplicate
        ids are kept, other columns are ignored, and an empty table gives an empty result.
        """
        common_counts, network = self.common, self.network

        def score_tokens(texts: pa.Array) -> pa.Array:
            return _score_texts(texts, common_counts, network)

        row_id = F.monotonically_increasing_id().alias("row")
        scored_df = docs_df.select(
            row_id,
            "doc_id",
            map_texts("text", score_tokens, _SCORES_SCHEMA, _SLICE_BYTES).alias(
                "scored"
            ),
        )
        unseen_log_prob = math.log10(
            _SMOOTHING / (self.n_tokens + _SMOOTHING * (self.n_distinct + 1))
        )
        with workspace(docs_df.sparkSession) as stage:
            scored_df = stage(scored_df.select("row", "doc_id", "scored.*"))
            # The counts table grows with the corpus, so force a sort-merge join instead of a broadcast.
            rare_tokens_df = lookup_join(
                scored_df.select("row", F.inline("others")),
                self.counts.hint("merge"),
                "token",
                how="inner",
            )
            rare_aggs = exprs(
                "sum(n) AS n_rare",
                f"sum(n * log10(1 + count / {_SMOOTHING}D)) AS rare_gain",
            )
            base_score_expr = (
                f"n_tokens * {unseen_log_prob!r}D + known_gain + coalesce(rare_gain, 0)"
            )
            return stored(
                scored_df.drop("others")
                .join(
                    rare_tokens_df.groupBy("row").agg(*rare_aggs).hint("merge"),
                    "row",
                    "left",
                )
                .selectExpr(
                    "doc_id",
                    "n_tokens",
                    "n_known + coalesce(n_rare, 0) AS n_known",
                    f"{base_score_expr} AS base_score",
                    f"least({base_score_expr} + context_gain, 0) AS score",
                )
            )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts and return the distinct tokens, the dictionary-encoded token ids and the per-text offsets."""
    data, offsets = from_binary(pc.ascii_lower(texts))
    starts, ends = word_bounds(is_not_space(data), offsets)
    (words, word_ids), word_offsets = dictionary_encode_words(
        data, starts, ends
    ), np.searchsorted(starts, offsets)
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN])])
    return (
        tokens,
        np.insert(word_ids, word_offsets[1:], len(words)),
        word_offsets + np.arange(len(word_offsets)),
    )


def _ranks(tokens: pa.Array, vocab: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(tokens, vocab).fill_null(len(vocab)).to_numpy()


def _summarise_counts(counts_df: DataFrame, limit: int) -> tuple[int, int, pa.Table]:
    """Return the total and distinct token counts and up to ``limit`` top tokens, cut at a frequency band boundary."""
    banded_df = counts_df.selectExpr(
        "*",
        f"IF(octet_length(token) <= {_COMMON_TOKEN_BYTES}, int(16 * log2(count)), -1) band",
    )
    bands = sorted(
        banded_df.groupBy("band")
        .agg(*exprs("count(*) AS n", "sum(count) AS total"))
        .collect(),
        reverse=True,
    )
    top_bands = [
        band.band
        for band, n in zip(bands, accumulate(band.n for band in bands))
        if n <= limit
    ]
    common_counts = (
        banded_df.where(F.col("band").isin(top_bands) & (F.col("band") >= 0))
        .drop("band")
        .toArrow()
    )
    return (
        sum(band.total for band in bands),
        sum(band.n for band in bands),
        _sort_by_frequency(common_counts),
    )


def _sort_by_frequency(counts: pa.Table) -> pa.Table:
    return counts.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()


def _train_round(
    network: LogBilinear, vocab: pa.Array, texts_df: DataFrame, seed: tuple[int, int]
) -> LogBilinear:
    """Run one training round, averaging each vector's deltas across tasks, weighted by update count."""
    axis_columns = [f"axis_{axis}" for axis in range(network.vectors.shape[1] + 1)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(
            network, vectors=network.vectors.copy(), effort=network.effort.copy()
        )
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        n_updates = np.zeros(len(replica.vectors), np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            tokens, token_ids, offsets = _tokens(batch["text"])
            unit_ids = _ranks(tokens, vocab)[token_ids]
            n_updates += replica.train(
                unit_ids, replica.histories(unit_ids, offsets), rng
            )
        updated_rows = np.flatnonzero(n_updates)
        deltas = np.column_stack(
            [replica.vectors - network.vectors, replica.effort - network.effort]
        )[updated_rows]
        yield pa.record_batch(
            [updated_rows, n_updates[updated_rows], *np.ascontiguousarray(deltas.T)],
            ["row", "n", *axis_columns],
        )

    deltas_df = texts_df.mapInArrow(
        train_partition,
        ", ".join(
            ["row BIGINT", "n BIGINT", *(f"{axis} FLOAT" for axis in axis_columns)]
        ),
    )
    mean_aggs = exprs(
        *(f"float(sum(n * {axis}) / sum(n)) AS {axis}" for axis in axis_columns)
    )
    with releasing_shuffles(texts_df.sparkSession):
        mean_deltas = deltas_df.groupBy("row").agg(*mean_aggs).toArrow()
    state = np.column_stack([network.vectors, network.effort])
    state[mean_deltas["row"].to_numpy()] += np.column_stack(
        [mean_deltas[axis].to_numpy() for axis in axis_columns]
    )
    return replace(network, vectors=state[:, :-1].copy(), effort=state[:, -1].copy())


def _score_texts(
    texts: pa.Array, common_counts: pa.Table, network: LogBilinear
) -> pa.Array:
    """Return each text's log10 gains over the unseen baseline (from common counts and context) and its rare tokens."""
    tokens, token_ids, offsets = _tokens(texts)
    ranks = _ranks(tokens, common_counts["token"])[token_ids]
    unit_ids = np.minimum(ranks, len(network.prior) - 1)
    is_common = ranks < len(common_counts)
    count_gains = np.log10(
        1 + np.append(common_counts["count"].to_numpy(), 0) / _SMOOTHING
    )[ranks]
    context_gains = (
        network.log_probabilities(unit_ids, network.histories(unit_ids, offsets))
        - np.log(network.prior)[unit_ids]
    )
    row_token_keys, counts = np.unique(
        (offsets_to_row_ids(offsets) * len(tokens) + token_ids)[~is_common],
        return_counts=True,
    )
    rare_tokens = pa.StructArray.from_arrays(
        [tokens.take(row_token_keys % len(tokens)), counts], ["token", "n"]
    )
    columns = {
        "n_tokens": np.diff(offsets),
        "n_known": row_sums(is_common, offsets),
        "known_gain": np.add.reduceat(count_gains, offsets[:-1]),
        "context_gain": np.add.reduceat(context_gains, offsets[:-1]) / math.log(10),
        "others": to_lists(
            rare_tokens,
            np.searchsorted(row_token_keys, np.arange(len(offsets)) * len(tokens)),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
