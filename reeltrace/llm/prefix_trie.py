"""Build a prefix trie of conversation turns and compute the tokens saved by sharing each prefix.

1. Reduce turns to digests and word counts to avoid shuffling text.
2. Range-partition the conversation paths into sorted blocks and build one forest per block (``trie_forest``).
3. Contract subtrees that may cross block boundaries and merge adjacent blocks, level by level, until one remains.

Long conversations are split into segments, each anchored by a digest of all preceding turns, so neither a single
conversation nor a group of duplicates has to fit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.staging import Stage, stored, workspace
from reeltrace.llm.texts import sanitize_text
from reeltrace.llm.trie_forest import (
    DIGEST_BYTES,
    END,
    FOREST_SCHEMA,
    JOINT,
    NODE,
    STUB,
    Forest,
)
from reeltrace.llm.words import count_whitespace_words
from reeltrace.operators.skew import (
    lookup_join,
    add_row_numbers,
    materialize_with_join_hint,
)
from reeltrace.runtime import exprs, union_all
from reeltrace.sources.batches import map_partitions

_PATH_KEY_COLUMNS = ("segment", "anchor", "digests")
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_PATH_COLUMNS = (
    *_PATH_KEY_COLUMNS,
    "words",
    "conv_id",
    "n_convs",
    *_SUBTREE_COLUMNS,
    "is_path",
)


@dataclass(frozen=True)
class TrieLayout:
    """Turns per segment, turns per block and blocks merged per task. These affect performance, never the result."""

    segment_turns: int = 64
    block_turns: int = 200_000
    fan_in: int = 256

    def __post_init__(self) -> None:
        if min(self.segment_turns, self.block_turns, self.fan_in - 1) < 1:
            raise ValueError(f"{self} is out of range")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and the minimum ``conv_id`` of the conversations sharing the prefix.

    ``nodes`` also has ``parent_conv_id``, ``n_convs``, ``n_children``, the last turn's ``turn_digest``, and subtree
    totals including the node itself: ``n_leaves`` and ``saved_tokens`` (each node's word count times ``n_convs - 1``).
    ``ends`` maps each ``conv_id`` to the ``node_conv_id`` and ``depth`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, conversations_df: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn. Both are null for the root."""
        turns_df = (
            _normalise_turns(conversations_df)
            .select(_turn_digest(), "role", "text")
            .dropDuplicates(["turn_digest"])
        )
        return lookup_join(self.nodes, turns_df, "turn_digest")


def build_prefix_trie(
    conversations_df: DataFrame, layout: TrieLayout = TrieLayout()
) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text`` rows, with one node per distinct prefix of turns.

    A null turn sorts first, and a null role or text is treated as empty. Rows with a null ``conv_id`` are dropped.
    Ties on turn number are broken by role and then text, and duplicate rows count as separate turns. Texts are
    compared in full, using 128 bits of SHA-256. Other columns are ignored, and an empty table produces no nodes,
    not even a root.
    """
    return build_trie_from_steps(build_turn_steps(conversations_df), layout)


def build_turn_steps(conversations_df: DataFrame) -> DataFrame:
    """Materialise each turn's ``conv_id``, 1-based ``depth``, ``turn_digest`` and ``n_words``.

    Text is included in the sort key only for turns that need a tie-breaker.
    """
    turns_df = _normalise_turns(conversations_df).withColumn(
        "slot", F.struct("conv_id", "turn")
    )
    duplicate_keys_df = materialize_with_join_hint(
        turns_df.groupBy("slot").count().where("count > 1")
    )
    tie_breaker = F.expr(
        "IF(count > 1, struct(role, text, monotonically_increasing_id()), NULL) AS tie"
    )
    columns = (
        "conv_id",
        "turn",
        tie_breaker,
        _turn_digest(),
        count_whitespace_words("text").alias("n_words"),
    )
    with workspace(conversations_df.sparkSession) as stage:
        numbered_df, _ = add_row_numbers(
            stage(lookup_join(turns_df, duplicate_keys_df, "slot").select(*columns)),
            ["conv_id", "turn", "tie"],
            "place",
        )
        starts_df = numbered_df.groupBy("conv_id").agg(*exprs("min(place) AS start"))
        steps_df = lookup_join(numbered_df, starts_df, "conv_id")
        return stored(
            steps_df.selectExpr(
                "conv_id", "place - start + 1 AS depth", "turn_digest", "n_words"
            )
        )


def build_trie_from_steps(
    steps_df: DataFrame, layout: TrieLayout = TrieLayout()
) -> PrefixTrie:
    """Build a trie from :func:`build_turn_steps` rows. A row with depth 0 declares a possibly empty conversation."""
    with workspace(steps_df.sparkSession) as stage:
        paths_df = stage(_split_into_segments(steps_df, layout.segment_turns))
        size_aggs = exprs(
            "sum(size(words) + 1)", "sum(size(words) + 1) FILTER (WHERE segment > 0)"
        )
        n_turns, n_later_turns = paths_df.agg(*size_aggs).first()
        if n_later_turns:
            later_forests_df = _build_forests(
                paths_df.where("segment > 0"), n_later_turns, layout, stage
            )
            paths_df = stage(_with_later_segments(paths_df, later_forests_df))
        forests_df = _build_forests(paths_df, n_turns or 0, layout, stage)
        parents_df = materialize_with_join_hint(
            forests_df.where("key IS NOT NULL").selectExpr(
                "key AS parent_key", "conv_id AS late_parent"
            )
        )
        joined_df = lookup_join(
            forests_df.select("conv_id", *forests_df.drop("conv_id").columns),
            parents_df,
            "parent_key",
        )
        parent_expr = "coalesce(parent_conv_id, late_parent) AS parent_conv_id"
        trie_df = stored(
            joined_df.selectExpr(
                "kind",
                "conv_id",
                "depth",
                parent_expr,
                "n_convs",
                *_SUBTREE_COLUMNS,
                "turn_digest",
            )
        )
    ends_df = trie_df.where(f"kind = {END}").selectExpr(
        "conv_id", "parent_conv_id AS node_conv_id", "depth"
    )
    return PrefixTrie(trie_df.where(f"kind = {NODE}").drop("kind"), ends_df)


def _normalise_turns(conversations_df: DataFrame) -> DataFrame:
    valid_df = conversations_df.where("conv_id IS NOT NULL")
    return valid_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )


def _turn_digest() -> Column:
    content_expr = "concat(octet_length(role), ':', role, text)"
    return F.expr(
        f"unhex(left(sha2({content_expr}, 256), {2 * DIGEST_BYTES})) AS turn_digest"
    )


def _split_into_segments(steps_df: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations into paths of ``segment_turns`` turns. A full segment always has a successor, even if empty."""
    current_segment_expr = f"IF(depth > 0, struct((depth - 1) DIV {segment_turns} AS segment, struct(depth, turn_digest, n_words) step), NULL)"
    next_segment_expr = f"IF(depth % {segment_turns} = 0, struct(depth DIV {segment_turns} AS segment, NULL AS step), NULL)"
    segments_df = (
        steps_df.selectExpr(
            "bigint(conv_id) AS conv_id",
            f"inline(array_compact(array({current_segment_expr}, {next_segment_expr})))",
        )
        .groupBy("conv_id", "segment")
        .agg(*exprs("sort_array(collect_list(step)) AS steps"))
    )
    digests_expr = "aggregate(steps.turn_digest, X'', (path, digest) -> concat(path, digest)) AS digests"
    preceding_window = "OVER (PARTITION BY conv_id ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prefix_hash_exprs = ", ".join(
        f"bit_xor(xxhash64({salt}, segment, digests)) {preceding_window}"
        for salt in (1, 2)
    )
    return segments_df.selectExpr(
        "conv_id", "segment", digests_expr, "steps.n_words AS words"
    ).selectExpr(
        "*",
        f"binary(concat_ws(' ', {prefix_hash_exprs}, '')) AS anchor",
        "1L AS n_convs",
        *(f"0L AS {column}" for column in _SUBTREE_COLUMNS),
        "true AS is_path",
    )


def _with_later_segments(paths_df: DataFrame, later_forests_df: DataFrame) -> DataFrame:
    """Roll up each later segment's subtree totals into the earlier segments of that subtree's minimum ``conv_id``."""
    subtrees_df = later_forests_df.where(f"kind = {JOINT}").selectExpr(
        "conv_id", "segment", f"struct({', '.join(_SUBTREE_COLUMNS)}) AS tree"
    )
    window_spec = "PARTITION BY conv_id ORDER BY segment DESC"
    descendants_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    subtree_exprs = {
        column: f"sum(tree.{column}) {descendants_window}"
        for column in ("n_leaves", "saved_tokens")
    }
    subtree_exprs["n_children"] = f"lag(tree.n_children) OVER ({window_spec})"
    joined_df = paths_df.join(subtrees_df, ["conv_id", "segment"], "left")
    return joined_df.withColumns(
        {name: F.expr(f"coalesce({total}, 0)") for name, total in subtree_exprs.items()}
    ).drop("tree")


def _build_forests(
    paths_df: DataFrame, n_turns: int, layout: TrieLayout, stage: Stage
) -> DataFrame:
    """Build a forest per block, merge the forests level by level, and return the finalised rows from all levels."""
    n_blocks = max(
        n_turns // layout.block_turns + 1,
        paths_df.sparkSession.sparkContext.defaultParallelism,
    )
    blocks_df = paths_df.repartitionByRange(n_blocks, *_PATH_KEY_COLUMNS, "conv_id")
    level_dfs = []
    while True:
        forest = Forest(
            layout.segment_turns, is_first=not level_dfs, is_last=n_blocks == 1
        )
        forest_df = map_partitions(
            blocks_df.sortWithinPartitions(*_PATH_KEY_COLUMNS).select(*_PATH_COLUMNS),
            forest.grow,
            FOREST_SCHEMA,
        )
        level_dfs.append(stage(forest_df.withColumn("block", F.spark_partition_id())))
        if forest.is_last:
            segment = F.expr(f"depth DIV {layout.segment_turns}")
            return (
                union_all(level_dfs)
                .where(f"kind != {STUB}")
                .withColumn("segment", segment)
            )
        n_blocks = -(-n_blocks // layout.fan_in)
        blocks_df = (
            level_dfs[-1]
            .where(f"kind = {STUB}")
            .repartitionById(n_blocks, F.expr(f"int(block DIV {layout.fan_in})"))
        )
