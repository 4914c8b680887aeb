"""The exact set-similarity join used for all fingerprint matching.

Joining on raw features would pair up all files that share a black leader or an end card. Instead:

1. Features that occur in no potential match are dropped. Those in exactly the same files form a *scene*.
2. A file's scenes are ordered from rare to common. A scene's *reach* is the number of features in it and all
   later scenes. The reach of two files' first shared scene is an upper bound on their overlap.
3. Only scenes whose reach meets the threshold are therefore used as join keys, which prunes common footage.
   This is prefix filtering (Bayardo, Ma and Srikant, 2007); it has no false negatives.
4. The remaining candidate pairs are verified by counting their exact overlap.

Features are hashed to 64-bit keys. An overlap is miscounted only if two features within the pair collide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.sql import evaluate_once
from reeltrace.operators.skew import with_join_hint, filter_by_keys, broadcast_size_sql
from reeltrace.runtime import materialize, materialize_with_metric, exprs, union_all
from reeltrace.settings import MatchRule

BEST_MATCH_ORDER = "struct(-n_shared AS rank, label)"
FEATURE_KEYS = (
    "array_distinct(transform(array_compact(hashes), hash -> xxhash64(hash)))"
)

# A scene is hot if it occurs in more than this many samples.
HOT_SCENE_THRESHOLD = 128

# Frequent scenes are salted into a grid of tiles, so that no single task gets all of a scene's candidate pairs.
_FILES_PER_TILE = 256
_MAX_TILES = 64

# A batch of samples is small if it is within both this feature count and this fraction of all features.
_SMALL_BATCH_MAX_FEATURES = 2_000_000
_SMALL_BATCH_MAX_RATIO = 0.02

# Sampling rate (one set in N) and the sampled count at which a feature is common. Neither affects results.
_DRAW_ONE_IN = 64
_COMMON_IN_DRAW = 4


def with_features(df: DataFrame) -> DataFrame:
    """Replace ``hashes`` with their distinct 64-bit keys as ``features``, dropping rows that have none.

    Keys are a quarter of the size, so call this before any join. Input without a ``hashes`` column is returned as is.
    """
    if "hashes" not in df.columns:
        return df
    return df.selectExpr(
        "* EXCEPT (hashes)", f"{evaluate_once(FEATURE_KEYS)} AS features"
    ).where("size(features) > 0")


def build_feature_sets(
    samples: DataFrame, index: DataFrame | None = None, entry_percent: int = 0
) -> DataFrame:
    """Materialize non-empty ``hashes`` as sets of ``features``, each with a numeric ``item`` id and a ``size``.

    If the batch is small relative to the index, as in streaming, its features are broadcast and only entries
    that overlap their union by at least ``entry_percent`` are kept. This avoids shuffling the index.
    """
    combined = with_features(samples.selectExpr("*", "true AS is_sample"))
    if index is not None:
        combined = union_all(
            [
                combined,
                with_features(
                    index.selectExpr("label", "hashes", "false AS is_sample")
                ),
            ]
        )
    feature_sets, (n_sample_features, n_features) = materialize_with_metric(
        combined.selectExpr(
            "monotonically_increasing_id() AS item", "size(features) AS size", "*"
        ),
        "struct(sum(IF(is_sample, size, 0)), sum(size))",
    )
    if not n_features or n_sample_features > min(
        _SMALL_BATCH_MAX_FEATURES, _SMALL_BATCH_MAX_RATIO * n_features
    ):
        return feature_sets
    sample_features = feature_sets.where("is_sample").selectExpr(
        "explode(features) AS feature"
    )
    shared = feature_sets.selectExpr(
        "item", "size", "explode(features) AS feature"
    ).join(F.broadcast(sample_features), "feature", "semi")
    candidates = (
        shared.groupBy("item", "size")
        .count()
        .where(f"100 * count >= {entry_percent}L * size")
    )
    return materialize(filter_by_keys(feature_sets, candidates, "item"))


def rank_scenes(
    feature_sets: DataFrame, rule: MatchRule, mutual: bool = False
) -> DataFrame:
    """Return the sets that could match, with their ``scenes`` and 100 times the minimum overlap as ``needed``.

    ``features`` is reduced to those a match could share, renumbered by scene. With ``mutual``, samples can
    match each other as well as index entries.
    """
    postings = feature_sets.selectExpr(
        "item", "is_sample", "explode(features) AS feature"
    )
    is_matchable = f"n_samples > 0 AND (n_entries > 0 OR ({mutual} AND n_samples > 1))"
    sampled_counts = (
        postings.where(f"xxhash64(item) % {_DRAW_ONE_IN} = 0")
        .groupBy("feature")
        .count()
    )
    common = sampled_counts.where(f"count >= {_COMMON_IN_DRAW}").select("feature")
    common, n_bytes = materialize_with_metric(common, broadcast_size_sql(common))
    if n_bytes:
        rare, frequent = (
            postings.join(with_join_hint(common, n_bytes), "feature", how)
            for how in ("anti", "semi")
        )
        shared = _group_rare_scenes(rare, is_matchable).unionByName(
            _group_common_scenes(frequent, is_matchable)
        )
    else:
        shared = _group_rare_scenes(postings, is_matchable)
    reach = "sum(n) OVER (PARTITION BY item ORDER BY n_samples + n_entries DESC, scene DESC)"
    per_item = (
        shared.repartition("item")
        .groupBy("item", "scene", "n_samples", "n_entries")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr("*", f"{reach} AS reach")
        .groupBy("item")
        .agg(
            *exprs(
                "flatten(collect_list(sequence(scene + 1, scene + n))) AS features",
                "collect_list(struct(scene, n_samples, n_entries, n, reach)) AS scenes",
            )
        )
    )
    sample_percent = (
        min(rule.sample_percent, rule.entry_percent) if mutual else rule.sample_percent
    )
    threshold = f"IF(is_sample, {sample_percent}, {rule.entry_percent}) * bigint(size)"
    # Force a sort-merge join: Spark can't estimate an explode's output size and might try to broadcast it.
    ranked = (
        per_item.hint("merge")
        .join(feature_sets.drop("features"), "item")
        .selectExpr("*", f"{threshold} AS needed")
    )
    return ranked.where("100L * size(features) >= needed")


def explode_probes(ranked: DataFrame) -> DataFrame:
    """Explode each set into one row per scene that passes the prefix filter."""
    return ranked.selectExpr("* EXCEPT (features, scenes)", "inline(scenes)").where(
        "100 * reach >= needed"
    )


def overlaps(
    ranked: DataFrame,
    samples: DataFrame,
    entries: DataFrame,
    rule: MatchRule,
    where: str = "true",
) -> DataFrame:
    """Return the matches between sample and entry probes, with ``n_shared`` and the sides aliased ``s`` and ``e``."""
    tile_rows, tile_columns = (
        f"least({count} DIV {_FILES_PER_TILE} + 1, {_MAX_TILES})"
        for count in ("n_samples", "n_entries")
    )
    left = samples.selectExpr(
        "*",
        f"pmod(xxhash64(item), {tile_rows}) AS tile_row",
        f"explode(sequence(0, {tile_columns} - 1)) AS tile_column",
    )
    right = entries.selectExpr(
        "*",
        f"explode(sequence(0, {tile_rows} - 1)) AS tile_row",
        f"pmod(xxhash64(item), {tile_columns}) AS tile_column",
    )
    joined = left.alias("s").join(
        right.alias("e"), ["scene", "tile_row", "tile_column"]
    )
    candidates = joined.where(
        f"{_meets_thresholds_sql('least(s.reach, e.reach)', rule)} AND ({where})"
    )
    pairs = candidates.selectExpr(
        "s.item AS sample_item", "e.item AS entry_item"
    ).distinct()
    return verify_candidate_pairs(pairs, ranked, rule)


def verify_candidate_pairs(
    pairs: DataFrame, feature_sets: DataFrame, rule: MatchRule
) -> DataFrame:
    """Count the shared features of each ``(sample_item, entry_item)`` pair and keep pairs that satisfy the rule."""
    with_sample = pairs.join(feature_sets.alias("s"), F.expr("sample_item = s.item"))
    with_both = with_sample.join(feature_sets.alias("e"), F.expr("entry_item = e.item"))
    with_overlap = with_both.selectExpr(
        "*",
        f"{evaluate_once('size(array_intersect(s.features, e.features))')} AS n_shared",
    )
    return with_overlap.where(_meets_thresholds_sql("n_shared", rule))


def compute_index_overlaps(feature_sets: DataFrame, rule: MatchRule) -> DataFrame:
    """Compute :func:`overlaps` between all samples and all index entries."""
    ranked = materialize(rank_scenes(feature_sets, rule))
    probes = explode_probes(ranked)
    return overlaps(
        ranked, probes.where("is_sample"), probes.where("NOT is_sample"), rule
    )


def compute_pairwise_overlaps(
    ranked: DataFrame, percent: int, through: str = "true"
) -> DataFrame:
    """Compute :func:`overlaps` once per pair of ranked samples, self-joining on scenes that satisfy ``through``."""
    probes = (
        explode_probes(ranked)
        .where(through)
        .withColumn("n_entries", F.expr("n_samples"))
    )
    return overlaps(
        ranked, probes, probes, MatchRule(percent, percent), "s.item < e.item"
    )


def find_best_matches(
    fingerprints: DataFrame, index: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per fingerprinted ``file_md5`` with its best index entry, or nulls if none matches.

    The best entry has the largest overlap. Ties are broken by the smallest label.
    """
    feature_sets = build_feature_sets(
        fingerprints.selectExpr("file_md5", "hashes"), index, rule.entry_percent
    )
    matches = compute_index_overlaps(feature_sets, rule).selectExpr(
        "s.file_md5",
        "s.size AS sample_size",
        "struct(-n_shared AS rank, e.label, e.size) AS hit",
    )
    samples = feature_sets.where("is_sample").selectExpr(
        "file_md5", "size AS sample_size"
    )
    best = (
        union_all([matches, samples])
        .groupBy("file_md5", "sample_size")
        .agg(F.expr("min(hit) AS hit"))
    )
    return best.selectExpr(
        "file_md5",
        "sample_size",
        "hit.label",
        "-hit.rank AS n_shared",
        "hit.size AS entry_size",
    )


def find_similar_pairs(
    fingerprints: DataFrame, percent: int = MatchRule.sample_percent
) -> DataFrame:
    """Return all digest pairs that share at least ``percent`` of each side's features, smaller digest first."""
    feature_sets = build_feature_sets(fingerprints.selectExpr("file_md5", "hashes"))
    ranked = materialize(
        rank_scenes(feature_sets, MatchRule(percent, percent), mutual=True)
    )
    sides = "struct(s.file_md5, s.size), struct(e.file_md5, e.size)"
    pairs = compute_pairwise_overlaps(ranked, percent).selectExpr(
        f"least({sides}) a", f"greatest({sides}) b", "n_shared"
    )
    return pairs.selectExpr(
        "a.file_md5 AS md5_a",
        "b.file_md5 AS md5_b",
        "a.size AS size_a",
        "b.size AS size_b",
        "n_shared",
    )


def sweep_thresholds(
    fingerprints: DataFrame, index: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Count matched and ambiguous samples for every threshold pair, using one join at the lowest thresholds."""
    feature_sets = build_feature_sets(fingerprints.selectExpr("hashes"), index)
    threshold_pairs = ", ".join(
        f"({sample}, {entry})" for sample in percents for entry in percents
    )
    grid = f"inline(array({threshold_pairs}))"
    threshold_columns = ["sample_percent", "entry_percent"]
    explode_grid = f"{grid} AS (sample_percent, entry_percent)"
    candidates = compute_index_overlaps(
        feature_sets, MatchRule(min(percents), min(percents))
    ).selectExpr(
        "s.item",
        "s.size AS sample_size",
        "e.size AS entry_size",
        "e.label",
        "n_shared",
        explode_grid,
    )
    matches = candidates.where(
        "100L * n_shared >= greatest(sample_percent * bigint(sample_size), entry_percent * bigint(entry_size))"
    )
    per_sample = matches.groupBy(*threshold_columns, "item").agg(
        *exprs("count(*) AS n_hits", f"min({BEST_MATCH_ORDER}).label AS label")
    )
    totals = feature_sets.agg(F.expr("count_if(is_sample) AS n_samples")).selectExpr(
        "n_samples", explode_grid
    )
    return (
        union_all([per_sample, totals])
        .groupBy(*threshold_columns)
        .agg(
            *exprs(
                "max(n_samples) AS n_samples",
                "count(item) AS n_matched",
                "count_if(n_hits > 1) AS n_ambiguous",
                "count(DISTINCT label) AS n_labels",
            )
        )
    )


def _group_rare_scenes(postings: DataFrame, condition: str) -> DataFrame:
    """Return each item's scenes that meet ``condition``, with feature count ``n``, shuffling the postings only once.

    Each feature's posting list is collected, so it must be short. Index entries are encoded in it as ``~item``.
    """
    posting_list = "sort_array(collect_list(holder)) AS holders"
    partitioned = postings.selectExpr(
        "feature", "IF(is_sample, item, ~item) AS holder"
    ).repartition("feature")
    features = (
        partitioned.groupBy("feature")
        .agg(F.expr(posting_list))
        .where("size(holders) > 1")
    )
    with_counts = features.selectExpr(
        "holders",
        "size(filter(holders, holder -> holder >= 0)) AS n_samples",
        "size(holders) - n_samples AS n_entries",
    )
    scenes = (
        with_counts.where(condition)
        .groupBy(*with_counts.columns)
        .agg(F.expr("count(*) AS n"))
    )
    with_items = scenes.selectExpr(
        "*", "transform(holders, holder -> greatest(holder, ~holder)) AS items"
    )
    with_scene_id = with_items.selectExpr(
        "*",
        "shiftright(aggregate(items, 0L, (mix, item) -> mix ^ xxhash64(item)), 1) AS scene",
    )
    counts = ("bigint(n_samples) AS n_samples", "bigint(n_entries) AS n_entries", "n")
    return with_scene_id.selectExpr("explode(items) AS item", "scene", *counts)


def _group_common_scenes(postings: DataFrame, condition: str) -> DataFrame:
    """Like :func:`_group_rare_scenes` for posting lists of any length, but with one row per item and feature."""
    # Grouping by the inverted key forces the join to reshuffle the groups, so that AQE can split a hot feature.
    feature_stats = postings.groupBy(F.expr("~feature AS inverted")).agg(
        *exprs(
            "count_if(is_sample) AS n_samples",
            "count_if(NOT is_sample) AS n_entries",
            "shiftright(bit_xor(xxhash64(item)), 1) AS scene",
        )
    )
    shared = postings.join(
        feature_stats.where(condition).hint("merge"), F.expr("feature = ~inverted")
    )
    return shared.selectExpr("item", "scene", "n_samples", "n_entries", "1L AS n")


def _meets_thresholds_sql(overlap: str, rule: MatchRule) -> str:
    return f"100L * {overlap} >= greatest({rule.sample_percent}L * s.size, {rule.entry_percent}L * e.size)"
