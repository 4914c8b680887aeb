"""Label each incoming file from an earlier matching index entry, or register it as a new entry.

Only unmatched files are registered, so this is not transitive clustering. If A matches B and B matches C, but
A doesn't match C, both A and C are registered. The result is equivalent to processing the files sequentially.

Matches on ordinary scenes are found in a single pass. A *hot* scene, such as one shared by thousands of
re-encodings of one spot, is never self-joined in full: its earliest files are resolved first, and the rest are
compared with the few of those that were registered.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame

from reeltrace.operators.first_come import (
    CLAIMS_PER_BLOCK,
    CONTESTED,
    FREE,
    TAKEN,
    sweep,
)
from reeltrace.operators.similarity import (
    HOT_SCENE_THRESHOLD,
    build_feature_sets,
    compute_index_overlaps,
    overlaps,
    explode_probes,
    rank_scenes,
    with_features,
)
from reeltrace.operators.skew import (
    top_n_per_key,
    semi_join,
    anti_join,
    lookup_join,
    filter_by_keys,
    materialize_with_join_hint,
)
from reeltrace.runtime import (
    materialize,
    materialize_with_metric,
    exprs,
    spill,
    union_all,
)
from reeltrace.settings import MatchRule

_INITIAL_FRONTIER_WIDTH = 16
# Compact the accumulated results into one table after this many passes to keep the final query plan small.
_PASSES_PER_UNION = 32
_ENTRY_PRECEDES = "(entry_turn IS NULL OR entry_turn < turn)"
_BEST_IN_TURN = (
    "array_min(filter(_options, option -> option.since IS NULL OR option.since < turn))"
)


def match_or_register(
    incoming: DataFrame,
    fingerprints: DataFrame,
    index: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    hot_threshold: int = HOT_SCENE_THRESHOLD,
    block_size: int = CLAIMS_PER_BLOCK,
) -> DataFrame:
    """Label ``incoming`` rows, which must have a unique sortable ``turn``, a ``file_md5`` and an ``own_label``.

    Adds ``registered``, ``label`` and, for a match, ``n_shared``. All three are null if ``fingerprints``
    has no hashes for the digest. A digest may occur in multiple rows. ``hot_threshold`` and ``block_size``
    only affect performance, never the result.
    """
    contents = incoming.groupBy("file_md5").agg(
        *exprs(
            "min(turn) AS turn",
            "max(turn) AS last_turn",
            "min_by(own_label, turn) AS label",
        )
    )
    samples = (
        with_features(fingerprints)
        .select("file_md5", "features")
        .join(contents, "file_md5")
    )
    feature_sets = build_feature_sets(samples, index, rule.entry_percent)
    matches = _register_and_match(feature_sets, rule, hot_threshold, block_size)

    # Keep only the best entry preceding a digest's first occurrence. Later entries matter only if the digest recurs.
    candidate_expr = "struct(-n_shared AS rank, label, entry_turn AS since)"
    item_candidates = matches.groupBy("item").agg(
        *exprs(
            f"min({candidate_expr}) FILTER (WHERE {_ENTRY_PRECEDES}) AS indexed",
            f"collect_set({candidate_expr}) FILTER (WHERE entry_turn > turn) AS added",
        )
    )
    self_match_expr = (
        "IF(indexed IS NULL, struct(-size AS rank, label, turn AS since), NULL)"
    )
    per_content = feature_sets.where("is_sample").join(item_candidates, "item", "left")
    candidates = per_content.selectExpr(
        "file_md5",
        f"array_compact(concat(array(indexed, {self_match_expr}), coalesce(added, array()))) AS _options",
    )
    best_matches = lookup_join(incoming, candidates, "file_md5").selectExpr(
        "*", f"{_BEST_IN_TURN} AS _best"
    )
    return best_matches.selectExpr(
        "* EXCEPT (_options, _best)",
        "IF(_options IS NULL, NULL, _best IS NULL) AS registered",
        "IF(_options IS NULL, NULL, coalesce(_best.label, own_label)) AS label",
        "-_best.rank AS n_shared",
    )


def match_in_turn(
    incoming: DataFrame,
    fingerprints: DataFrame,
    index: DataFrame,
    rule: MatchRule = MatchRule(),
) -> DataFrame:
    """Add the best match's ``label`` and ``n_shared`` to each row (null if unmatched), without registering entries.

    An entry applies to rows whose ``turn`` is after its ``since``, or to all rows if ``since`` is null.
    """
    samples = filter_by_keys(
        with_features(fingerprints).select("file_md5", "features"), incoming, "file_md5"
    )
    feature_sets = build_feature_sets(
        samples,
        index.selectExpr("struct(label, since) AS label", "hashes"),
        rule.entry_percent,
    )
    matches = compute_index_overlaps(feature_sets, rule).selectExpr(
        "s.file_md5", "struct(-n_shared AS rank, e.label.*) AS option"
    )
    best_existing = "min(option) FILTER (WHERE option.since IS NULL)"
    added_later = "IF(option.since IS NULL, NULL, option)"
    candidates = matches.groupBy("file_md5").agg(
        *exprs(
            f"array_append(collect_list({added_later}), {best_existing}) AS _options"
        )
    )
    best_matches = lookup_join(incoming, candidates, "file_md5").selectExpr(
        "*", f"{_BEST_IN_TURN} AS _best"
    )
    return best_matches.selectExpr(
        "* EXCEPT (_options, _best)", "_best.label", "-_best.rank AS n_shared"
    )


def build_index_entries(
    labelled: DataFrame, fingerprints: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build index rows for newly registered files, carrying over ``extra_columns``."""
    registered = labelled.where("registered").selectExpr(
        "file_md5", "label", *extra_columns
    )
    return fingerprints.join(materialize_with_join_hint(registered), "file_md5").select(
        *registered.columns[1:], "hashes"
    )


def _register_and_match(
    feature_sets: DataFrame, rule: MatchRule, hot_threshold: int, block_size: int
) -> DataFrame:
    """Determine which new files to register, and return all matches against them and the existing index.

    Each pass resolves at least the earliest unresolved file, so the loop needs no iteration limit.
    """
    has_hot_scene = f"is_sample AND exists(scenes, part -> part.n_samples > {hot_threshold} AND 100 * part.reach >= needed)"
    ranked, any_hot_scene = materialize_with_metric(
        rank_scenes(feature_sets, rule, mutual=True), f"bool_or({has_hot_scene})"
    )
    probes = explode_probes(ranked)
    is_hot = f"is_sample AND n_samples > {hot_threshold}"
    hot_probes = pending_probes = probes.where(is_hot)
    conflicts = materialize(
        _find_matches(
            ranked, probes.where("is_sample"), probes.where(f"NOT ({is_hot})"), rule
        )
    )
    match_dfs = [conflicts]
    registered_dfs = []
    claims = _build_match_claims(conflicts)
    prev_n_unresolved = math.inf

    for iteration in count():
        if any_hot_scene:
            claims = claims.unionByName(
                _build_hot_scene_claims(
                    ranked,
                    pending_probes,
                    rule,
                    _INITIAL_FRONTIER_WIDTH * 4 ** min(iteration, 3),
                )
            )
        _, outcomes, n_unresolved = sweep(claims, block_size)
        registered = outcomes.where("won")
        active_matches = conflicts
        registered_dfs.append(registered.selectExpr("item AS entry", "won"))
        if any_hot_scene:
            match_dfs.append(
                materialize(
                    _find_matches(
                        ranked,
                        hot_probes,
                        semi_join(hot_probes, registered, "item"),
                        rule,
                    )
                )
            )
            active_matches = conflicts.unionByName(match_dfs[-1])
        if not n_unresolved:
            return lookup_join(
                union_all(match_dfs), union_all(registered_dfs), "entry"
            ).where("entry_turn IS NULL OR won")
        if n_unresolved >= prev_n_unresolved:
            raise RuntimeError(
                f"a pass has left {n_unresolved} files undecided without deciding any"
            )

        matched = semi_join(
            active_matches.where(_ENTRY_PRECEDES), registered_dfs[-1], "entry"
        )
        remaining = anti_join(outcomes.where("won IS NULL"), matched, "item")
        unresolved = spill(
            semi_join(ranked.selectExpr("item", "turn"), remaining, "item")
        )
        conflicts = spill(
            semi_join(
                semi_join(conflicts, unresolved, "item"),
                unresolved.selectExpr("item AS entry"),
                "entry",
            )
        )
        claims = _build_match_claims(conflicts).unionByName(
            _build_self_claims(unresolved, "turn", FREE)
        )
        pending_probes = semi_join(hot_probes, unresolved, "item")
        prev_n_unresolved = n_unresolved
        if len(registered_dfs) == _PASSES_PER_UNION:
            match_dfs = [spill(union_all(match_dfs))]
            registered_dfs = [spill(union_all(registered_dfs))]


def _find_matches(
    ranked: DataFrame, samples: DataFrame, entries: DataFrame, rule: MatchRule
) -> DataFrame:
    join_condition = "s.item != e.item AND (e.turn IS NULL OR e.turn < s.last_turn)"
    return overlaps(ranked, samples, entries, rule, join_condition).selectExpr(
        "s.item",
        "s.turn",
        "e.item AS entry",
        "e.turn AS entry_turn",
        "e.label",
        "n_shared",
    )


def _build_match_claims(matches: DataFrame) -> DataFrame:
    """Build competing claims on one index slot for each matching pair. An existing entry already holds its slot."""
    resource_expr = "concat(item, ':', entry) AS resource"
    entry_claims = matches.where("entry_turn IS NOT NULL").selectExpr(
        resource_expr, "entry AS item", "entry_turn AS turn", f"{FREE} AS standing"
    )
    sample_claims = matches.where(_ENTRY_PRECEDES).selectExpr(
        resource_expr,
        "item",
        "turn",
        f"IF(entry_turn IS NULL, {TAKEN}, {CONTESTED}) AS standing",
    )
    return entry_claims.unionByName(sample_claims)


def _build_self_claims(items: DataFrame, prefix: str, status: int | str) -> DataFrame:
    return items.selectExpr(
        f"concat('{prefix} ', item) AS resource",
        "item",
        "turn",
        f"{status} AS standing",
    )


def _build_hot_scene_claims(
    ranked: DataFrame, pending_probes: DataFrame, rule: MatchRule, width: int
) -> DataFrame:
    """Build claims by comparing the first ``width`` files of each hot scene. Later files are deferred."""
    frontier = materialize(top_n_per_key(pending_probes, ["scene"], "turn", width))
    combined = union_all(
        [
            pending_probes.selectExpr("item", "turn"),
            frontier.selectExpr("item", "turn", "place"),
        ]
    )
    coverage = combined.groupBy("item", "turn").agg(
        *exprs("count(*) = 2 * count(place) AS in_every_front")
    )
    self_claims = _build_self_claims(
        coverage, "front", f"IF(in_every_front, {FREE}, {CONTESTED})"
    )
    return _build_match_claims(
        materialize(_find_matches(ranked, frontier, frontier, rule))
    ).unionByName(self_claims)
