"""Approximate fingerprint queries for stores where exact queries are too expensive.

A *signature* is a fingerprint's k smallest feature keys (a bottom-k sketch; Broder, 1997). Keys are
hashes, so the sample is unbiased, and files that share features tend to sample the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.sql import evaluate_once
from reeltrace.operators.similarity import (
    BEST_MATCH_ORDER,
    verify_candidate_pairs,
    build_feature_sets,
    compute_index_overlaps,
    compute_pairwise_overlaps,
    rank_scenes,
    with_features,
)
from reeltrace.operators.skew import (
    top_n_per_key,
    anti_join,
    lookup_join,
    filter_by_keys,
)
from reeltrace.runtime import materialize, materialize_with_metric, union_all
from reeltrace.settings import MatchRule


def find_approx_matches(
    fingerprints: DataFrame,
    index: DataFrame,
    rule: MatchRule = MatchRule(),
    signature_size: int = 24,
    top_n: int = 3,
) -> DataFrame:
    """Return a verified match for most samples that have one. False negatives are rare except near the thresholds.

    Candidates come from signatures alone, at half the thresholds, so only the index's signatures are materialized and
    joined. Each sample's ``top_n`` candidate entries are then read in full to compute the exact overlap. If none
    matches, its remaining candidates are verified too, so ``top_n`` never affects which samples get a row.
    """
    samples = build_feature_sets(fingerprints.selectExpr("file_md5", "hashes"))
    entries = with_features(index.selectExpr("label", "hashes", "false AS is_sample"))
    signatures = _build_signatures(
        union_all([samples.drop("item", "size"), entries]), signature_size
    )
    relaxed_rule = MatchRule(rule.sample_percent // 2, rule.entry_percent // 2)
    all_candidates = materialize(
        compute_index_overlaps(signatures, relaxed_rule).selectExpr(
            "s.file_md5", "e.label", "n_shared"
        )
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        full_entries = with_features(
            filter_by_keys(index.select("label", "hashes"), candidates, "label")
        ).toDF("label", "entry")
        pairs = lookup_join(
            candidates.select("file_md5", "label"), full_entries, "label"
        ).join(samples, "file_md5")
        with_overlap = pairs.selectExpr(
            "*",
            f"{evaluate_once('size(array_intersect(features, entry))')} AS n_shared",
        )
        threshold = f"greatest({rule.sample_percent}L * size, {rule.entry_percent}L * size(entry))"
        return with_overlap.where(f"100L * n_shared >= {threshold}").select(
            "file_md5", "label", "n_shared"
        )

    top_candidates = materialize(
        top_n_per_key(all_candidates, ["file_md5"], BEST_MATCH_ORDER, top_n).select(
            "file_md5", "label"
        )
    )
    matches = materialize(verify_candidates(top_candidates))
    unverified = anti_join(
        anti_join(all_candidates, matches, "file_md5"),
        top_candidates,
        "file_md5",
        "label",
    )
    remaining, n_remaining = materialize_with_metric(unverified, "count(*)")
    if n_remaining:
        matches = union_all([matches, verify_candidates(remaining)])
    best = matches.groupBy("file_md5").agg(F.expr(f"min({BEST_MATCH_ORDER}) AS hit"))
    return best.selectExpr("file_md5", "hit.label", "-hit.rank AS n_shared")


def find_approx_duplicates(
    fingerprints: DataFrame,
    percent: int = 45,
    signature_size: int = 64,
    probe_size: int = 16,
) -> DataFrame:
    """Return pairs whose estimated Jaccard similarity is at least ``percent``. Only signatures are materialized.

    Candidates come from each signature's first ``probe_size`` keys, at two thirds of the threshold. The standard error
    of the estimate is at most ``0.5 / sqrt(signature_size)``, so the defaults keep nearly all pairs above 0.6 and
    almost none below 0.3.
    """
    samples = with_features(
        fingerprints.selectExpr("file_md5", "hashes", "true AS is_sample")
    )
    signatures = _build_signatures(samples, signature_size)
    relaxed_percent = 2 * percent // 3
    probes = signatures.selectExpr(
        "item",
        "is_sample",
        f"least(size, {probe_size}) AS size",
        f"slice(features, 1, {probe_size}) AS features",
    )
    candidates = compute_pairwise_overlaps(
        materialize(
            rank_scenes(
                probes, MatchRule(relaxed_percent, relaxed_percent), mutual=True
            )
        ),
        relaxed_percent,
    )
    pairs = verify_candidate_pairs(
        candidates.select("sample_item", "entry_item"),
        signatures,
        MatchRule(percent, percent),
    ).selectExpr(
        "least(s.file_md5, e.file_md5) AS md5_a",
        "greatest(s.file_md5, e.file_md5) AS md5_b",
        "array_intersect(s.features, e.features) AS in_both",
        f"slice(sort_array(array_union(s.features, e.features)), 1, {signature_size}) AS drawn",
    )
    estimate = "size(array_intersect(drawn, in_both)) / size(drawn)"
    return pairs.selectExpr("md5_a", "md5_b", f"{estimate} AS similarity").where(
        f"100 * similarity >= {percent}"
    )


def find_frequent_features(
    fingerprints: DataFrame, min_support: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find the features that occur in at least a ``min_support`` fraction of fingerprints, and in at least two.

    Each batch drops counts of up to ``max_error`` times its row count. The long tail of rare features is
    therefore never shuffled, and no count is underestimated by more than ``max_error`` times the total.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(pc.list_flatten(batch["hashes"]))
            frequent_counts = counts.filter(
                pc.greater(counts.field("counts"), max_error * batch.num_rows)
            )
            yield pa.record_batch(
                {
                    "feature": frequent_counts.field("values"),
                    "n": frequent_counts.field("counts"),
                }
            )
            yield pa.record_batch(
                {"feature": pa.nulls(1, pa.string()), "n": [batch.num_rows]}
            )

    non_null = fingerprints.selectExpr("hashes").where("hashes IS NOT NULL")
    partial_counts = non_null.mapInArrow(count_features, "feature STRING, n BIGINT")
    totals, n_items = materialize_with_metric(
        partial_counts.groupBy("feature").agg(F.expr("sum(n) AS est_count")),
        "coalesce(max(IF(feature IS NULL, est_count, 0)), 0)",
    )
    frequent = totals.where(
        f"feature IS NOT NULL AND est_count >= {max(2, (min_support - max_error) * n_items)}"
    )
    return frequent.selectExpr("feature", "est_count", f"{n_items}L AS n_items")


def _build_signatures(df: DataFrame, signature_size: int) -> DataFrame:
    """Materialize feature sets truncated to their ``signature_size`` smallest ``features``."""
    bottom_k = f"slice(sort_array(features), 1, {signature_size}) AS features"
    item_id = "monotonically_increasing_id() AS item"
    capped_size = f"least(size(features), {signature_size}) AS size"
    return materialize(
        df.selectExpr(item_id, "* EXCEPT (features)", capped_size, bottom_k)
    )
