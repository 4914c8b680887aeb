"""Learn the match thresholds that best reproduce the labels already recorded in the ledger."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.sql import literals
from reeltrace.operators.matching import Fingerprinter, extracted_anew
from reeltrace.operators.similarity import (
    verify_candidate_pairs,
    build_feature_sets,
    compute_index_overlaps,
)
from reeltrace.operators.skew import lookup_join
from reeltrace.runtime import materialize, exprs
from reeltrace.settings import MatchRule
from reeltrace.sources.media import MediaStore

# Confidence is learned separately for matches and non-matches in each 10% overlap band; 100% has its own band.
_NUM_BANDS = 11
_OVERLAP_PERCENT_COLUMNS = (
    "100L * n_shared DIV s.size AS sample_percent",
    "100L * n_shared DIV e.size AS entry_percent",
)


@dataclass(frozen=True)
class LearnedRule:
    """Learned match thresholds, usable by any job, and their training accuracy per overlap band."""

    rule: MatchRule
    confidence: tuple[float, ...]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> LearnedRule:
        data = json.loads(text)
        return cls(MatchRule(**data["rule"]), tuple(data["confidence"]))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``confidence`` to rows that have ``candidates``."""
        return examples.selectExpr(
            "*",
            f"{_prediction_sql(self.rule)}.label AS predicted_label",
            f"array({literals(self.confidence)})[{_band_sql(self.rule)}] AS confidence",
        )


def build_labelled_examples(
    ledger: DataFrame,
    store: MediaStore,
    index: DataFrame,
    train_filter: str,
    current_rule: MatchRule = MatchRule(),
    fingerprinter: Fingerprinter = extracted_anew,
) -> tuple[DataFrame, MatchRule]:
    """Build one row per successfully queried, fingerprinted digest, with its ``recorded_label`` and ``candidates``.

    Also return the lower bound for the threshold search: ``current_rule``, halved for as long as the training labels
    it misses could let a looser rule beat the best score. This stops a few wrong labels from making everything match.
    Candidates are the index entries that meet this bound, best first. Only the best candidate for each entry-side
    percentage can ever be selected, so there are at most 101.
    """
    labels = (
        ledger.where("status = 'query_success' AND file_md5 IS NOT NULL")
        .groupBy("file_md5")
        .agg(
            F.expr("min(struct(match_meta IS NULL, id, video_path, match_meta)) AS row")
        )
        .selectExpr("file_md5", "row.video_path", "row.match_meta AS recorded_label")
    )
    files = store.named(labels)
    labels = lookup_join(
        labels,
        files.selectExpr("file_path AS video_path", "file_md5 AS stored_md5"),
        "video_path",
    )
    feature_sets = build_feature_sets(
        fingerprinter(files).selectExpr("file_md5 AS stored_md5", "hashes"), index
    )
    overlaps = _count_label_overlaps(labels.where(train_filter), feature_sets)
    thresholds = np.array(astuple(current_rule))
    while True:
        min_rule = MatchRule(*thresholds.tolist())
        missed = overlaps[(overlaps[:, :2] < thresholds).any(axis=1)]
        examples = _with_candidates(labels, feature_sets, min_rule)
        if not len(missed):
            return examples, min_rule
        # A looser rule's score is bounded by that of the nearest in-range rule plus the missed labels it recovers.
        scores = _compute_rule_scores(examples.where(train_filter), min_rule)
        max_gains = _sum_by_rule(
            np.column_stack([np.maximum(missed[:, :2], thresholds), missed[:, 2]]),
            min_rule,
        )
        if (scores + max_gains).max() <= scores.max():
            return examples, min_rule
        thresholds = missed[:, :2].min(axis=0).clip(thresholds // 2, thresholds)


def fit_rule(examples: DataFrame, min_rule: MatchRule) -> LearnedRule:
    """Grid-search integer threshold pairs from ``min_rule`` upward and pick the most central top-scoring pair.

    Each candidate is the prediction for a rectangle of threshold pairs. Spark aggregates the rectangles' corners
    into a 101 x 101 difference array, and only that array is collected to the driver.
    """
    scores = _compute_rule_scores(examples, min_rule)
    best_pairs = np.argwhere(scores == scores.max()) + astuple(min_rule)
    rule = MatchRule(
        *best_pairs[
            np.abs(best_pairs - best_pairs.mean(axis=0)).sum(axis=1).argmin()
        ].tolist()
    )

    bands = examples.groupBy(F.expr(_band_sql(rule))).agg(
        F.expr(f"(count_if({_is_correct_sql(rule)}) + 1) / (count(*) + 2)")
    )
    confidence_by_band = dict(bands.collect())
    return LearnedRule(
        rule, tuple(confidence_by_band.get(band, 0.5) for band in range(2 * _NUM_BANDS))
    )


def compute_rule_accuracy(
    examples: DataFrame, **rules: MatchRule
) -> dict[str, float | None]:
    """Compute each named rule's accuracy against the recorded labels."""
    accuracy_aggs = (
        f"avg(int({_is_correct_sql(rule)})) AS {name}" for name, rule in rules.items()
    )
    return (
        examples.agg(*exprs("count(*) AS n_examples", *accuracy_aggs)).first().asDict()
    )


def _with_candidates(
    labels: DataFrame, feature_sets: DataFrame, min_rule: MatchRule
) -> DataFrame:
    hits = compute_index_overlaps(feature_sets, min_rule).selectExpr(
        "s.stored_md5",
        f"struct(-n_shared AS rank, e.label, {', '.join(_OVERLAP_PERCENT_COLUMNS)}) AS hit",
    )
    candidates = (
        hits.groupBy("stored_md5", "hit.entry_percent")
        .agg(F.expr("min(hit) AS hit"))
        .unionByName(
            feature_sets.where("is_sample").selectExpr("stored_md5"),
            allowMissingColumns=True,
        )
        .groupBy("stored_md5")
        .agg(F.expr("sort_array(collect_list(hit)) AS candidates"))
    )
    return materialize(
        lookup_join(labels, candidates, "stored_md5", how="inner").drop(
            "video_path", "stored_md5"
        )
    )


def _compute_rule_scores(examples: DataFrame, min_rule: MatchRule) -> np.ndarray:
    """Score every rule from ``min_rule`` upward as correct labels minus false positives on unlabelled files."""
    exploded = examples.selectExpr(
        "recorded_label", "candidates", "posexplode(candidates) AS (at, hit)"
    )
    rectangles = exploded.selectExpr(
        "hit.sample_percent",
        "hit.entry_percent",
        "coalesce(array_max(slice(candidates.entry_percent, 1, at)), -1) AS outranked_to",
        "CASE WHEN recorded_label IS NULL THEN -1 WHEN recorded_label = hit.label THEN 1 ELSE 0 END AS gain",
    ).where("entry_percent > outranked_to")
    corners = rectangles.selectExpr(
        "sample_percent", "stack(2, entry_percent, gain, outranked_to, -gain) (e, n)"
    )
    return _sum_by_rule(
        corners.where("e >= 0").groupBy("sample_percent", "e").sum("n").collect(),
        min_rule,
    )


def _sum_by_rule(cells: Iterable[Sequence[int]], min_rule: MatchRule) -> np.ndarray:
    """For every rule from ``min_rule`` upward, sum the ``(sample percent, entry percent, n)`` cells that satisfy it."""
    grid = np.zeros((101, 101), dtype=np.int64)
    for *cell, n in cells:
        grid[*cell] += n
    return np.flip(np.flip(grid).cumsum(axis=0).cumsum(axis=1))[
        min_rule.sample_percent :, min_rule.entry_percent :
    ]


def _count_label_overlaps(labels: DataFrame, feature_sets: DataFrame) -> np.ndarray:
    """Count files by overlap with their recorded label, as integer ``(sample percent, entry percent, count)`` rows."""
    file_labels = labels.selectExpr("stored_md5", "recorded_label AS label")
    samples = lookup_join(
        file_labels,
        feature_sets.selectExpr("stored_md5", "item AS sample_item"),
        "stored_md5",
        how="inner",
    )
    pairs = lookup_join(
        samples,
        feature_sets.selectExpr("label", "item AS entry_item"),
        "label",
        how="inner",
    )
    overlaps = verify_candidate_pairs(
        pairs.select("sample_item", "entry_item"), feature_sets, MatchRule(0, 0)
    ).where("n_shared > 0")
    counts = (
        overlaps.selectExpr(*_OVERLAP_PERCENT_COLUMNS)
        .groupBy("sample_percent", "entry_percent")
        .count()
    )
    return np.array(list(map(tuple, counts.collect())), dtype=np.int64).reshape(-1, 3)


def _prediction_sql(rule: MatchRule) -> str:
    meets_thresholds = f"hit.sample_percent >= {rule.sample_percent} AND hit.entry_percent >= {rule.entry_percent}"
    return f"get(filter(candidates, hit -> {meets_thresholds}), 0)"


def _is_correct_sql(rule: MatchRule) -> str:
    return f"{_prediction_sql(rule)}.label <=> recorded_label"


def _band_sql(rule: MatchRule) -> str:
    best_candidate = f"coalesce({_prediction_sql(rule)}, get(candidates, 0))"
    overlap = f"coalesce(least({best_candidate}.sample_percent, {best_candidate}.entry_percent), 0)"
    return (
        f"int(IF({_prediction_sql(rule)} IS NULL, 0, {_NUM_BANDS}) + {overlap} DIV 10)"
    )
