"""Test that large jobs avoid unnecessary shuffles, writes and broadcasts. All test data is synthetic."""

import pytest
from reeltrace.operators.catalogue import match_or_register
from reeltrace.operators.similarity import build_feature_sets, rank_scenes
from reeltrace.schemas import FEED_FILES, URL_LEDGER
from reeltrace.settings import MatchRule
from tests.model import md5
from tests.snapshots import clip, make_index_entry, media

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_rank_scenes_is_independent_of_common_feature_threshold(spark, monkeypatch):
    clips_df = spark.range(90).selectExpr(
        "string(id) label", "CAST(sequence(id, 2 * id) AS ARRAY<STRING>) hashes"
    )
    feature_sets = build_feature_sets(
        clips_df.where("label < '7'").drop("label"), clips_df.where("label >= '7'")
    )
    results = []
    monkeypatch.setattr("reeltrace.operators.similarity._DRAW_ONE_IN", 1)
    for threshold in (1, 20, 1_000):
        monkeypatch.setattr("reeltrace.operators.similarity._COMMON_IN_DRAW", threshold)
        results.append(
            dict(
                rank_scenes(feature_sets, MatchRule())
                .selectExpr("item", "sort_array(scenes)")
                .collect()
            )
        )
    assert results[0] and results[0] == results[1] == results[2]
