"""Tests for query plan properties that affect scalability on a cluster."""

import re
import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from reeltrace.operators import skew
from reeltrace.queries import downloads, insights, matching
from reeltrace.runtime import get_shared_folder, spill
from reeltrace.schemas import FEED_FILES, TASK_MESSAGES
from reeltrace.sources.feeds import parse_feeds
from tests.snapshots import TODAY, clip, make_feed_from_keys, message, response

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_null_join_keys_are_spread_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    null_keys_df = spark.range(8_000).selectExpr("id", "nullif(id % 1, 0) AS key")
    joined_df = skew.lookup_join(null_keys_df, spark.range(5).toDF("key"), "key")
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 2_000


def test_row_numbering_spreads_skewed_day_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(40_000).selectExpr(
        "id * id AS line", "least(id DIV 100, 2) AS day", "id"
    )
    numbered_df = skew.add_daily_row_numbers(skewed_df, "day", ["line"], "number")
    assert (
        numbered_df.where("number = id - 100 * day + 1 AND position = id + 1").count()
        == 40_000
    )
    assert (
        numbered_df.where("day = 2")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 8
    )


@pytest.mark.parametrize(
    "query",
    [
        downloads.name_reuse,
        matching.digest_reuse,
        insights.reuse_savings,
        insights.ledger_integrity_audit,
    ],
)
def test_ledger_report_plans_avoid_expensive_operators_and_url_columns(
    spark, snapshot, query
):
    plan = query(spark, snapshot)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("Python", "Cartesian", "NestedLoop", "SinglePartition", "url#"):
        assert forbidden not in plan


def test_landed_feed_files_are_parsed_in_parallel(frame):
    parsed_df = parse_feeds(
        frame(
            FEED_FILES, [make_feed_from_keys(TODAY, f"{n}.csv", [n]) for n in range(40)]
        )
    )
    assert parsed_df.selectExpr("spark_partition_id()").distinct().count() >= 8


def test_application_deletes_only_its_own_spill_directory_on_exit(tmp_path):
    script = f"""
from reeltrace.runtime import build_session, spill
spark = build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
print(*spill(spark.range(3)).inputFiles())
"""
    (other_app_dir := tmp_path / "spill-of-another-application").mkdir()
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
    )
    assert f"{tmp_path}/spill-" in result.stdout.decode(), result.stderr.decode()
    assert list(tmp_path.glob("spill-*")) == [other_app_dir]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
