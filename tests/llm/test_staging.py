"""Test that writes clean up their shuffle files and restore the session config."""

from contextlib import ExitStack

from pyspark import cloudpickle

from reeltrace.llm import staging
from reeltrace.llm.staging import releasing_shuffles

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_overlapping_writes_keep_shuffle_cleanup_enabled_then_restore_config(
    spark, settings
):
    settings({SHUFFLE_CLEANUP_KEY: "false"})
    other_session = spark.newSession()
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(releasing_shuffles(spark))
        second.enter_context(releasing_shuffles(spark))
        first.close()
        assert (
            spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
            and other_session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
        )
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_module_is_picklable_by_value_during_write(spark):
    with releasing_shuffles(spark):
        assert cloudpickle.loads(cloudpickle.dumps(staging)) is not staging
