import os
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from reeltrace.queries.snapshot import create_trial_run
from reeltrace.runtime import build_session, materialize
from tests.model import ReferenceModel
from tests.snapshots import generate_edge_case_tables, write_snapshot, write_table

SHARED_SNAPSHOTS = ("sf0.001", "sf0.01", "sf0.1", "odd")


def pytest_addoption(parser):
    parser.addoption(
        "--snapshots",
        default="sf0.01,awkward-1",
        help=f"comma-separated snapshots for whole-table tests: {', '.join(SHARED_SNAPSHOTS)}, empty, awkward-N",
    )


def pytest_generate_tests(metafunc):
    if "snapshot" in metafunc.fixturenames:
        names = metafunc.config.getoption("snapshots").split(",")
        metafunc.parametrize("snapshot", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def snapshot(request, tmp_path_factory):
    """Return the path to a shared, empty or generated edge-case snapshot."""
    if request.param in SHARED_SNAPSHOTS:
        return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    tables = (
        {}
        if request.param == "empty"
        else generate_edge_case_tables(int(request.param.removeprefix("awkward-")))
    )
    return write_snapshot(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="session")
def results(request, spark, snapshot):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    marks = filter(
        None, (item.get_closest_marker("checks") for item in request.session.items)
    )
    queries = dict.fromkeys(mark.kwargs["query"] for mark in marks)
    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(lambda query: materialize(query(spark, snapshot)), query)
            for query in queries
        }


@pytest.fixture
def model(snapshot):
    return ReferenceModel(snapshot)


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def start(spark, tmp_path_factory):
    """Create a trial run from tables given as lists of dicts."""

    def create_run(in_folders=(), **tables):
        return create_trial_run(
            spark,
            write_snapshot(tmp_path_factory.mktemp("snapshot"), **tables),
            in_folders,
        )

    return create_run


@pytest.fixture
def frame(spark, tmp_path_factory):
    """Create a DataFrame with a declared schema from a list of dicts."""

    def create_df(table, rows):
        path = tmp_path_factory.mktemp("table") / "rows.parquet"
        write_table(path, table, rows)
        return table.read(spark, str(path))

    return create_df


@pytest.fixture
def plans(monkeypatch):
    """Capture the initial physical plan of every DataFrame that is checkpointed or written."""
    captured_plans = []

    def spy_on(cls, method, get_df):
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_df(self)._jdf.queryExecution().executedPlan())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    spy_on(DataFrame, "checkpoint", lambda df: df)
    for method in ("parquet", "json", "save"):
        spy_on(DataFrameWriter, method, lambda writer: writer._df)
    return captured_plans


@pytest.fixture
def small_buckets(monkeypatch):
    """Reduce the bucket size of the given tables so that test data spans many buckets."""

    def set_bucket_bytes(bucket_bytes, *tables):
        for table in tables:
            monkeypatch.setitem(vars(table), "bucket_bytes", bucket_bytes)

    return set_bucket_bytes
