from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from quoteloom import runtime
from quoteloom.plans.inputs import Inputs
from quoteloom.sources.warehouse import Warehouse
from tests import awkward_market, samples
from tests.compare import check_query, with_plan_check


@pytest.fixture(scope="session")
def plan_checks() -> Iterator[None]:
    """Check the physical plan before every write or checkpoint in the test session."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory, plan_checks) -> SparkSession:
    """Create a session with a large UTC offset, so every test also verifies time zone independence."""
    session = (
        runtime.session_builder("quoteloom-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Create a session with limits low enough that a few hundred rows exercise the large-table code paths."""
    session = spark.newSession()
    limits = {
        runtime.BLOCK_ROWS: 7,
        runtime.BROADCAST_BYTES: 0,
        runtime.BLOCK_RETURNS: 700,
        runtime.TILE_SYMBOLS: 2,
    }
    for limit, value in limits.items():
        session.conf.set(limit.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_market.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def market(request, spark, cramped, sample_dir, awkward_dir) -> Inputs:
    """Provide the sample tables in the default session, then the edge-case tables in the low-limit session."""
    return (
        Inputs(spark, sample_dir)
        if request.param == "sample"
        else Inputs(cramped, awkward_dir)
    )


@pytest.fixture(scope="session")
def background() -> Iterator[ThreadPoolExecutor]:
    """Provide a thread pool for independent test cases, since one small Spark job leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def query_checks(
    request, spark, cramped, sample_dir, awkward_dir, empty_dir, background
) -> dict[tuple, Future]:
    """Submit the selected ``test_query`` cases up front so they run concurrently with the other tests."""
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (cramped, awkward_dir),
        "empty": (spark, empty_dir),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    return {
        (case["tables"], case["query"]): background.submit(
            check_query, case["query"], *setups[case["tables"]]
        )
        for case in cases
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a catalog query on a data directory containing only the given rows."""
    return lambda query, **tables: query(
        spark, str(samples.write_tables(tmp_path, **tables))
    )
