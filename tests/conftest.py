import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgersync.session import build_session
from ledgersync.sources.store import Store

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="sample tables to compare with SQL on"
    )
    parser.addoption(
        "--seed", default=0, type=int, help="seed of the awkward rows added to them"
    )


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "3g",
        # The suite runs thousands of tiny jobs, which do not benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": (
            f"-Dderby.system.home={base_dir} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -XX:+UseParallelGC -Xmn400m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def ahead_of_tests(request):
    """Yield a function that submits a task per selected parameter value and returns the futures.

    Tasks run in a thread pool because running tiny Spark jobs serially leaves most cores idle.
    """
    pool = ThreadPoolExecutor(4)

    def submit_all(param_name, task):
        module_tests = (
            test for test in request.session.items if test.module is request.module
        )
        values = (
            test.callspec.params[param_name]
            for test in module_tests
            if param_name in test.fixturenames
        )
        return {value: pool.submit(task, value) for value in values}

    yield submit_all
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to force large-table plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test with both small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
