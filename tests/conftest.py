from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from spokehouse.runtime import session
from spokehouse.sources.store import TableStore
from tests.expected import ExpectedResults

# Forces a few hundred rows through the code paths intended for terabyte-scale data.
SMALL_DATA_CONF = {
    session.BROADCAST_BYTES: "-1",
    session.ROWS_PER_TASK: "20",
    session.SMALL_TABLE_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    return session.open_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    for name, value in SMALL_DATA_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in SMALL_DATA_CONF:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "huge"])
def at_both_scales(request: pytest.FixtureRequest) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def stopped_before_commit(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that makes a job fail after writing its data but before committing."""

    def fail_commit(*_, **__):
        raise InterruptedError("stopped for the test")

    @contextmanager
    def simulate_commit_failure() -> Iterator[None]:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(TableStore, "commit", fail_commit)
            yield

    return simulate_commit_failure


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def expected(data_dir: str) -> ExpectedResults:
    return ExpectedResults(data_dir)


@pytest.fixture(scope="session")
def valid_trips(expected: ExpectedResults):
    """Return the valid trip facts from the reference SQL as a pandas DataFrame."""
    return expected.table("valid_trips").df()
