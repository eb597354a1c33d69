import os
from pathlib import Path

import pytest

from barflow.session import build_session
from tests import event_log, markets

# Use only the C1 compiler: jobs on small tables finish before C2 compilation pays off.
C1_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "barflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": C1_JIT_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose code that treats wall-clock times as instants.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def executed_plans(spark, tmp_path_factory):
    """Return a context manager factory that captures Spark plans and metrics, available on exit."""
    return lambda: event_log.logged(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    """Return a directory with all five input tables, small but covering every data quality issue."""
    return markets.write_tables(
        tmp_path_factory.mktemp("odd"), **markets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def reversing_market(tmp_path_factory) -> str:
    """Return a directory of mean-reverting bars that a random forest can learn from."""
    bars = markets.shuffle_with_duplicates(markets.make_mean_reverting_bars())
    return markets.write_tables(tmp_path_factory.mktemp("reversing"), price_bars=bars)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    saved_conf = []

    def set_conf(key, value):
        saved_conf.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, previous_value in reversed(saved_conf):
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@pytest.fixture
def as_at_scale(configure):
    """Force the large-table code paths (time series splitting and salted joins) on small tables."""
    for key, value in markets.AT_SCALE_SETTINGS.items():
        configure(key, value)
