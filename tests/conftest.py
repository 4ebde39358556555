import os
from contextlib import contextmanager

import pytest

from straypoint.plans.limits import CONF_PREFIX
from straypoint.session import get_session
from tests.odd_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def tiny_limits(spark):
    """Lower the size thresholds so a few hundred rows trigger the large-table query plans."""
    settings = {
        f"{CONF_PREFIX}cell_rows": "32",
        f"{CONF_PREFIX}broadcast_bytes": "0",
        f"{CONF_PREFIX}hot_key_rows": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        yield
