import os
from pathlib import Path

import pytest

from pricesieve import build_session
from pricesieve.session import session_setting
from tests.made_up import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large UTC offset and daylight saving time expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def many_partitions(spark):
    """Disable shuffle partition coalescing and automatic broadcast joins to simulate large tables."""
    with (
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


@pytest.fixture
def fixed_plans(spark):
    """Disable adaptive query execution so that operator metrics can be read after a query runs."""
    with session_setting(spark, "spark.sql.adaptive.enabled", False):
        yield


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_setting(spark, "spark.sql.maxMetadataStringLength", 1000):
            df.explain()
        return capsys.readouterr().out

    return explain
