import pytest

from nextstop.models.settings import ROUNDS_SETTING
from nextstop.operators.joins import BROADCAST_BYTES_SETTING
from nextstop.operators.skew import GROUP_ROWS_SETTING
from nextstop.session import build_session
from nextstop.sources.tables import Stage
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs gain nothing from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Enough rounds for the built-in jobs' quality thresholds. Early stopping is tested separately.
        ROUNDS_SETTING: "10",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow two attempts per task so that tests can inject a failure into the first.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """A session that forces large-data code paths: skewed-group splitting and shuffle joins."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "10")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tmp_dir)
    return str(tmp_dir)


@pytest.fixture
def stage(spark, tmp_path):
    return Stage(spark, str(tmp_path / "stage"))
