import os
from pathlib import Path

import pytest

from tests.brute_force import ExpectedModel
from tests.messy import write_messy_data
from tests.support import Stopped, stop_after_commit
from tillbook.operators.ordered import SMALL_GROUP_SETTING
from tillbook.plans.jobs import full_refresh
from tillbook.session import build_session
from tillbook.sources.csv_files import write_csv
from tillbook.sources.raw import RawLayer
from tillbook.sources.schemas import LOAD_TIME, RAW_TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_messy_data(tmp_path_factory.mktemp("messy"))


def export_as_csv(spark, data_dir: str, output_dir: Path) -> str:
    raw = RawLayer(spark, data_dir)
    for table in RAW_TABLES:
        write_csv(raw[table].drop(LOAD_TIME), f"{output_dir}/{table}.csv")
    return str(output_dir)


@pytest.fixture(scope="session")
def messy_csv(spark, messy_data, tmp_path_factory) -> str:
    return export_as_csv(spark, messy_data, tmp_path_factory.mktemp("messy_csv"))


@pytest.fixture(scope="session")
def refresh_dir(spark, small_data, tmp_path_factory) -> str:
    """Return the output directory of a full refresh interrupted during training and restarted."""
    csv_dir = export_as_csv(spark, small_data, tmp_path_factory.mktemp("csv"))
    output_dir = str(tmp_path_factory.mktemp("refresh"))
    with stop_after_commit("outputs/predictions"), pytest.raises(Stopped):
        full_refresh(spark, csv_dir, output_dir)
    full_refresh(spark, csv_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def expected_model(small_data) -> ExpectedModel:
    return ExpectedModel(small_data)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def slice_hot_groups(configure):
    """Treat any group larger than one task's share as skewed, even on small test data."""
    configure(
        {
            SMALL_GROUP_SETTING: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
