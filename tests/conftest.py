import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight-saving time zone to expose time-zone-dependent results."""
    folder = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={folder}/derby.log",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the parent of the sample data folders `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def set_conf(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
