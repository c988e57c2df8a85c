import os
from pathlib import Path

import pytest

from spinledger.plans.warehouse import Warehouse
from spinledger.session import CHECKPOINT_SETTING, build_session
from tests.rough_data import EdgeCaseDataGenerator, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with a half-hour UTC offset, since no result may depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.conf.set(CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse with listener 7 as the default file owner."""
    return Warehouse(spark, str(tmp_path / "warehouse"), sole_listener=7)


@pytest.fixture(scope="session")
def datasets(spark, data_root, tmp_path_factory):
    """Paths to the typical, edge-case and empty datasets."""
    return {
        "typical": str(data_root / "sf0.01"),
        "rough": write_dataset(
            tmp_path_factory.mktemp("rough"), EdgeCaseDataGenerator().tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }
