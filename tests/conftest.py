import os
import time

import pytest

from holdfast.session import CHECKPOINT_SETTING, build_session
from tests import odd_rows
from tests.tables import INPUT_TABLES, copy_models, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Path to a dataset of about 600 customers."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a dataset of about 6,000 customers, large enough to evaluate a model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    return copy_models(
        small_dir, write_tables(tmp_path_factory.mktemp("odd"), odd_rows.tables())
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    return copy_models(
        small_dir,
        write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, ())),
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
