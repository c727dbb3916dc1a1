import os
import time
from pathlib import Path

import pytest

from cupel.session import build_session
from tests.messy_data import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone. The session time zone deliberately has a fractional UTC offset.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("cupel-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir)
    return data_dir
