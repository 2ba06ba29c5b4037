import os

import pytest

from tercet.operators.joins import BROADCAST_BYTES_SETTING
from tercet.operators.skew import MIN_BLOCK_ROWS_SETTING
from tercet.session import build_session
from tercet.streaming.backfill import NUM_BATCHES_SETTING
from tercet.streaming.feeds import TASK_BYTES_SETTING
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC; results must not depend on the time zone."""
    session = build_session(
        "tercet-tests",
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_if_huge(spark):
    """Force large-data paths: split groups into blocks, disable broadcasts, use more batches."""
    conf_overrides = {
        NUM_BATCHES_SETTING: "3",
        TASK_BYTES_SETTING: "1",
        MIN_BLOCK_ROWS_SETTING: "16",
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield
