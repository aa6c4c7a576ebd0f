import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from eventlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("eventlens")
    session = build_session(
        "local[4]", app_name="eventlens-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": str(root / "checkpoints"),
               "spark.sql.warehouse.dir": str(root / "warehouse"),
               "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
