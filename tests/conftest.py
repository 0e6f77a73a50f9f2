import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from courtline.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="courtline-test-")
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="courtline-tests",
                            conf={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return f"{data_dir}/sf0.001"
