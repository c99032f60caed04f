import os
import tempfile

import pytest

from procurelens.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or the ``odd`` copy.

    The ``odd`` tables (NULLs, repeated rows and keys) sit beside the scale folders, or
    one level up when the test-data folder holds only the scales.
    """
    folder = os.path.join(DATA_ROOT, scale)
    if scale == "odd" and not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")
    return folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "procurelens-tests", master="local[*]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="procurelens-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="procurelens-test-run-")
