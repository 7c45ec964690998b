import os
import tempfile

import pytest

from crowdline.session import build_session

DATA = os.environ["TEST_DATA_DIR"]
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers import test helpers (such as stub detectors) by module name.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (ROOT, os.path.join(ROOT, "tests"), os.environ.get("PYTHONPATH")) if p)


def data_dir(name: str) -> str:
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("crowdline-tests", master="local[8]",
                      conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield s
    s.stop()
