import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))

DATA = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("eolaudit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eolaudit-ckpt-"))
    if not s.conf.get("spark.eolaudit.outputDir", None):
        s.conf.set("spark.eolaudit.outputDir", tempfile.mkdtemp(prefix="eolaudit-out-"))
    yield s


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="eolaudit-test-")


def scale_dir(name: str) -> str:
    d = DATA / name
    if not d.is_dir():
        d = DATA.parent / name
    if not d.is_dir():
        pytest.skip(f"no test tables {name}")
    return str(d)
