import os
import tempfile

import pytest

from lexicode.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "4g"}
    # The cluster names its shared folder in spark.checkpoint.dir; a local test
    # session has none, so it takes a fresh scratch folder of its own.
    extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="lexicode-tests-")
    spark = build_session("local[4]", 4, "lexicode-tests", extra=extra)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
