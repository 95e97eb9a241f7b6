import os
import tempfile

import pytest

from strata.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="strata-tests-")
    session = local_session(
        "*",
        "strata-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
