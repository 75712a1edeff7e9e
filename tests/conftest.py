import os
import tempfile

import pytest

from boxstar.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {}
    if not os.environ.get("BOXSTAR_KEEP_CHECKPOINT_DIR"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="boxstar-test-")
    session = build_session("local[4]", app_name="boxstar-tests", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(spark):
    from boxstar.session import new_scratch_dir
    return lambda label="t": new_scratch_dir(spark, label)
