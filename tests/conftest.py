import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))



def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from claimscope.session import build_session

    chk = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[4]", 8, extra={"spark.checkpoint.dir": chk,
                                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    return os.path.join(data_root(), "odd")
