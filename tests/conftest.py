import os

import pytest

from storebridge.session import build_session


def data_dir(sf: str = "sf0.01") -> str:
    """Folder of the landed sample tables at one scale (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("storebridge-tests", master="local[4]",
                      conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g",
                            # The secret that signs the sample deliveries.
                            "spark.storebridge.webhookSecret": "wh-demo-secret-7Qx2"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
