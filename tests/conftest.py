import os

import pytest

from quotelake import MarketStore
from quotelake.session import local_session
from quotelake.workspace import SHARED_FOLDER_SETTING
from tests.odd_market import EdgeCaseMarketGenerator
from tests.support import (
    HUGE_INPUT_SETTINGS,
    LARGE_INPUT_SETTINGS,
    settings,
    write_dataset,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        4,
        {
            "spark.driver.memory": "6g",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            # A time zone with DST exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, HUGE_INPUT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return EdgeCaseMarketGenerator(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def more_odd_data(tmp_path_factory) -> str:
    return EdgeCaseMarketGenerator(seed=2).write(tmp_path_factory.mktemp("more_odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> MarketStore:
    return MarketStore(spark, str(tmp_path / "store"))
