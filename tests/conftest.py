import os

import pytest

from cardwatch.operators.skew import MIN_SEGMENT_SETTING
from cardwatch.session import build_session
from tests.support.awkward import write_edge_case_folder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cardwatch-tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_segments(spark):
    """Lower the hot-key threshold to 100 rows so that small tables exercise key splitting."""
    spark.conf.set(MIN_SEGMENT_SETTING, "25")
    yield
    spark.conf.unset(MIN_SEGMENT_SETTING)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Return the sample data directory, or the edge-case one with hot-key splitting forced."""
    if request.param == "awkward":
        request.getfixturevalue("small_segments")
    return request.getfixturevalue(f"{request.param}_dir")
