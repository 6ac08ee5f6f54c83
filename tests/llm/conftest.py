import pytest

from cardwatch.llm.bounded import BROADCAST_SETTING


@pytest.fixture
def nothing_fits_a_broadcast(spark, small_segments):
    """Disable broadcasts to exercise the salted shuffles used for a large corpus."""
    settings = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
