import pytest

from goalpost.plans.batch import run_batch
from goalpost.session import get_session
from goalpost.sources.areas import build_area_dimension
from goalpost.sources.lake import Lake
from tests import awkward_exports, clean_delivery


@pytest.fixture(scope="session")
def spark():
    # A large, fractional-hour UTC offset exposes date logic that depends on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
    }
    session = get_session(local_cores=4, **settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def areas(spark):
    return build_area_dimension(spark, awkward_exports.AREAS)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a folder of small exports containing edge cases and malformed data."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_exports.write(folder)
    return str(folder)


@pytest.fixture(scope="session")
def published(spark, tmp_path_factory):
    """Return a lake populated by a batch run on the clean delivery. Treat it as read-only."""
    folder = tmp_path_factory.mktemp("published")
    run_batch(spark, clean_delivery.write(folder / "delivery"), str(folder / "lake"))
    return Lake(spark, str(folder / "lake"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
