import pytest

from metricloom.session import build_session
from tests.fleet import generate_dirty_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def fleet():
    """Return the rows of each input table for a small fleet with dirty data."""
    return generate_dirty_tables()


@pytest.fixture(scope="session")
def fleet_dir(spark, fleet, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("fleet"), fleet)
