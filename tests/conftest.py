import os
import time
from contextlib import ExitStack

import pytest

from tallyhouse.session import start_session
from tests.messy import generate_messy_tables
from tests.support import FORCE_SHUFFLE_SETTINGS, changed_settings, write_tables

# PySpark converts collected timestamps to the Python process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(params=["sample_dir", "messy_dir"])
def any_dir(request):
    """Parametrize a test over the sample and messy datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def spread_out(settings):
    settings(FORCE_SHUFFLE_SETTINGS)
