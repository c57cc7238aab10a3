import os

import pytest

from evenkeel.session import build_session
from evenkeel.storage import write_table
from tests import made_up


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession that retries failed tasks once, to mimic task retries on a cluster."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    """Path to generated tables with 2,000 labelled records."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    """Path to generated tables with 20,000 labelled records, enough to evaluate model quality."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.awkward_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), made_up.empty_tables()
    )


@pytest.fixture(scope="session")
def machines(spark, tmp_path_factory):
    return write_table(
        made_up.make_machine_records(spark).coalesce(1),
        f"{tmp_path_factory.mktemp('plant')}/machines",
    )
