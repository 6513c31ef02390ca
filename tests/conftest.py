import os
from pathlib import Path

import pytest

from gastally import AuditSteps, Inputs, Store, build_session
from tests.builders import write_tables
from tests.messy_data import MessyDataGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone far from UTC, with daylight saving time, to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def messy_tables():
    return MessyDataGenerator(seed=1, accounts=16).tables()


@pytest.fixture(scope="session")
def messy_dir(spark, messy_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def inputs_from(spark, tmp_path_factory):
    """Return a factory that builds ``Inputs`` from lists of rows; omitted tables are empty."""
    return lambda **tables: Inputs(
        spark, write_tables(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture(scope="session")
def steps_from(inputs_from):
    return lambda config=None, **tables: AuditSteps(inputs_from(**tables), config)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "results", account_buckets=2)
