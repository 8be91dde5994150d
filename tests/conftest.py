"""Shared fixtures: a local Spark session and the sample data."""

import os
from pathlib import Path

import pytest

from courseloom.plans.loading.loader import load_documents
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.session import build_session
from courseloom.sources.store import ParquetStore
from tests.builders import TWO_PROGRAMMES, copy_data_folder, documents
from tests.odd_rows import EDGE_CASE_ROWS


def _get_sample_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            f"Set TEST_DATA_DIR to the folder that holds the sample data folder {name}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest generated dataset."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    """Copy the sample data, adding malformed documents and inconsistent rows."""
    return copy_data_folder(sample_dir, tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="session")
def loaded_store(spark, tmp_path_factory):
    """Load the two-programme catalogue into a store as 2023. Tests that write must use a copy."""
    store = ParquetStore(spark, str(tmp_path_factory.mktemp("store")))
    load_documents(documents(spark, TWO_PROGRAMMES), store, Quarantine.beside(store))
    return store
