"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from smeltery.session import local_session
from tests import awkward_data
from tests.inbox import Inbox


def generated_data_path(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    session = local_session(8, {"spark.sql.session.timeZone": "America/Los_Angeles"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest generated dataset."""
    return generated_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a generated dataset large enough to evaluate estimates and models."""
    return generated_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to the largest generated dataset, used for models of rare classes."""
    return generated_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a dataset of a few hundred edge-case rows."""
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Override the shared session's configuration for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def inbox(tmp_path):
    """A landing directory for typed raw input, initialized with empty tables."""
    return Inbox(tmp_path / "Raw")
