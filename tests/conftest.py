"""Fixtures shared by all tests."""

import os

import pytest

from reelcast.features.table import run_feature_build
from reelcast.session import build_session
from tests.made_up import generate_films
from tests.support import make_films_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def features(spark, tmp_path_factory):
    """Build and persist a feature table for 900 synthetic films."""
    films_df = make_films_df(spark, *generate_films(900))
    return run_feature_build(
        films_df, str(tmp_path_factory.mktemp("features"))
    ).coalesce(2)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small tables span partitions as large ones would."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
