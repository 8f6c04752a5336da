import os

import pytest

from areal.session import build_session
from tests.support import awkward
from tests.support.tables import Tables, write_tables

SYNTHETIC_DATASETS = {"awkward": awkward.tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.01",
        help="what the queries run on: awkward, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def open_tables(tmp_path_factory):
    cache = {}

    def get_dataset(name):
        if name not in cache and name in SYNTHETIC_DATASETS:
            cache[name] = write_tables(
                tmp_path_factory.mktemp(name), SYNTHETIC_DATASETS[name]()
            )
        elif name not in cache:
            cache[name] = Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))
        return cache[name]

    return get_dataset


@pytest.fixture(scope="session")
def data(request, open_tables):
    return open_tables(request.param)


@pytest.fixture(scope="session")
def awkward_data(open_tables):
    return open_tables("awkward")
