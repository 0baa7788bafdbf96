import os
import shutil

import pytest

from reelmill.operators import describe, joins, numbering
from reelmill.schemas import INPUT_TABLES
from reelmill.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_input


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for one test, and restore the original values afterwards."""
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


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force large-table code paths on small inputs: no broadcast, many partitions, salted keys, block-wise ranking."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 3)
    monkeypatch.setattr(describe, "VALUES_PER_TASK", 3)
    monkeypatch.setattr(numbering, "BLOCKS_PER_BROADCAST", 3)


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def _write_inputs_with_models(data_dir, tiny_tables):
    shutil.copyfile(
        f"{tiny_tables}/stored_models.parquet", data_dir / "stored_models.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, tiny_tables):
    """Write the edge-case input tables as three files each and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables(seed=7).items():
        write_input(data_dir, name, rows, files=3)
    return _write_inputs_with_models(data_dir, tiny_tables)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, tiny_tables):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES.keys() - {"stored_models"}:
        write_input(data_dir, name, [])
    return _write_inputs_with_models(data_dir, tiny_tables)
