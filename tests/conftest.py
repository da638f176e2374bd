import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables, write_tables
from weekloom.session import build_session
from weekloom.sources.folders import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fail_commit(monkeypatch):
    """Make the next write to the given table fail after its files are written but before it is committed."""
    original_mark = Folder.mark

    def inject_failure(table_name):
        def fail_once(folder, name):
            if Path(folder.path).parent.name == table_name:
                monkeypatch.setattr(Folder, "mark", original_mark)
                raise OSError("connection lost")
            original_mark(folder, name)

        monkeypatch.setattr(Folder, "mark", fail_once)

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        generate_edge_case_tables(seed=1, latest=202101),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
