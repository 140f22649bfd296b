import os
from pathlib import Path

import pytest

from breachlake import Model, TableStore, build_session
from breachlake.scratch import Scratch
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # Query planning dominates on tiny test data; these settings reduce per-job overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn400m"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "128k",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder with sf0.001, sf0.01 and sf0.1")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes the sample catalogs and the given tables to a data folder."""

    def write_tables(**tables) -> str:
        return samples.write_data_folder(
            tmp_path_factory.mktemp("data"), samples.CATALOGS | tables
        )

    return write_tables


@pytest.fixture
def model_of(spark, folder_of):
    return lambda **tables: Model.from_folder(spark, folder_of(**tables))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space
