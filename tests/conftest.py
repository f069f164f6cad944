import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import settings

from tagloom.session import build_session
from tests.support import InputTables

# Disable deadlines: lazy imports inflate the runtime of each test's first example.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes jobs that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of a dataset with enough labelled rows to evaluate model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a helper that submits a function to a thread pool for each selected test ``name``."""
    items = [item for item in request.session.items if item.module is request.module]
    names = dict.fromkeys(item.callspec.params["name"] for item in items)
    pool = ThreadPoolExecutor(4)
    yield lambda func: {name: pool.submit(func, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    return InputTables(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
