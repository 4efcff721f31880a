import os
from pathlib import Path

import pytest

from tests.odd_tables import write_corrupted_tables
from voltape.operators.groups import MAX_GROUP_ROWS_CONF
from voltape.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a session with a non-UTC time zone and tiny Arrow batches to expose related bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of the sf0.001 tables with many edge-case rows injected."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_corrupted_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def group_limit(spark):
    """Yield a setter for the row count above which groups are split, and unset it on teardown."""
    yield lambda n_rows: spark.conf.set(MAX_GROUP_ROWS_CONF, str(n_rows))
    spark.conf.unset(MAX_GROUP_ROWS_CONF)
