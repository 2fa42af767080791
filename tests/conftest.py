import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tracklake.models.release import load_release
from tracklake.plans.inputs import train_and_save_models
from tracklake.session import build_session
from tracklake.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tracklake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def skewed_dir(tiny_dir, tmp_path_factory):
    """The smallest dataset, skewed so that a third of each log table duplicates its first row."""
    output_dir = str(tmp_path_factory.mktemp("skewed"))
    for name in SCHEMAS:
        table = pq.read_table(table_path(tiny_dir, name))
        if name in ("tracks", "track_messages", "api_requests", "listener_ratings"):
            table = pa.concat_tables([table, table.take([0] * (len(table) // 2))])
        if name == "track_messages":
            table = table.set_column(
                0, "message_id", pa.array(range(len(table), 0, -1))
            )
        pq.write_table(table, table_path(output_dir, name))
    return output_dir


@pytest.fixture(scope="session")
def model_folder(spark, data_dir):
    """Directory of a complete model release. Tests must treat it as read-only."""
    return train_and_save_models(spark, data_dir)


@pytest.fixture(scope="session")
def release(spark, model_folder):
    return load_release(spark, model_folder)
