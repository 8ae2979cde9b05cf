import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from bylines.session import build_session
from bylines.sources.tables import BatchTable
from tests.support import paths_for_large_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone far from UTC so that code relying on the session time zone fails.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, so the optimizing JIT compiler and per-commit checksum files only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the test data directory: a few thousand crawled articles, their change feed and the other tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the test tables in sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark):
    with paths_for_large_data(spark):
        yield


@pytest.fixture
def stopped_at_write():
    """Simulate a crash during a block's n-th table write, leaving data files without a ``_SUCCESS`` marker."""

    @contextmanager
    def fail_on_write(write_number: int):
        original_append = BatchTable.append
        write_counter = itertools.count(1)

        def failing_append(table: BatchTable, batch_id: int, df) -> None:
            if batch_id not in table.batches and next(write_counter) == write_number:
                writer = df.write.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
                )
                writer.mode("append").parquet(f"{table.path}/batch={batch_id}")
                raise InterruptedError("stopped by the test")
            original_append(table, batch_id, df)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(BatchTable, "append", failing_append)
            yield

    return fail_on_write
