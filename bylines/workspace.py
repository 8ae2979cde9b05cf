"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Materializing a reused result truncates its lineage in a way that survives executor loss. It also gives
Spark accurate size statistics, so a later join broadcasts the result only if it is small.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bylines.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="bylines-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


@contextmanager
def cleaning_up() -> Iterator[None]:
    """On exit, delete every workspace created in the block. Results must be written or collected before then."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanups.reset, _cleanups.set(cleanup_stack))
        yield


class Workspace:
    """A unique directory for the intermediate tables of a single job run.

    Returned DataFrames may read from it lazily, so it outlives the call that created it and is deleted when
    the enclosing ``cleaning_up`` block exits. Used as a context manager, it is scratch space deleted on exit.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._folder = f"{get_checkpoint_dir(spark)}/bylines/{label}-{uuid.uuid4().hex}"
        self._kept: dict[DataFrame, str] = {}
        if cleanup_stack := _cleanups.get():
            cleanup_stack.enter_context(self)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._delete(self._folder)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self._folder}/{name}"

    def keep(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet in the workspace and return a DataFrame that reads it back.

        Iterative jobs pass the previous iteration's table as ``replacing`` to ``discard`` it after the write.
        """
        path = self.path(uuid.uuid4().hex)
        rows.write.parquet(path)
        materialized_df = self.spark.read.schema(rows.schema).parquet(path)
        self._kept[materialized_df] = path
        self.discard(replacing)
        return materialized_df

    def keep_measured(
        self, rows: DataFrame, /, replacing: DataFrame | None = None, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` like ``keep`` and compute the aggregate ``metrics`` in the same pass."""
        observation = Observation()
        aggregates = [expr.alias(name) for name, expr in metrics.items()]
        return (
            self.keep(rows.observe(observation, *aggregates), replacing),
            observation.get,
        )

    def keep_divided(self, rows: DataFrame, partition_col: str) -> dict[str, DataFrame]:
        """Materialize ``rows`` partitioned by a low-cardinality column.

        Return one DataFrame per partition, keyed by the partition value as a string.
        """
        path = self.path(uuid.uuid4().hex)
        rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
            path
        )
        schema = rows.drop(partition_col).schema
        return {
            value: self.spark.read.schema(schema).parquet(
                f"{path}/{partition_col}={value}"
            )
            for value in folders.partitions(self.spark, path, partition_col)
        }

    def discard(self, *tables: DataFrame | None) -> None:
        """Delete the given tables if this workspace's ``keep`` wrote them, and ignore any others."""
        for table in tables:
            if table in self._kept:
                self._delete(self._kept.pop(table))

    def _delete(self, path: str) -> None:
        file_system, hadoop_path = folders.resolve_hadoop_path(self.spark, path)
        file_system.delete(hadoop_path, True)
