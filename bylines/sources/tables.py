"""Incrementally written Parquet tables that let a job resume after an interruption.

Each batch has its own directory and is committed once Spark writes its ``_SUCCESS`` marker. Committed
batches are immutable, so retries are idempotent and readers never see a partial batch.
Only one job may write to a table at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from bylines.operators.skew import null_safe_join
from bylines.sources import folders
from bylines.sources.key_ranges import find_files_for_keys, build_range_index

# For smaller snapshots, a full scan is faster than an index lookup.
INDEX_ABOVE_BYTES = 2**26

_BATCH_COLUMN = "batch"
_TOMBSTONE_COLUMN = "_removed"


class BatchTable:
    """An append-only table with one ``batch=N`` partition per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._finished = {
            batch_id
            for batch_id in map(int, folders.partitions(spark, path, _BATCH_COLUMN))
            if folders.exists(spark, f"{self._folder(batch_id)}/_SUCCESS")
        }

    @property
    def batches(self) -> list[int]:
        """Sorted IDs of the batches committed before the table was opened or appended through this instance."""
        return sorted(self._finished)

    @property
    def schema(self) -> StructType:
        """The schema of the latest batch."""
        if not self._finished:
            raise FileNotFoundError(f"no finished batch in {self.path}")
        if self._schema is None:
            self._schema = self.spark.read.parquet(
                self._folder(max(self._finished))
            ).schema
        return self._schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed, overwriting partial output from a failed attempt."""
        if batch_id not in self._finished:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.mode("overwrite").parquet(self._folder(batch_id))
            self._schema = df.schema
            self._finished.add(batch_id)

    def read(
        self, batch_ids: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given or all committed batches with the latest schema, adding a ``batch`` column if ``numbered``."""
        reader = self.spark.read.schema(self.schema)
        if numbered:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *map(self._folder, self.batches if batch_ids is None else batch_ids)
        )

    def size(self, batch_id: int) -> int:
        """Return the on-disk size of a batch in bytes."""
        return folders.size(self.spark, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_COLUMN}={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts. Key matching is null-safe.

    Each batch writes only the changed keys. Reads apply these updates to the latest snapshot, and
    every ``snapshot_every`` update batches they are compacted into a new snapshot.

    An ``indexed`` table sorts its snapshots by key and records each file's key range, so lookups read and
    compactions rewrite only the files covering the relevant keys. Without the index, anything older than the
    second most recent snapshot may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        snapshot_every: int = 24,
        indexed: bool = False,
    ):
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self._path, self._is_indexed = path, indexed
        self._snapshots = BatchTable(spark, f"{path}/snapshots")
        self._updates = BatchTable(spark, f"{path}/updates")
        self._rewrites = BatchTable(spark, f"{path}/rewrites")
        self._indexes = BatchTable(spark, f"{path}/indexes")

    @property
    def last_batch(self) -> int:
        """The latest committed batch ID, or -1 if there is none."""
        return max([*self._snapshots.batches, *self._updates.batches], default=-1)

    @property
    def has_index(self) -> bool:
        """Whether the current snapshot has a range index, which is built only for large ``indexed`` tables."""
        return self._merged_up_to() in self._indexes.batches

    def upsert(self, batch_id: int, df: DataFrame, remove: str = "false") -> None:
        """Upsert ``df`` by key, deleting the keys whose rows match the SQL predicate ``remove``."""
        if batch_id <= self.last_batch:
            return
        if self.last_batch < 0:
            return self._write_snapshot(batch_id, df.filter(f"NOT ({remove})"))
        self._updates.append(
            batch_id, df.selectExpr("*", f"{remove} AS {_TOMBSTONE_COLUMN}")
        )
        if len(self._recent_updates()) >= self.snapshot_every:
            self._merge_updates(batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._updated(self._snapshot())

    def look_up(self, keys: DataFrame, columns: int | None = None) -> DataFrame:
        """Return the current rows for ``keys`` (duplicates allowed). ``columns`` sets a key prefix length to match."""
        join_keys = self.key[:columns]
        distinct_keys = keys.select(*join_keys).distinct()
        snapshot = self._snapshot(keys.select(*join_keys))
        if not self._recent_updates():
            return null_safe_join(snapshot, distinct_keys, *join_keys, how="left_semi")
        base_df = snapshot.selectExpr(
            "*", f"false AS {_TOMBSTONE_COLUMN}", f"-1 AS {_BATCH_COLUMN}"
        )
        history = base_df.unionByName(
            self._updates.read(self._recent_updates(), numbered=True)
        )
        return self._newest(
            null_safe_join(history, distinct_keys, *join_keys, how="left_semi")
        )

    def last_written(self) -> DataFrame:
        """Return the rows upserted by the latest batch."""
        if self.last_batch not in self._updates.batches:
            return self._snapshot()
        return self.written_after(self.last_batch - 1)

    def written_after(self, batch_id: int) -> DataFrame:
        """Return the rows upserted after ``batch_id``, one per key and batch."""
        later_ids = [
            update_id for update_id in self._updates.batches if update_id > batch_id
        ]
        return (
            self._updates.read(later_ids)
            .filter(f"NOT {_TOMBSTONE_COLUMN}")
            .drop(_TOMBSTONE_COLUMN)
            if later_ids
            else self._files([])
        )

    def _write_snapshot(self, batch_id: int, df: DataFrame) -> None:
        self._snapshots.append(batch_id, self._sorted(df) if self._is_indexed else df)
        if self._is_indexed and self._snapshots.size(batch_id) > INDEX_ABOVE_BYTES:
            self._indexes.append(
                batch_id, build_range_index(self._snapshots.read([batch_id]), self.key)
            )

    def _merge_updates(self, batch_id: int) -> None:
        """Compact pending updates. Rewritten files become visible only once their index is committed."""
        index = self._index()
        if index is None:
            return self._write_snapshot(batch_id, self.read())
        affected_files = find_files_for_keys(
            self._updates.read(self._recent_updates()), self.key, index
        )
        unchanged = index.filter(~col("file").isin(affected_files))
        if unchanged.isEmpty():
            return self._write_snapshot(batch_id, self.read())
        self._rewrites.append(
            batch_id, self._sorted(self._updated(self._files(affected_files)))
        )
        self._indexes.append(
            batch_id,
            unchanged.union(
                build_range_index(self._rewrites.read([batch_id]), self.key, index)
            ),
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)

    def _merged_up_to(self) -> int:
        return max([*self._snapshots.batches, *self._indexes.batches], default=-1)

    def _index(self) -> DataFrame | None:
        return self._indexes.read([self._merged_up_to()]) if self.has_index else None

    def _snapshot(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, pruning files by ``keys`` when an index is available."""
        index = self._index()
        if index is None:
            return self._snapshots.read(self._snapshots.batches[-1:])
        if keys is None:
            return self._files(
                [row.file for row in index.select("file").distinct().collect()]
            )
        return self._files(find_files_for_keys(keys, keys.columns, index))

    def _files(self, relative_paths: Sequence[str]) -> DataFrame:
        reader = self._snapshots.spark.read.schema(self._snapshots.schema)
        return reader.parquet(*(f"{self._path}/{path}" for path in relative_paths))

    def _updated(self, snapshot: DataFrame) -> DataFrame:
        """Apply pending updates. Only the updates need deduplicating; the snapshot is filtered by an anti join."""
        if not self._recent_updates():
            return snapshot
        updates = self._updates.read(self._recent_updates(), numbered=True)
        unchanged = null_safe_join(
            snapshot, updates.select(*self.key), *self.key, how="left_anti"
        )
        return unchanged.unionByName(self._newest(updates))

    def _recent_updates(self) -> list[int]:
        last_compacted_id = self._merged_up_to()
        return [
            batch_id
            for batch_id in self._updates.batches
            if batch_id > last_compacted_id
        ]

    def _newest(self, history: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(_BATCH_COLUMN))
        )
        latest = history.withColumn("_age", version_rank).filter(
            f"_age = 1 AND NOT {_TOMBSTONE_COLUMN}"
        )
        return latest.drop("_age", _BATCH_COLUMN, _TOMBSTONE_COLUMN)
