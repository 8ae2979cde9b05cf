"""Sinks that write profiles to a dedicated table or merge them into a shared collection."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from bylines.sources import folders
from bylines.sources.locations import MONGODB, Location

# Spark's built-in save modes, which apply to the whole target.
TABLE_MODES = ("overwrite", "append", "error", "ignore")
# Modes that match on _id and leave other documents unchanged, mapped to their MongoDB operation types.
DOCUMENT_MODES = {"upsert": "update", "replace": "replace"}
WRITE_MODES = (*TABLE_MODES, *DOCUMENT_MODES)


def update_documents(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by ``_id``, overwriting the columns in ``updates`` (even with nulls) and preserving the rest."""
    preserved_columns = [name for name in stored.columns if name not in updates.columns]
    update_structs = updates.select("_id", struct(*updates.columns).alias("_fresh"))
    merged_columns = [
        when(isnotnull("_fresh"), col("_fresh")[name])
        .otherwise(col(name) if name in stored.columns else None)
        .alias(name)
        for name in updates.columns
    ]
    return stored.join(update_structs, "_id", "full").select(
        *merged_columns, *preserved_columns
    )


def replace_documents(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by ``_id``, fully replacing matched documents so that columns missing from ``updates`` become null."""
    return update_documents(
        stored, updates.unionByName(stored.limit(0), allowMissingColumns=True)
    )


class DocumentCollection:
    """Documents keyed by ``_id``, stored in a plain Parquet table that other applications can read or write.

    The table may hold the only copy of some fields, so it is overwritten only after the new version is fully staged
    in ``PATH.pending-ID``. A successful save deletes its staging directory. If a save is interrupted after staging,
    the next one first publishes the staged data and marks it as published.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = folders.qualify_path(spark, path)

    def start_from(self, documents: DataFrame) -> None:
        """Initialize the collection with ``documents``, unless it is already initialized."""
        self.recover()
        if not self._is_started():
            self._publish(documents)

    def save(self, documents: DataFrame, replace: bool = False) -> None:
        """Insert new documents, and update or ``replace`` those whose ``_id`` already exists."""
        self.recover()
        merge = replace_documents if replace else update_documents
        self._publish(
            merge(self.read(), documents) if self._is_started() else documents
        )

    def read(self) -> DataFrame:
        """Return the current documents, using the staged copy if a save was interrupted."""
        return self._spark.read.parquet(
            self._unpublished() or self._path, mergeSchema=True
        )

    def recover(self) -> None:
        """Complete a save that was interrupted after staging."""
        if staging_path := self._unpublished():
            self._copy_over(self.read())
            folders.create_marker_file(self._spark, f"{staging_path}/_PUBLISHED")

    def _publish(self, documents: DataFrame) -> None:
        staging_path = f"{self._path}.pending-{uuid.uuid4().hex}"
        documents.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(staging_path)
        self._copy_over(self._spark.read.schema(documents.schema).parquet(staging_path))
        # Delete the marker first so that a partially deleted copy is never treated as complete.
        file_system, hadoop_path = folders.resolve_hadoop_path(
            self._spark, staging_path
        )
        file_system.delete(hadoop_path.suffix("/_SUCCESS"), False)
        file_system.delete(hadoop_path, True)

    def _copy_over(self, staged_df: DataFrame) -> None:
        staged_df.write.mode("overwrite").parquet(self._path)

    def _unpublished(self) -> str | None:
        for path in folders.list_paths_with_prefix(
            self._spark, f"{self._path}.pending-"
        ):
            complete, published = (
                folders.exists(self._spark, f"{path}/{name}")
                for name in ("_SUCCESS", "_PUBLISHED")
            )
            if complete and not published:
                return path
        return None

    def _is_started(self) -> bool:
        return any(
            not name.startswith(("_", "."))
            for name in folders.entries(self._spark, self._path)
        )


def save_profiles(
    profiles: DataFrame, target: Location | str, mode: str = "overwrite"
) -> DataFrame:
    """Write profiles using one of ``WRITE_MODES`` and return the target's resulting contents.

    ``upsert`` and ``replace`` require a Parquet table or a MongoDB collection. Successive writes may use any mode.
    """
    spark = profiles.sparkSession
    target = Location.of(target)
    if mode not in WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
        )
    if mode in TABLE_MODES:
        if target.format == "parquet":
            DocumentCollection(spark, target.path).recover()
        target.write(profiles, mode)
        return target.read(spark, profiles.schema)
    if target.format == MONGODB:
        target.write(
            profiles,
            "append",
            operationType=DOCUMENT_MODES[mode],
            upsertDocument="true",
        )
        return target.read(spark)
    if target.format != "parquet":
        raise ValueError(
            f"mode {mode!r} needs a Parquet or MongoDB target, not {target.format}"
        )
    collection = DocumentCollection(spark, target.path)
    collection.save(profiles, replace=mode == "replace")
    return collection.read()
