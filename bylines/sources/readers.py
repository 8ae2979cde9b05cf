"""Readers for article collections."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, json_object_keys
from pyspark.sql.types import DataType, StructField, StructType

from bylines.errors import EmptySourceError
from bylines.sources.locations import MONGODB, Location
from bylines.sources.schema import REQUIRED_COLUMNS, ColumnMapping, as_articles


def read_articles(
    spark: SparkSession,
    source: Location | str,
    column_mapping: ColumnMapping | None = None,
) -> DataFrame:
    """Read and validate a collection for a job that writes output.

    Raises ``EmptySourceError`` if it has no rows and ``SchemaError`` if, after ``column_mapping`` is applied, a
    required column is missing or has the wrong type.
    """
    return validate_collection(
        open_collection(spark, source, column_mapping), column_mapping
    )


def validate_collection(
    df: DataFrame, column_mapping: ColumnMapping | None = None
) -> DataFrame:
    """Apply the validation from ``read_articles`` to an already loaded collection."""
    if df.isEmpty():
        raise EmptySourceError("the collection is empty or does not exist")
    return as_articles(df, column_mapping)


def open_collection(
    spark: SparkSession,
    source: Location | str,
    column_mapping: ColumnMapping | None = None,
) -> DataFrame:
    """Load a collection without validation. A path with no data files yields a DataFrame with no rows or columns."""
    source = Location.of(source)
    try:
        if source.format == "json":
            return _read_json(spark, source, column_mapping or {})
        return (
            _read_documents(spark, source, column_mapping or {})
            if source.format == MONGODB
            else source.read(spark)
        )
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        return spark.range(0).drop("id")


def _read_json(
    spark: SparkSession, source: Location, column_mapping: ColumnMapping
) -> DataFrame:
    """Read JSON Lines with the declared types, including only fields present in at least one line.

    Schema inference would scan the whole collection, whereas each presence check stops at its first match.
    """
    declared_types = {"_id": "string", **REQUIRED_COLUMNS}
    field_types = {
        column_mapping.get(name, name): dtype for name, dtype in declared_types.items()
    }
    lines = spark.read.options(**source.options).text(source.path)
    keys = json_object_keys("value")
    present_fields = [
        name
        for name in field_types
        if name and not lines.filter(array_contains(keys, name)).isEmpty()
    ]
    schema = (
        ", ".join(f"`{name}` {field_types[name]}" for name in present_fields)
        or "_id string"
    )
    return Location(source.path, "json", {"mode": "FAILFAST", **source.options}).read(
        spark, schema
    )


def _read_documents(
    spark: SparkSession, source: Location, column_mapping: ColumnMapping
) -> DataFrame:
    """Read a database collection, overriding the connector's inferred types with the declared ones.

    Inference gives the wrong types if the sample contains only integer sentiments or only empty arrays.
    """
    declared_types = {
        column_mapping.get(name, name): DataType.fromDDL(dtype)
        for name, dtype in REQUIRED_COLUMNS.items()
    }
    fields = [
        StructField(field.name, declared_types.get(field.name, field.dataType))
        for field in source.read(spark).schema
    ]
    return source.read(spark, StructType(fields))


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which contains one ``NAME.parquet`` file or directory per table."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a Parquet table from ``data_dir`` without validation."""
    return spark.read.parquet(table_path(data_dir, name))


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``articles`` table from ``data_dir`` and validate its schema. The table may be empty."""
    return as_articles(load_table(spark, data_dir, "articles"))
