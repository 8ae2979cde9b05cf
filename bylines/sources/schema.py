"""Input table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, xxhash64

from bylines.errors import SchemaError

BYLINE_COLUMN = "authors"
TIME_COLUMNS = ("published_time", "crawl_time")

# Columns required by the metrics, with their types. "sentimens" matches the spelling in stored collections.
REQUIRED_COLUMNS = {
    BYLINE_COLUMN: "array<string>",
    "text": "string",
    "published_time": "timestamp",
    "crawl_time": "timestamp",
    "news_site": "string",
    "links": "array<string>",
    "department": "array<string>",
    "sentimens": "double",
}

ARTICLE_SCHEMA = "_id string, " + ", ".join(
    f"{name} {dtype}" for name, dtype in REQUIRED_COLUMNS.items()
)
CHANGE_SCHEMA = f"change_id bigint, op string, changed_at timestamp, received_at timestamp, {ARTICLE_SCHEMA}"
DUMP_SCHEMA = "line_id bigint, file_name string, raw_json string"

# Maps a required column to its name in the source, or to None if the source lacks it.
ColumnMapping = Mapping[str, str | None]

# Column mapping for the documented schema, which older collections use.
DOCUMENTED_INPUT: ColumnMapping = {"sentimens": "sentiments", "department": None}

OK = "ok"
MISSING = "missing"
WRONG_TYPE = "wrong_type"


def column_status(df: DataFrame) -> dict[str, str]:
    """Return ``ok``, ``missing`` or ``wrong_type`` for each required column, without reading any data."""
    actual_types = {
        name: dtype.replace("timestamp_ntz", "timestamp") for name, dtype in df.dtypes
    }
    return {
        name: (
            MISSING
            if name not in actual_types
            else OK if actual_types[name] == expected_type else WRONG_TYPE
        )
        for name, expected_type in REQUIRED_COLUMNS.items()
    }


def require_columns(df: DataFrame) -> None:
    """Raise a ``SchemaError`` listing every required column that is missing or has the wrong type."""
    status = column_status(df)
    missing = [name for name in status if status[name] == MISSING]
    type_mismatches = {
        name: dtype for name, dtype in df.dtypes if status.get(name) == WRONG_TYPE
    }
    if missing or type_mismatches:
        raise SchemaError(missing, type_mismatches)


def as_articles(
    df: DataFrame, column_mapping: ColumnMapping | None = None
) -> DataFrame:
    """Validate a collection and normalize it to the schema that all operators expect.

    Extra columns are preserved, and timestamps without a time zone are treated as UTC. A missing ``_id`` column is
    derived from a hash of the text. That is enough for profiles, where it only breaks timestamp ties, but per-article
    results require a unique ``_id``.
    """
    for name, source_name in (column_mapping or {}).items():
        if source_name is None:
            df = df.withColumn(name, lit(None).cast(REQUIRED_COLUMNS[name]))
        elif source_name != name:
            df = df.drop(name).withColumnRenamed(source_name, name)
    require_columns(df)

    actual_types = dict(df.dtypes)
    normalized_cols = {
        name: concat(col(name).cast("string"), lit("Z")).cast("timestamp")
        for name in REQUIRED_COLUMNS
        if actual_types[name] == "timestamp_ntz"
    }
    if "_id" not in actual_types:
        normalized_cols["_id"] = xxhash64("text")
    return df.withColumns(normalized_cols) if normalized_cols else df
