"""Read and parse JSON Lines exports, with IDs as ``{"$oid": ...}`` and timestamps as ``{"$date": ...}``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    json_array_length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    when,
)

from bylines.sources.schema import BYLINE_COLUMN, REQUIRED_COLUMNS, TIME_COLUMNS

_STRING_FIELDS = ("text", "news_site")
_ARRAY_FIELDS = (BYLINE_COLUMN, "links", "department")

# Spark coerces any JSON value into a string column. A variant preserves the type so it can be validated.
_DOCUMENT_SCHEMA = ", ".join(
    [
        "_id: struct<`$oid`: variant>",
        "sentimens: double",
        *(f"{name}: variant" for name in (*_STRING_FIELDS, *_ARRAY_FIELDS)),
        *(f"{name}: struct<`$date`: variant>" for name in TIME_COLUMNS),
    ]
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# ISO 8601: a date, optionally followed by a time with an optional time zone.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:{_TIME_PATTERN}|\z))({_TIMEZONE_PATTERN})?\z"
)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read export files into ``line_id``, ``file_name`` and ``raw_json`` columns."""
    return add_line_ids(add_file_metadata(spark.read.text(path)))


def add_file_metadata(lines: DataFrame) -> DataFrame:
    """Add the source file name and ``block`` to each line of a batch or streaming text source."""
    block_sql = "struct(_metadata.file_path AS file, _metadata.file_block_start AS start) AS block"
    return lines.selectExpr(block_sql, "_metadata.file_name", "value AS raw_json")


def add_line_ids(lines: DataFrame) -> DataFrame:
    """Derive a ``line_id`` from file metadata, ordered by file and then position, unless the column already exists."""
    if "line_id" in lines.columns:
        return lines
    line_id = struct(
        "block.file", "block.start", monotonically_increasing_id().alias("row")
    )
    return lines.select(line_id.alias("line_id"), "file_name", "raw_json")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_json`` once into typed article columns and flag valid lines as ``good``.

    A valid line is a single JSON object with a string ID, whose required fields are each missing, null or of the
    declared type. ``line_id`` and ``file_name`` are preserved; ``raw_json`` is retained only for invalid lines.
    """
    parsed = lines.select(
        "line_id",
        "file_name",
        "raw_json",
        _is_single_json_object(col("raw_json")).alias("whole"),
        from_json(
            "raw_json",
            f"struct<{_DOCUMENT_SCHEMA}, broken: string>",
            _STRICT_JSON_OPTIONS,
        ).alias("document"),
    )
    document = col("document")
    typed_cols = {
        "_id": _variant_to_string(document["_id"]["$oid"]),
        "sentimens": document["sentimens"],
        **{name: _variant_to_string(document[name]) for name in _STRING_FIELDS},
        **{name: _variant_to_string_array(document[name]) for name in _ARRAY_FIELDS},
        **{
            name: _parse_iso_timestamp(_variant_to_string(document[name]["$date"]))
            for name in TIME_COLUMNS
        },
    }
    null_checks = {name: f"document.{name} IS NULL" for name in TIME_COLUMNS}
    null_checks |= {
        name: f"document.{name} IS NULL OR is_variant_null(document.{name})"
        for name in (*_STRING_FIELDS, *_ARRAY_FIELDS)
    }
    type_checks = (
        f"({name} IS NOT NULL OR {null_check})"
        for name, null_check in null_checks.items()
    )
    is_valid = expr(
        f"(whole AND document.broken IS NULL AND _id IS NOT NULL AND {' AND '.join(type_checks)}) IS TRUE"
    )
    return (
        parsed.withColumns(typed_cols)
        .withColumn("good", is_valid)
        .selectExpr(
            "line_id",
            "file_name",
            "good",
            "if(good, NULL, raw_json) AS raw_json",
            "_id",
            *REQUIRED_COLUMNS,
        )
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid articles with their source file name and line ID."""
    return parsed.filter("good").drop("good", "raw_json")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text unchanged."""
    return parsed.filter("NOT good").select("line_id", "file_name", "raw_json")


def is_document(line: Column) -> Column:
    """Check whether a line is exactly one valid JSON object, regardless of its fields."""
    return (
        _is_single_json_object(line)
        & from_json(line, "broken string", _STRICT_JSON_OPTIONS)["broken"].isNull()
    )


def _is_single_json_object(line: Column) -> Column:
    """Check that a line is one JSON object with no trailing content.

    Spark ignores anything after the first JSON value, so the line is wrapped in an array and its elements counted.
    A second count with an appended sentinel catches lines that close the array early, since it misses the sentinel.
    """
    length, length_with_sentinel = (
        json_array_length(concat(lit("["), line, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return line.rlike(r"\A\s*\{") & (length == 1) & (length_with_sentinel == 2)


def _variant_to_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _variant_to_string_array(value: Column) -> Column:
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(is_string_array, value.try_cast("array<string>"))


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse a basic or extended ISO 8601 timestamp, defaulting to UTC. Return null for invalid input."""
    with_dashes = regexp_replace(
        replace(text, lit(","), lit(".")), r"\A(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
    )
    extended = regexp_replace(with_dashes, r"(?<=T\d\d|T\d{4})(?=\d\d)", ":")
    local_time, offset = (
        regexp_extract(extended, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    normalized = local_time.try_cast("timestamp_ntz").cast("string")
    return concat(normalized, when(offset == "", "Z").otherwise(offset)).try_cast(
        "timestamp"
    )
