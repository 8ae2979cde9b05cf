"""Schema inference for schemaless collections, based on a full scan of the export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    from_json,
    map_entries,
    regexp_replace,
    reverse,
    when,
)

from bylines.sources.dump import is_document
from bylines.workspace import Workspace

# JSON strings lose their quotes when parsed as text, so every string and key is first prefixed with an "s" marker.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

_VALUE_TYPE_SQL = r"""CASE
    WHEN value IS NULL THEN 'null'
    WHEN value IN ('true', 'false') THEN 'boolean'
    WHEN startswith(value, 's') THEN 'string'
    WHEN startswith(value, '[') THEN 'array'
    WHEN NOT startswith(value, '{') THEN if(value RLIKE '^-?[0-9]+$', 'integer', 'double')
    WHEN array_contains(json_object_keys(value), 's$oid') THEN 'objectId'
    WHEN array_contains(json_object_keys(value), 's$date') THEN 'date'
    ELSE 'object' END AS kind"""


def discover_schema(lines: DataFrame) -> DataFrame:
    """Return the ``documents`` count, ``share`` and ``first_line`` per top-level ``field`` and value type (``kind``).

    ``inferred`` is the field's most frequent non-null type, with ties broken alphabetically; integers are widened to
    doubles if the field has any double. ``fits`` indicates whether a type is compatible with the inferred one. Lines
    that are not a single JSON object are ignored. For duplicate keys in an object, the last value is used.
    """
    prefixed_json = regexp_replace("raw_json", _JSON_STRING_PATTERN, '"s$1"')
    entries = reverse(map_entries(from_json(prefixed_json, "map<string, string>")))
    documents = lines.filter(is_document(col("raw_json"))).select(
        "line_id", entries.alias("members")
    )
    dedup_sql = """if(size(array_distinct(members.key)) = size(members), members,
        filter(members, (member, at) -> array_position(members.key, member.key) = at + 1))"""
    # Append a null-key sentinel entry to every document to get the total document count in the same pass.
    exploded = documents.selectExpr(
        "line_id",
        f"inline(array_append({dedup_sql}, (string(NULL) key, string(NULL) value)))",
    )
    counts = exploded.groupBy(
        expr("substr(key, 2) AS field"), expr(_VALUE_TYPE_SQL)
    ).agg(count("*").alias("documents"), F.min("line_id").alias("first_line"))
    counts, metrics = Workspace(lines.sparkSession, "schema").keep_measured(
        counts, all=F.max("documents")
    )

    field_window = Window.partitionBy("field")
    is_widened = (col("kind") == "integer") & bool_or(col("kind") == "double").over(
        field_window
    )
    widened_type = when(is_widened, "double").otherwise(col("kind"))
    field_types = counts.filter("field IS NOT NULL").withColumn("counted", widened_type)
    type_counts = field_types.withColumn(
        "votes",
        F.sum("documents").over(field_window.orderBy("counted").rangeBetween(0, 0)),
    )
    inferred_type = expr("min(struct(counted = 'null', -votes, counted))").over(
        field_window
    )["counted"]
    return type_counts.withColumn("inferred", inferred_type).select(
        "field",
        "kind",
        "documents",
        (col("documents") / metrics["all"]).alias("share"),
        "first_line",
        "inferred",
        expr("counted IN ('null', inferred) AS fits"),
    )
