"""Collection-level and row-level validation to run before the profile job."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from bylines.errors import SourceError
from bylines.sources.guard import require_no_overlap
from bylines.sources.locations import Location
from bylines.sources.readers import validate_collection, open_collection
from bylines.sources.schema import BYLINE_COLUMN, OK, column_status, require_columns

log = logging.getLogger(__name__)

# Reason -> SQL predicate, in reporting order. Empty arrays, empty text and a null site are valid.
QUARANTINE_REASONS = {
    BYLINE_COLUMN: f"{BYLINE_COLUMN} IS NULL",
    "text": "text IS NULL",
    "time": "published_time IS NULL AND crawl_time IS NULL",
    "links": "links IS NULL",
    "department": "department IS NULL",
    "sentimens": "sentimens IS NULL",
}


def check_sources(
    spark: SparkSession, sources: Mapping[str, Location | str]
) -> DataFrame:
    """Return one row per source and required column: its status, null count and whether the source is accepted.

    If the profile job would reject a source, the error is logged and the remaining checks continue.
    """
    reports = []
    for name, source in sources.items():
        collection = open_collection(spark, source)
        try:
            validate_collection(collection)
        except SourceError as error:
            log.warning("%s is refused with %s: %s", name, type(error).__name__, error)
            reports.append(_build_column_report(name, collection, accepted=False))
        else:
            reports.append(_build_column_report(name, collection, accepted=True))
    return reduce(DataFrame.unionByName, reports)


def _build_column_report(
    source_name: str, collection: DataFrame, accepted: bool
) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(status).alias("status"),
            count("*").alias("source_rows"),
            (
                count_if(isnull(name)) if status == OK else lit(None).cast("bigint")
            ).alias("null_rows"),
        )
        for name, status in column_status(collection).items()
    ]
    return collection.agg(array(*column_stats).alias("findings")).select(
        lit(source_name).alias("source"),
        inline("findings"),
        lit(accepted).alias("accepted"),
    )


def split_articles(
    articles: DataFrame, accepted: Location | str, quarantine: Location | str
) -> DataFrame:
    """Write complete articles unchanged to ``accepted``, and the rest with their ``reasons`` to ``quarantine``.

    Both tables are overwritten, so reruns add no duplicates. Returns the quarantine table as written.
    """
    require_columns(articles)
    require_no_overlap(articles.sparkSession, [accepted, quarantine], [articles])
    is_incomplete = expr(
        " OR ".join(f"({predicate})" for predicate in QUARANTINE_REASONS.values())
    )
    reasons = array(
        *(
            when(expr(predicate), reason)
            for reason, predicate in QUARANTINE_REASONS.items()
        )
    )
    rejected = articles.filter(is_incomplete).withColumn(
        "reasons", array_compact(reasons)
    )

    quarantine = Location.of(quarantine)
    Location.of(accepted).write(articles.filter(~is_incomplete), "overwrite")
    quarantine.write(rejected, "overwrite")
    return quarantine.read(articles.sparkSession, rejected.schema)
