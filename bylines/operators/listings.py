"""Transform articles into the input rows for the metrics.

A *digest* is a narrow projection of an article, without its text and links. A *listing* is one element of an
article's byline, including duplicates and nulls. A *signature* is one distinct, non-null author in a byline.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, posexplode

from bylines.functions import (
    ColumnOrName,
    article_time,
    distinct_values,
    iso_weekday,
    list_size,
    or_empty,
    utc_date,
    weekday_name,
    word_count,
)
from bylines.sources.schema import BYLINE_COLUMN

DIGEST_COLUMNS = (
    "_id",
    BYLINE_COLUMN,
    "time",
    "news_site",
    "words",
    "sources",
    "department",
    "sentimens",
)


def digests(articles: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Return one narrow row per article, replacing the text and links with word and link counts.

    Spark prunes any source columns that the downstream query does not need.
    """
    return articles.select(
        "_id",
        BYLINE_COLUMN,
        article_time().alias("time"),
        "news_site",
        word_count("text").alias("words"),
        list_size("links").alias("sources"),
        or_empty("department").alias("department"),
        "sentimens",
        *extra_cols,
    )


def explode_byline(df: DataFrame) -> DataFrame:
    """Explode the byline into one row per element, adding ``position`` and ``author`` columns."""
    return df.select("*", posexplode(BYLINE_COLUMN).alias("position", "author")).drop(
        BYLINE_COLUMN
    )


def explode_distinct_authors(df: DataFrame) -> DataFrame:
    """Explode the byline into one row per distinct, non-null ``author``."""
    return df.withColumn("author", explode(distinct_values(BYLINE_COLUMN))).drop(
        BYLINE_COLUMN
    )


def listings(articles: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Return one digest row per byline element. Words are counted once per article, before the explode."""
    return explode_byline(digests(articles, *extra_cols))


def signatures(articles: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Return one digest row per distinct, non-null author of each article."""
    return explode_distinct_authors(digests(articles, *extra_cols))


def build_contributions(articles: DataFrame) -> DataFrame:
    """Return the listings with UTC date and weekday name columns, for analysts and downstream tools."""
    return listings(articles).select(
        "_id",
        "position",
        "author",
        "time",
        utc_date("time").cast("string").alias("date"),
        weekday_name(iso_weekday("time")).alias("weekday"),
        "news_site",
        "words",
        "sources",
        "department",
        "sentimens",
    )
