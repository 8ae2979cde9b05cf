"""Each per-writer metric as a flat table of its own.

All functions take listings. They aggregate inside every task before the shuffle, so an agency with a third
of all listings costs no more than anybody else. Means skip nulls, and null names form one writer.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, isnotnull

from bylines.functions import (
    ColumnOrName,
    as_count,
    iso_weekday,
    utc_date,
    weekday_name,
)
from bylines.operators.ranking import top_n_per_group

DEFAULT_LAST_TEXTS = 5


def article_count() -> Column:
    """The aggregate ``articles``: how many listings a group has."""
    return as_count(count("*")).alias("articles")


def mean_words() -> Column:
    """The aggregate ``avg_words``."""
    return avg("words").alias("avg_words")


def mean_sources() -> Column:
    """The aggregate ``avg_sources``."""
    return avg("sources").alias("avg_sources")


def mean_sentiment() -> Column:
    """The aggregate ``avg_sentiment``."""
    return avg("sentimens").alias("avg_sentiment")


def count_articles(listings: DataFrame) -> DataFrame:
    """How many articles list each writer."""
    return listings.groupBy("author").agg(article_count())


def average_words(listings: DataFrame) -> DataFrame:
    """Each writer's mean article length in words."""
    return listings.groupBy("author").agg(mean_words())


def average_sources(listings: DataFrame) -> DataFrame:
    """Each writer's mean number of links per article."""
    return listings.groupBy("author").agg(mean_sources())


def compute_summary_metrics(listings: DataFrame, *groups: ColumnOrName) -> DataFrame:
    """The count and all three means in one pass, for each writer overall or within ``groups``."""
    return listings.groupBy(*groups, "author").agg(
        article_count(), mean_words(), mean_sources(), mean_sentiment()
    )


def count_by_weekday(listings: DataFrame) -> DataFrame:
    """Each writer's articles per UTC weekday. Articles without a time are left out."""
    return _aggregate_by_weekday(listings, article_count())


def sentiment_by_weekday(listings: DataFrame) -> DataFrame:
    """Each writer's mean sentiment per UTC weekday. Articles without a time are left out."""
    return _aggregate_by_weekday(listings, mean_sentiment())


def count_by_department(listings: DataFrame) -> DataFrame:
    """Each writer's articles per department; a department named twice counts twice."""
    return _group_by_department(listings).agg(article_count())


def sentiment_by_department(listings: DataFrame) -> DataFrame:
    """Each writer's mean sentiment per department; a department named twice weighs twice."""
    return _group_by_department(listings).agg(mean_sentiment())


def count_by_site(listings: DataFrame) -> DataFrame:
    """Each writer's articles per news site, as a double like in the profile's map."""
    return listings.groupBy("author", "news_site").agg(
        count("*").cast("double").alias("articles")
    )


def last_texts(listings: DataFrame, last_n: int = DEFAULT_LAST_TEXTS) -> DataFrame:
    """UTC date and length of each writer's last articles by time, then id; position 1 is the oldest kept."""
    timed = listings.filter(isnotnull("time")).select("author", "time", "_id", "words")
    latest = top_n_per_group(
        timed, ["author"], [desc("time"), desc("_id")], last_n, spread_by="_id"
    )
    position = F.max("place").over(Window.partitionBy("author")) - col("place") + 1
    return latest.select(
        "author",
        position.alias("position"),
        utc_date("time").cast("string").alias("date"),
        "words",
    )


def join_metrics(*tables: DataFrame, key: str = "author") -> DataFrame:
    """Put tables with one row per writer side by side, keeping the named writers that all of them have."""
    return reduce(lambda joined, table: joined.join(table, key), tables)


def _aggregate_by_weekday(listings: DataFrame, measure: Column) -> DataFrame:
    timed = listings.filter(isnotnull("time"))
    days = timed.groupBy("author", iso_weekday("time").alias("day_number")).agg(measure)
    return days.select(
        "author",
        "day_number",
        weekday_name(col("day_number")).alias("day"),
        days.columns[-1],
    )


def _group_by_department(listings: DataFrame) -> GroupedData:
    return listings.withColumn("department", explode("department")).groupBy(
        "author", "department"
    )
