"""Figures for whole sites and departments, as yardsticks for single writers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping,
    lit,
    unix_micros,
)

from bylines.functions import distinct_values, iso_weekday
from bylines.operators.listings import digests, per_signature
from bylines.operators.quantiles import MIDDLE_RANKS, cell_of, values_at_ranks
from bylines.operators.skew import join_on
from bylines.workspace import Workspace

_MICROS_PER_SECOND = 1e6
# About 51 days, then 2 seconds: no step of the median search sees more than a few million cells.
_DELAY_CELL_MICROS = (2**42, 2**21)


def crawl_delays(articles: DataFrame) -> DataFrame:
    """Per site: how often crawl time stands in for publication time, and how far apart the two are."""
    timed = articles.withColumn(
        "delay", unix_micros("crawl_time") - unix_micros("published_time")
    )
    cells = timed.groupBy(
        "news_site", expr(cell_of("delay", _DELAY_CELL_MICROS[0])).alias("cell")
    ).agg(
        count("*").alias("articles"),
        expr(
            "count_if(published_time IS NULL AND crawl_time IS NOT NULL) AS fallbacks"
        ),
        expr("count_if(published_time IS NULL AND crawl_time IS NULL) AS timeless"),
        count_if(iso_weekday("published_time") != iso_weekday("crawl_time")).alias(
            "other_weekday"
        ),
        F.max("delay").alias("longest"),
    )
    cells = Workspace(articles.sparkSession, "delays").keep(cells)
    sums = (
        F.sum(name).alias(name)
        for name in ("articles", "fallbacks", "timeless", "other_weekday")
    )
    counts = cells.groupBy("news_site").agg(*sums, F.max("longest").alias("longest"))
    histogram = cells.filter("cell IS NOT NULL").selectExpr(
        "news_site", "cell", "articles AS count"
    )
    middles = values_at_ranks(
        timed, "news_site", "delay", MIDDLE_RANKS, _DELAY_CELL_MICROS, "_id", histogram
    )
    return join_on(counts, middles, "news_site", how="left").select(
        *counts.columns[:-1],
        ((col("below") + col("above")) / (2 * _MICROS_PER_SECOND)).alias(
            "median_delay"
        ),
        (col("longest") / _MICROS_PER_SECOND).alias("max_delay"),
    )


def totals_by_site_and_department(articles: DataFrame) -> DataFrame:
    """Articles, writers and means for sites, departments, their combinations and the whole collection.

    Every article is filed under its distinct departments and once under null, which stands for "any".
    The levels without a site are then rolled up from those few cells, not from the articles.
    """
    scopes = concat(array(lit(None)), distinct_values("department"))
    filed = digests(articles).withColumn("department", explode(scopes))
    cell = ("news_site", "department")
    means = {
        "avg_words": "words",
        "avg_sources": "sources",
        "avg_sentiment": "sentimens",
    }
    sums = filed.groupBy(*cell).agg(
        count("*").alias("articles"),
        *(F.sum(value).alias(f"{value}_sum") for value in means.values()),
        *(count(value).alias(f"{value}_count") for value in means.values()),
    )
    names = per_signature(filed).select(*cell, "author").distinct()

    levels = sums.unionByName(names, allowMissingColumns=True).groupingSets(
        [cell, ["department"]], *cell
    )
    totals = levels.agg(
        grouping("news_site").alias("any_site"),
        F.sum("articles").alias("articles"),
        count_distinct("author").alias("writers"),
        *(
            expr(f"try_divide(sum({value}_sum), sum({value}_count)) AS {name}")
            for name, value in means.items()
        ),
    )
    level = """if(any_site = 1, if(department IS NULL, 'all', 'department'),
                                if(department IS NULL, 'site', 'site_department')) AS level"""
    return totals.selectExpr(level, *cell, "articles", "writers", *means)
