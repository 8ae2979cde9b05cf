"""Writer metrics in which an article counts once, though it was stored several times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from bylines.functions import as_count
from bylines.operators.listings import per_listing
from bylines.operators.metrics import article_count, mean_sentiment, mean_sources
from bylines.operators.scoring import score_writers, writer_totals
from bylines.operators.versions import latest_crawls, with_archive
from bylines.workspace import Workspace


def metrics_across_collections(articles: DataFrame, archive: DataFrame) -> DataFrame:
    """Each named writer's metrics over the current collection and what only the archive has."""
    named = per_listing(with_archive(articles, archive)).filter("author IS NOT NULL")
    return named.groupBy("author").agg(
        article_count(),
        as_count(count_if("archived")).alias("from_archive"),
        mean_sources(),
        mean_sentiment(),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def scores_without_recrawls(articles: DataFrame) -> DataFrame:
    """Each named writer's count, sourcing and score when only the latest crawl of a page counts."""
    # Scoring reads the totals twice, and choosing the crawls is too costly to repeat.
    totals = Workspace(articles.sparkSession, "recrawls").keep(
        writer_totals(per_listing(latest_crawls(articles)))
    )
    named = score_writers(totals).filter("author IS NOT NULL")
    return named.select(
        "author", as_count("articles").alias("articles"), "avg_sources", "score"
    )
