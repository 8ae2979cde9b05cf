"""Reports on author publishing activity over time and across sites.

All windows run over pre-aggregated days or months, so partition size is bounded by the date range
rather than by an author's article count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, lag, row_number, unix_date

from bylines.functions import utc_date, utc_month
from bylines.operators.listings import listings


def _dated_listings(articles: DataFrame) -> DataFrame:
    return listings(articles).filter("author IS NOT NULL AND time IS NOT NULL")


def rolling_activity(articles: DataFrame, window_days: int = 28) -> DataFrame:
    """Return article count, mean sources and mean sentiment over the last ``window_days``, per author and active day."""
    daily_totals = (
        _dated_listings(articles)
        .groupBy("author", utc_date("time").alias("day"))
        .agg(
            count("*").alias("articles"),
            F.sum("sources").alias("sources"),
            F.sum("sentimens").alias("tone"),
            count("sentimens").alias("rated"),
        )
    )
    rolling_window = (
        Window.partitionBy("author")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_totals = daily_totals.withColumns(
        {
            f"all_{name}": F.sum(name).over(rolling_window)
            for name in ("articles", "sources", "tone", "rated")
        }
    )
    return rolling_totals.selectExpr(
        "author",
        "day",
        "articles",
        f"all_articles AS articles_{window_days}d",
        f"all_sources / all_articles AS avg_sources_{window_days}d",
        f"try_divide(all_tone, all_rated) AS avg_sentiment_{window_days}d",
    )


def publishing_cadence(articles: DataFrame) -> DataFrame:
    """Return each author's publishing cadence: active days, longest streak and longest gap."""
    active_days = (
        _dated_listings(articles)
        .select("author", utc_date("time").alias("day"))
        .distinct()
    )
    author_window = Window.partitionBy("author").orderBy("day")
    with_streak_ids = active_days.withColumns(
        {
            # Gaps and islands: date minus row number is constant within a run of consecutive days.
            "streak": unix_date("day") - row_number().over(author_window),
            "pause": datediff("day", lag("day").over(author_window)) - 1,
        }
    )
    streaks = with_streak_ids.groupBy("author", "streak").agg(
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        count("*").alias("days"),
        F.max("pause").alias("pause"),
    )
    return streaks.groupBy("author").agg(
        F.min("first").alias("first_day"),
        F.max("last").alias("last_day"),
        F.sum("days").cast("int").alias("active_days"),
        F.max("days").cast("int").alias("longest_streak"),
        F.max("pause").alias("longest_pause"),
    )


def site_moves(articles: DataFrame) -> DataFrame:
    """Return the months in which an author's primary site differs from that of their previous active month."""
    site_listings = _dated_listings(articles).filter("news_site IS NOT NULL")
    site_counts = site_listings.groupBy(
        "author", utc_month("time").alias("month"), "news_site"
    ).count()
    # Repartition by author so the primary site aggregation and the lag window share one shuffle.
    primary_sites = (
        site_counts.repartition("author")
        .groupBy("author", "month")
        .agg(expr("min(struct(-count, news_site)).news_site AS to_site"))
    )
    author_window = Window.partitionBy("author").orderBy("month")
    return primary_sites.select(
        "author",
        "month",
        lag("month").over(author_window).alias("previous_month"),
        lag("to_site").over(author_window).alias("from_site"),
        "to_site",
    ).filter("from_site <> to_site")
