"""Event-time metrics maintained by Spark's stateful aggregation and updated when late articles arrive.

The state has one row per group and is stored in RocksDB unless the session configures another state store.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, lag, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from bylines.functions import article_time, list_size, utc_date
from bylines.operators.listings import explode_byline, explode_distinct_authors
from bylines.operators.metrics import mean_sentiment, mean_sources
from bylines.operators.scoring import source_penalty
from bylines.sources.schema import BYLINE_COLUMN, TIME_COLUMNS
from bylines.sources.tables import KeyedTable
from bylines.streaming.runner import start_upserts

# The article columns that each job reads.
DEPARTMENT_COLUMNS = (*TIME_COLUMNS, "department", "sentimens")
ACTIVITY_COLUMNS = (*TIME_COLUMNS, BYLINE_COLUMN, "links")
BURST_COLUMNS = (*TIME_COLUMNS, BYLINE_COLUMN)

BURST_GAP_MINUTES = 60
_MICROS_PER_MINUTE = 60_000_000


def get_department_days_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_department_days`` under ``folder``."""
    return KeyedTable(spark, f"{folder}/days", ["day", "department"])


def start_department_days(
    articles: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the article count and mean sentiment per department and UTC day."""
    dated_df = articles.withColumn("day", utc_date(article_time())).filter(
        "day IS NOT NULL"
    )
    exploded_df = dated_df.withColumn("department", explode("department"))
    daily_df = exploded_df.groupBy("day", "department").agg(
        count("*").alias("articles"), mean_sentiment()
    )
    return start_upserts(
        daily_df,
        folder,
        get_department_days_table(articles.sparkSession, folder),
        every,
    )


def get_activity_periods_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_activity_periods`` under ``folder``."""
    return KeyedTable(spark, f"{folder}/periods", ["author", "period_start"])


def start_activity_periods(
    articles: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the article count and sourcing metrics per author and sliding window.

    Windows are four weeks long and start every Monday (UTC).
    """
    # Windows align to the Unix epoch, a Thursday, so offset them by four days to start on Monday.
    period_window = window("time", "28 days", "7 days", startTime="4 days")
    listings_df = explode_byline(
        articles.withColumns({"time": article_time(), "sources": list_size("links")})
    )
    periods_df = (
        listings_df.filter("author IS NOT NULL")
        .groupBy("author", period_window)
        .agg(count("*").alias("articles"), mean_sources())
        .selectExpr("author", "window.start AS period_start", "articles", "avg_sources")
        .withColumn("penalty", source_penalty("avg_sources"))
    )
    return start_upserts(
        periods_df,
        folder,
        get_activity_periods_table(articles.sparkSession, folder),
        every,
    )


def start_bursts(
    articles: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts partial aggregates for bursts: articles an author published in quick succession.

    Articles are grouped into tumbling windows (slots) as long as the maximum gap within a burst. All articles
    in a slot therefore belong to one burst, and only their first time, last time and count are needed. Unlike
    a session window, this aggregates before the shuffle and needs no watermark, so a late article can still
    merge two bursts.
    """
    slots_df = (
        explode_distinct_authors(articles.withColumn("time", article_time()))
        .groupBy("author", window("time", f"{BURST_GAP_MINUTES} minutes"))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("articles"),
        )
        .selectExpr(
            "author", "window.start AS slot", "first_time", "last_time", "articles"
        )
    )
    return start_upserts(slots_df, folder, _slots(articles.sparkSession, folder), every)


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all bursts with at least two articles so far, including those still open.

    Each author's window partition has at most one row per time slot, regardless of article volume.
    """
    author_window = Window.partitionBy("author").orderBy("slot")
    gap_micros = unix_micros("first_time") - unix_micros(
        lag("last_time").over(author_window)
    )
    slots_df = (
        _slots(spark, folder)
        .read()
        .withColumn("opens", gap_micros > BURST_GAP_MINUTES * _MICROS_PER_MINUTE)
    )
    sessionized_df = slots_df.withColumn("burst", count_if("opens").over(author_window))
    bursts_df = sessionized_df.groupBy("author", "burst").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("articles").alias("articles"),
    )
    return bursts_df.filter("articles >= 2").drop("burst")


def _slots(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/slots", ["author", "slot"])
