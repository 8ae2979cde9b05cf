"""Run the streaming jobs to completion by replaying the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bylines.operators.scoring import trust_scores
from bylines.sources.readers import load_articles, table_path
from bylines.sources.schema import ARTICLE_SCHEMA, CHANGE_SCHEMA, DUMP_SCHEMA
from bylines.state.stores import MetricStore, ProfileStore
from bylines.streaming import alerts, ingest, profiles, windows
from bylines.streaming.runner import replay
from bylines.workspace import Workspace

_SCHEMAS = {
    "articles": ARTICLE_SCHEMA,
    "article_changes": CHANGE_SCHEMA,
    "article_dump": DUMP_SCHEMA,
}


def _replay_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str] = ("*",)
) -> tuple[DataFrame, str]:
    """Return a stream that replays a table, and a new working directory for the job that reads it."""
    stream = replay(
        spark, table_path(data_dir, table_name), _SCHEMAS[table_name], columns
    )
    return stream, Workspace(spark, "stream").path("job")


def stream_author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full author profiles from the article stream, upserting them in each micro-batch."""
    articles, folder = _replay_as_stream(spark, data_dir, "articles")
    profiles.start_profiles(articles, folder).awaitTermination()
    return ProfileStore(spark, folder).read()


def stream_change_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author metrics from the change feed, applying retractions for updates and deletes."""
    changes, folder = _replay_as_stream(spark, data_dir, "article_changes")
    profiles.start_change_metrics(
        changes, load_articles(spark, data_dir), folder
    ).awaitTermination()
    return MetricStore(spark, folder).read()


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files, quarantining invalid lines, and return a summary per file."""
    lines, folder = _replay_as_stream(spark, data_dir, "article_dump")
    ingest.start_ingest(lines, folder).awaitTermination()
    return ingest.summarize_ingested_files(spark, folder)


def stream_daily_department_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily article counts and average sentiment per department, including late-arriving articles."""
    articles, folder = _replay_as_stream(
        spark, data_dir, "articles", windows.DEPARTMENT_COLUMNS
    )
    windows.start_department_days(articles, folder).awaitTermination()
    return windows.get_department_days_table(spark, folder).read()


def stream_sliding_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's article count and source metrics over four-week windows that slide weekly."""
    articles, folder = _replay_as_stream(
        spark, data_dir, "articles", windows.ACTIVITY_COLUMNS
    )
    windows.start_activity_periods(articles, folder).awaitTermination()
    return windows.get_activity_periods_table(spark, folder).read()


def stream_author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of articles by one author with gaps of at most an hour, typical of automated feeds."""
    articles, folder = _replay_as_stream(
        spark, data_dir, "articles", windows.BURST_COLUMNS
    )
    windows.start_bursts(articles, folder).awaitTermination()
    return windows.read_bursts(spark, folder)


def stream_low_trust_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each low-scoring or unknown author of a newly inserted article."""
    changes, folder = _replay_as_stream(
        spark, data_dir, "article_changes", alerts.CHANGE_COLUMNS
    )
    alerts.start_alerts(
        changes, trust_scores(load_articles(spark, data_dir)), folder
    ).awaitTermination()
    return alerts.get_alerts_table(spark, folder).read()
