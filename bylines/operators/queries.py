"""Query entry points that run the metrics and scoring rules on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bylines.functions import as_count
from bylines.operators import metrics, scoring
from bylines.operators.listings import build_contributions, listings
from bylines.operators.profile import build_profiles
from bylines.sources.readers import load_articles, load_table
from bylines.workspace import Workspace


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings(load_articles(spark, data_dir))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every author's full profile as a single lazy plan, without writing anything."""
    return build_profiles(load_articles(spark, data_dir))


def article_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per article and byline element, with time, weekday, word count and source count."""
    return build_contributions(load_articles(spark, data_dir))


def articles_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per author."""
    return metrics.count_articles(_load_listings(spark, data_dir))


def avg_words_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's mean word count per article."""
    return metrics.average_words(_load_listings(spark, data_dir))


def avg_sources_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's mean number of cited sources per article."""
    return metrics.average_sources(_load_listings(spark, data_dir))


def articles_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per author and weekday."""
    return metrics.count_by_weekday(_load_listings(spark, data_dir))


def articles_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per author and department."""
    return metrics.count_by_department(_load_listings(spark, data_dir))


def articles_per_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per author and news site."""
    return metrics.count_by_site(_load_listings(spark, data_dir))


def sentiment_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment per author and department."""
    return metrics.sentiment_by_department(_load_listings(spark, data_dir))


def sentiment_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment per author and weekday."""
    return metrics.sentiment_by_weekday(_load_listings(spark, data_dir))


def last_texts_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and word count of each author's five latest articles."""
    return metrics.last_texts(_load_listings(spark, data_dir))


def trust_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's trust score, including its inputs and the score after each rule."""
    return scoring.trust_scores(load_articles(spark, data_dir)).withColumn(
        "articles", as_count("articles")
    )


def adjust_scores_by_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source rule to the ``start_scores`` table instead of the default score."""
    totals = scoring.compute_author_totals(_load_listings(spark, data_dir))
    return scoring.adjust_by_sources(
        load_table(spark, data_dir, "start_scores"), totals
    )


def adjust_scores_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the volume rule to the ``start_scores`` table instead of the default score."""
    totals = scoring.compute_author_totals(_load_listings(spark, data_dir))
    adjusted = scoring.adjust_by_volume(
        load_table(spark, data_dir, "start_scores"), totals
    )
    return adjusted.withColumn("articles", as_count("articles"))


def author_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat table of each non-null author's count, means and trust score, for spreadsheets and dashboards."""
    summary = Workspace(spark, "scorecards").keep(
        metrics.compute_summary_metrics(_load_listings(spark, data_dir))
    )
    source_adjusted = scoring.adjust_by_sources(
        scoring.default_scores(summary), summary
    )
    return metrics.join_metrics(
        summary,
        scoring.adjust_by_volume(source_adjusted, summary).select("author", "score"),
    )
