"""Report entry points that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bylines.reports import (
    activity,
    audits,
    content,
    overlaps,
    similarity,
    sites,
    sketches,
    spellings,
    tone,
    trust,
)
from bylines.sources.readers import load_articles, load_table
from bylines.sources.schema import DOCUMENTED_INPUT, as_articles
from bylines.workspace import Workspace


def trust_score_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trust scores separately for each news site."""
    return trust.scores_per_site(load_articles(spark, data_dir))


def trust_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's trust score as of the end of every month."""
    return trust.score_history(load_articles(spark, data_dir))


def relative_source_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source scoring rule with thresholds derived from the data."""
    return trust.relative_source_scores(load_articles(spark, data_dir))


def outside_source_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source scoring rule, excluding same-site links, duplicate hosts and invalid URLs."""
    return trust.outside_source_scores(load_articles(spark, data_dir))


def article_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trust scores of each article's authors for display alongside the article."""
    return trust.article_scores(load_articles(spark, data_dir))


def site_trust_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each site's listings by author trust score."""
    return trust.score_distribution_per_site(load_articles(spark, data_dir))


def score_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors whose trust score changes after applying ``article_changes``."""
    return trust.score_changes(
        load_articles(spark, data_dir), load_table(spark, data_dir, "article_changes")
    )


def trust_score_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean author approval rate in ``trust_reviews`` for each trust score."""
    return audits.approval_by_score(
        load_articles(spark, data_dir), load_table(spark, data_dir, "trust_reviews")
    )


def author_self_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each author's links that cite their own articles."""
    return audits.self_citations(load_articles(spark, data_dir))


def author_metrics_across_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author metrics over the deduplicated union of ``articles`` and ``archive_articles``."""
    archive = as_articles(
        load_table(spark, data_dir, "archive_articles"), DOCUMENTED_INPUT
    )
    return overlaps.metrics_across_collections(load_articles(spark, data_dir), archive)


def author_metrics_without_recrawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article counts and trust scores after deduplicating repeated crawls of each page."""
    return overlaps.scores_without_recrawls(load_articles(spark, data_dir))


def byline_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author name variants that differ only in case, whitespace or Unicode normalization form."""
    return spellings.spelling_variants(load_articles(spark, data_dir))


def crawl_delay_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely crawl time approximates publication time on each site."""
    return sites.crawl_delays(load_articles(spark, data_dir))


def site_department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the profile metrics by site, by department, by both, and over the whole collection."""
    return sites.totals_by_site_and_department(load_articles(spark, data_dir))


def author_sentiment_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each author's mean sentiment in a department with that of the department's other articles."""
    return tone.sentiment_bias(load_articles(spark, data_dir))


def author_entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's mean sentiment for the named entities they cover repeatedly."""
    return tone.entity_sentiment(load_articles(spark, data_dir))


def author_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's article count, mean sources and mean sentiment over a rolling 28-day window."""
    return activity.rolling_activity(load_articles(spark, data_dir))


def author_publishing_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's active days, longest streak and longest gap."""
    return activity.publishing_cadence(load_articles(spark, data_dir))


def author_site_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which an author's primary news site changes."""
    return activity.site_moves(load_articles(spark, data_dir))


def unusual_article_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles whose word count is an outlier for their author."""
    return content.find_length_outliers(load_articles(spark, data_dir))


def author_signature_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top five keywords by TF-IDF."""
    return content.signature_keywords(load_articles(spark, data_dir))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sources each author has cited, using stored monthly sketches."""
    target = Workspace(spark, "sources").path("summaries")
    return sketches.distinct_sources(
        sketches.write_source_sketches(load_articles(spark, data_dir), target)
    )


def approx_word_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of article word count for each author."""
    return sketches.word_quantiles(load_articles(spark, data_dir))


def approx_dominant_bylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter bylines, mostly agencies, that each account for at least 0.5% of all listings."""
    return sketches.dominant_bylines(load_articles(spark, data_dir))


def similar_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each author, find the five most similar authors by the named entities they cover."""
    return similarity.similar_writers(load_articles(spark, data_dir))
