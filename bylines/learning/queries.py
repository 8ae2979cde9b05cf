"""Entry points that train and apply each model on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bylines.learning import gaps, identity, labels, sentiment, topics, writers
from bylines.operators.listings import explode_byline
from bylines.operators.profile import build_profiles_from_listings
from bylines.sources.readers import load_articles, load_table

# Models train on data from before this UTC date; the rest is held out for evaluation.
TRAINING_CUTOFF = date(2024, 10, 1)


def department_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary department of each unlabelled or held-out article."""
    return labels.predict_departments(load_articles(spark, data_dir), TRAINING_CUTOFF)


def byline_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the author of articles without a byline and of regular authors' held-out articles."""
    return labels.attribute_bylines(load_articles(spark, data_dir), TRAINING_CUTOFF)


def sentiment_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of each unlabelled or held-out article."""
    return sentiment.predict_sentiment(load_articles(spark, data_dir), TRAINING_CUTOFF)


def completed_author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full author profiles after imputing missing departments and sentiment."""
    return build_profiles_from_listings(
        explode_byline(gaps.impute_digests(load_articles(spark, data_dir)))
    )


def learned_trust_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trust scores with a model trained on ``trust_reviews`` instead of the fixed penalties."""
    reviews = load_table(spark, data_dir, "trust_reviews")
    return writers.predict_trust_scores(
        load_articles(spark, data_dir), reviews, TRAINING_CUTOFF
    )


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into five segments by volume, sourcing and sentiment."""
    return writers.segment_authors(load_articles(spark, data_dir))


def author_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's distribution over twenty topics learnt from article lemmas."""
    return topics.compute_topic_mix(load_articles(spark, data_dir))


def byline_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling to its canonical author, with that author's merged article count, sourcing and trust score."""
    articles = load_articles(spark, data_dir)
    return identity.compute_merged_scores(
        articles, identity.resolve_identities(articles)
    )


def united_author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full author profiles, merging all spelling variants of each author."""
    articles = load_articles(spark, data_dir)
    return identity.build_merged_profiles(
        articles, identity.resolve_identities(articles)
    )
