"""Predict article sentiment from text, using a polarity lexicon learnt from labelled articles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode_outer,
    expr,
    isnotnull,
    regr_avgx,
    regr_slope,
    sqrt,
    stddev_pop,
    when,
)

from bylines.learning.features import (
    content_words,
    crawled_before,
    ensure_min_parallelism,
)
from bylines.operators.skew import Lookup, is_hot_key
from bylines.workspace import Workspace

# A word gets a polarity if its articles' mean sentiment is over this many standard errors from the global mean.
MIN_SIGNIFICANCE = 3.5
# Neutral pseudo-counts (articles per word, words per article) that shrink estimates from small samples.
_SMOOTHING_ARTICLES = 5
_SMOOTHING_WORDS = 20


def predict_sentiment(articles: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled articles crawled before ``cutoff`` and return a ``predicted`` sentiment for all others.

    An article's *signal* is the mean polarity of its words. A linear regression fitted on the training
    articles maps the signal to a sentiment.
    """
    workspace = Workspace(articles.sparkSession, "sentiment")
    is_training = crawled_before(cutoff) & isnotnull("sentimens")
    target = when(is_training & (F.abs("sentimens") < float("inf")), col("sentimens"))
    with_target = articles.withColumns({"training": is_training, "target": target})
    mean, stddev = (
        value or 0.0
        for value in with_target.agg(avg("target"), stddev_pop("target")).first()
    )

    article_cols = ("_id", "sentimens", "training", "target")
    df = ensure_min_parallelism(with_target).select(
        *article_cols, content_words().alias("words")
    )
    lexicon = Lookup(
        workspace,
        _build_polarity_lexicon(df.filter("target IS NOT NULL"), mean, stddev),
        "word",
        "articles",
    )

    words = lexicon.attach(
        df.withColumn("word", explode_outer("words")),
        "polarity",
        spread_by="_id",
        how="left",
    )
    signal = expr(
        f"coalesce(sum(polarity), 0) / (count(word) + {_SMOOTHING_WORDS}) AS signal"
    )
    signals, regression = workspace.keep_measured(
        words.groupBy(*article_cols).agg(signal),
        slope=regr_slope("target", "signal"),
        centre=regr_avgx("target", "signal"),
    )
    predicted = (col("signal") - (regression["centre"] or 0.0)) * (
        regression["slope"] or 0.0
    ) + mean
    return signals.filter("NOT training").select(
        "_id", "sentimens", predicted.alias("predicted")
    )


def _build_polarity_lexicon(
    examples: DataFrame, mean: float, stddev: float
) -> DataFrame:
    """Return the words significantly associated with higher or lower sentiment, with their ``polarity``.

    Very frequent neutral words are included with a null polarity, so that the join salts them as hot keys.
    """
    occurrences = examples.select(
        explode_outer(array_distinct("words")).alias("word"), "target"
    )
    word_stats = occurrences.groupBy("word").agg(
        F.sum(col("target") - mean).alias("lean"),
        (count("*") + _SMOOTHING_ARTICLES).alias("articles"),
    )
    is_significant = F.abs("lean") / sqrt("articles") > MIN_SIGNIFICANCE * stddev
    polarity = when(is_significant, col("lean") / col("articles"))
    return word_stats.filter(is_significant | is_hot_key("articles")).select(
        "word", "articles", polarity.alias("polarity")
    )
