"""The trust score: everybody starts fully trusted, then sourcing and volume move the score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnan, least, lit, when

from bylines.functions import ColumnOrName, as_column
from bylines.operators.listings import digests, per_listing
from bylines.operators.metrics import mean_sources
from bylines.operators.skew import join_on

# The score's range; a writer starts at the top.
MIN_SCORE = 0.0
MAX_SCORE = 100.0
# Source rule: points lost by writers whose mean number of sources is under each limit.
FEW_SOURCES, FEW_SOURCES_PENALTY = 1, 30
SOME_SOURCES, SOME_SOURCES_PENALTY = 2, 15
# Volume rule: points lost or gained, and the count up to which writers do not shape the threshold.
VOLUME_STEP = 10
OCCASIONAL_ARTICLES = 10


def source_penalty(
    avg_sources: ColumnOrName,
    few: Column | float = FEW_SOURCES,
    some: Column | float = SOME_SOURCES,
) -> Column:
    """The points that thin sourcing costs."""
    avg_sources = as_column(avg_sources)
    thin = when(avg_sources < few, FEW_SOURCES_PENALTY).when(
        avg_sources < some, SOME_SOURCES_PENALTY
    )
    return thin.otherwise(0)


def volume_rule(
    score: ColumnOrName, articles: ColumnOrName, threshold: ColumnOrName
) -> Column:
    """Lower the score under the threshold and raise it above. A null threshold changes nothing.

    The floor holds only on the way down and the cap only on the way up.
    """
    score, articles, threshold = map(as_column, (score, articles, threshold))
    return (
        when(score.isNull() | isnan(score), score)
        .when(articles < threshold, greatest(score - VOLUME_STEP, lit(MIN_SCORE)))
        .when(articles > threshold, least(score + VOLUME_STEP, lit(MAX_SCORE)))
        .otherwise(score)
    )


def trust_score(avg_sources: str = "avg_sources") -> Column:
    """Both rules applied to the default score, for rows that also have ``articles`` and ``threshold``."""
    return volume_rule(MAX_SCORE - source_penalty(avg_sources), "articles", "threshold")


def volume_thresholds(counts: DataFrame, *groups: str) -> DataFrame:
    """Each group's number of ``writers`` and its ``threshold``, from one ``articles`` count per writer.

    The threshold of the volume rule is the mean count of the regular writers: neither occasional ones nor
    those tied at the maximum, which is usually an agency. It is null if nobody is left.
    """
    histogram = counts.groupBy(*groups, "articles").agg(count("*").alias("writers"))
    return histogram.groupBy(*groups).agg(
        histogram_threshold(), F.sum("writers").alias("writers")
    )


def histogram_threshold() -> Column:
    """The aggregate ``threshold``, over rows that give the number of ``writers`` with each ``articles`` count.

    In this form, one aggregate can find the maximum and take its writers out again.
    """
    regulars = f"if(articles > {OCCASIONAL_ARTICLES}, writers, 0)"
    at_maximum = f"max_by({regulars}, articles)"
    total = f"sum(articles * {regulars}) - max(articles) * {at_maximum}"
    return expr(f"try_divide({total}, sum({regulars}) - {at_maximum}) AS threshold")


def with_threshold(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the ``threshold`` of all writers' ``counts`` to every row, as a scalar subquery."""
    return rows.withColumn(
        "threshold", volume_thresholds(counts).select("threshold").scalar()
    )


def writer_totals(listings: DataFrame, *groups: str) -> DataFrame:
    """What the score depends on: ``articles`` and ``avg_sources`` per group and writer."""
    return listings.groupBy(*groups, "author").agg(
        count("*").alias("articles"), mean_sources()
    )


def score_writers(totals: DataFrame) -> DataFrame:
    """Add ``after_sources``, ``threshold`` and the final ``score`` to the totals of all writers."""
    sourced = totals.withColumn(
        "after_sources", MAX_SCORE - source_penalty("avg_sources")
    )
    return with_threshold(sourced, totals).withColumn("score", trust_score())


def trust_scores(articles: DataFrame) -> DataFrame:
    """Every writer's score with its inputs and stages. Only the bylines and the links are read."""
    return score_writers(writer_totals(per_listing(digests(articles))))


def default_scores(writers: DataFrame) -> DataFrame:
    """The starting score for every row's ``author``."""
    return writers.select("author", lit(MAX_SCORE).alias("score"))


def adjust_by_sources(scores: DataFrame, sources: DataFrame) -> DataFrame:
    """Apply the source rule, without a floor, to any (``author``, ``score``) pairs.

    ``sources`` has ``avg_sources`` per writer. The score that came in is kept as ``start_score``.
    """
    paired = _pair_up(scores, sources.select("author", "avg_sources"))
    return paired.withColumn(
        "score", col("start_score") - source_penalty("avg_sources")
    )


def adjust_by_volume(scores: DataFrame, counts: DataFrame) -> DataFrame:
    """Apply the volume rule to any (``author``, ``score``) pairs.

    ``counts`` has ``articles`` for all writers, scored or not. The score that came in is kept as
    ``start_score``.
    """
    paired = with_threshold(
        _pair_up(scores, counts.select("author", "articles")), counts
    )
    return paired.withColumn(
        "score", volume_rule("start_score", "articles", "threshold")
    )


def _pair_up(scores: DataFrame, metric: DataFrame) -> DataFrame:
    """Each distinct pair with its writer's metric; names that only one side has are dropped."""
    pairs = scores.select("author", col("score").alias("start_score")).distinct()
    return join_on(pairs, metric, "author")
