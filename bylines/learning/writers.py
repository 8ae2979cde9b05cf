"""Models over the per-writer metrics: a trust score tuned on verdicts, and types of writers."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    isnotnull,
    lit,
    stddev_pop,
)

from bylines.errors import ConvergenceError
from bylines.functions import utc_instant
from bylines.learning.clustering import SAFETY_LIMIT, fit_kmeans
from bylines.operators.listings import listings
from bylines.operators.metrics import key_figures
from bylines.workspace import Workspace

_VOLUME = "ln(articles)"
_SOURCING = "log1p(avg_sources)"
_LENGTH = "log1p(coalesce(avg_words, 0))"
# A missing or non-finite mean counts as neutral.
_TONE = "if(abs(avg_sentiment) < double('Infinity'), avg_sentiment, 0)"


def _writer_metrics(articles: DataFrame) -> DataFrame:
    return key_figures(listings(articles).filter("author IS NOT NULL"))


def learn_trust(articles: DataFrame, reviews: DataFrame, cutoff: date) -> DataFrame:
    """Each named writer's ``trust``: their percent chance of a favourable review, given their metrics.

    A logistic regression learns it from the decided reviews before ``cutoff``. Those are counted per writer
    and verdict first, so a much-reviewed agency is two weighted rows.
    """
    workspace = Workspace(articles.sparkSession, "trust")
    features = [expr(value) for value in (_VOLUME, _SOURCING, _LENGTH, f"abs({_TONE})")]
    writers = workspace.keep(_writer_metrics(articles))

    decided = reviews.filter(
        isnotnull("trusted") & (col("reviewed_at") < utc_instant(cutoff))
    )
    verdicts = decided.groupBy(
        "author", col("trusted").cast("double").alias("label")
    ).count()
    vector = array_to_vector(array(*features)).alias("features")
    examples, seen = workspace.keep_measured(
        verdicts.join(writers, "author").select(vector, "label", "count"),
        reviews=expr("coalesce(sum(count), 0)"),
        favourable=expr("coalesce(sum(count * label), 0)"),
    )
    if not 0 < seen["favourable"] < seen["reviews"]:
        # Without both verdicts, nothing tells writers apart.
        chance = (seen["favourable"] + 1) / (seen["reviews"] + 2)
        return writers.select("author", "articles", lit(100 * chance).alias("trust"))

    model = LogisticRegression(
        weightCol="count", regParam=0.01, tol=1e-4, maxIter=SAFETY_LIMIT
    ).fit(examples)
    if model.summary.totalIterations >= SAFETY_LIMIT:
        raise ConvergenceError(
            f"the regression did not settle in {SAFETY_LIMIT} passes"
        )
    log_odds = model.intercept + sum(
        value * float(weight) for value, weight in zip(features, model.coefficients)
    )
    return writers.select(
        "author", "articles", (100 / (1 + exp(-log_odds))).alias("trust")
    )


def segment_writers(articles: DataFrame, segments: int = 5, seed: int = 7) -> DataFrame:
    """Group the writers who have a sentiment into types, by k-means on volume, sourcing and tone.

    Each of the three is scaled to variance 1 first, so that they weigh the same; a constant one is left out.
    """
    axes = {"volume": expr(_VOLUME), "sourcing": expr(_SOURCING), "tone": expr(_TONE)}
    writers, spreads = Workspace(articles.sparkSession, "segments").keep_measured(
        _writer_metrics(articles).drop("avg_words").filter("avg_sentiment IS NOT NULL"),
        rows=count("*"),
        **{name: stddev_pop(axis) for name, axis in axes.items()},
    )
    scaled = [
        axis / spreads[name]
        for name, axis in axes.items()
        if (spreads[name] or 0) > 1e-12
    ]
    if not scaled:
        return writers.withColumn("segment", lit(0))

    points = writers.withColumn("features", array_to_vector(array(*scaled)))
    model = fit_kmeans(
        points,
        "author",
        spreads["rows"],
        k=segments,
        seed=seed,
        tol=0.01,
        predictionCol="segment",
    )
    return model.transform(points).drop("features")
