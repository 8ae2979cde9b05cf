"""Impute values missed by the crawler and text analysis, so that every article contributes to every metric."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bylines.learning.labels import attribute_bylines, predict_departments
from bylines.learning.sentiment import predict_sentiment
from bylines.operators.listings import digests
from bylines.sources.schema import BYLINE_COLUMN
from bylines.workspace import Workspace


def impute_digests(articles: DataFrame, guess_bylines: bool = False) -> DataFrame:
    """Return article digests with missing departments and null sentiment filled in from model predictions.

    The models train on all articles with a crawl time, and existing values are never overwritten. Missing bylines
    are imputed only if ``guess_bylines`` is set, because a wrong attribution affects an author's trust score.
    """
    departments = predict_departments(articles, date.max).filter("label IS NULL")
    sentiments = predict_sentiment(articles, date.max).filter("sentimens IS NULL")
    df = _impute_column(
        digests(articles),
        departments,
        "department",
        "array(predicted)",
        gap="size(department) = 0",
    )
    df = _impute_column(df, sentiments, "sentimens", "predicted")
    if guess_bylines:
        df = _impute_column(
            df,
            attribute_bylines(articles, date.max).filter("actual IS NULL"),
            BYLINE_COLUMN,
            "array(predicted)",
        )
    return Workspace(articles.sparkSession, "completed").keep(df)


def _impute_column(
    df: DataFrame,
    predictions: DataFrame,
    column: str,
    value_expr: str,
    gap: str = "true",
) -> DataFrame:
    joined = df.join(predictions.select("_id", "predicted"), "_id", "left")
    imputed = expr(f"if(predicted IS NOT NULL AND {gap}, {value_expr}, {column})")
    return joined.withColumn(column, imputed).drop("predicted")
