"""Suggesting the department or the writer of an article from its wording."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    size,
    transform,
)

from bylines.functions import distinct_values
from bylines.learning.classifier import TermClassifier
from bylines.learning.features import (
    content_words,
    crawled_before,
    ensure_min_parallelism,
    style_words,
)
from bylines.operators.scoring import OCCASIONAL_ARTICLES
from bylines.operators.skew import Lookup
from bylines.sources.schema import BYLINE_COLUMN
from bylines.workspace import Workspace


def predict_departments(articles: DataFrame, cutoff: date) -> DataFrame:
    """Learn main departments from the filed articles crawled before ``cutoff``, and predict all others.

    ``label`` is an article's own main department, if it has one, so that the result shows its accuracy.
    """
    rows = ensure_min_parallelism(articles).withColumns(
        {"label": get("department", 0), "terms": content_words("keywords")}
    )
    training = crawled_before(cutoff) & isnotnull("label")
    classifier = TermClassifier(rows.filter(training).select("label", "terms"))
    return classifier.predict(rows.filter(~training).select("_id", "label", "terms"))


def attribute_bylines(articles: DataFrame, cutoff: date) -> DataFrame:
    """Name the likely writer of every unsigned article.

    The candidates are the regular writers among the single-writer articles crawled before ``cutoff``. Their
    later single-writer articles are predicted too, with the ``actual`` name, to show the accuracy.
    """
    names = distinct_values(BYLINE_COLUMN)
    # The prefixes cannot occur in a word, so a site or department is never taken for one.
    site = array(concat_ws("", lit("site:"), "news_site"))
    departments = transform(
        distinct_values("department"), lambda name: concat(lit("department:"), name)
    )

    def described(rows: DataFrame) -> DataFrame:
        return rows.filter(size(names) <= 1).select(
            "_id",
            get(names, 0).alias("actual"),
            (crawled_before(cutoff) & (size(names) == 1)).alias("training"),
            "text",
            "title",
            "lemmatizer",
            concat(site, departments).alias("setting"),
        )

    counts = (count("*").alias("count"), count_if("training").alias("examples"))
    output = described(articles).groupBy("actual").agg(*counts)
    relevant = output.filter(f"actual IS NULL OR examples > {OCCASIONAL_ARTICLES}")
    writers = Lookup(
        Workspace(articles.sparkSession, "attribution"), relevant, "actual"
    )
    rows = writers.attach(described(ensure_min_parallelism(articles)), spread_by="_id")
    rows = rows.withColumn("terms", concat(style_words(), "setting"))

    classifier = TermClassifier(
        rows.filter("training").selectExpr("actual AS label", "terms")
    )
    return classifier.predict(
        rows.filter("NOT training").select("_id", "actual", "terms")
    )
