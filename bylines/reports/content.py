"""What writers write: the lengths and the keywords of their articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    log,
)

from bylines.functions import lower_case_values, or_empty
from bylines.operators.listings import per_signature, signatures
from bylines.operators.quantiles import with_median
from bylines.operators.ranking import top_rows
from bylines.operators.scoring import OCCASIONAL_ARTICLES
from bylines.operators.skew import Lookup
from bylines.sources.schema import BYLINE
from bylines.workspace import Workspace


def unusual_lengths(articles: DataFrame, spreads: float = 5) -> DataFrame:
    """Articles of regular writers that lie more than ``spreads`` from the writer's median length.

    The ``spread`` is the median distance from that median, so the outliers themselves do not widen it.
    Both medians are exact, and come from a histogram with one row per writer and different length.
    """
    workspace = Workspace(articles.sparkSession, "lengths")
    lengths = workspace.keep(
        signatures(articles.filter("text IS NOT NULL")).select("author", "_id", "words")
    )

    centred = with_median(
        lengths.groupBy("author", "words").count(), "author", "words", "median_words"
    )
    distances = centred.withColumn("distance", expr("abs(words - median_words)"))
    norms = (
        with_median(distances, "author", "distance", "spread")
        .groupBy("author", "median_words", "spread")
        .agg(F.sum("count").alias("articles"))
        .filter(f"articles > {OCCASIONAL_ARTICLES}")
    )
    writers = Lookup(workspace, norms, "author", matches="articles")
    compared = writers.attach(lengths, "median_words", "spread", spread_by="_id")
    return compared.filter(f"abs(words - median_words) > {spreads} * spread")


def signature_keywords(articles: DataFrame, places: int = 5) -> DataFrame:
    """The keywords that best set each writer apart: those they use often and few others use at all."""
    terms = lower_case_values(
        concat(or_empty("keywords"), or_empty("keywords_extracted"))
    )
    tagged = per_signature(articles.select(BYLINE, explode(terms).alias("term")))
    workspace = Workspace(articles.sparkSession, "keywords")
    usage = workspace.keep(
        tagged.groupBy("author", "term").agg(count("*").alias("articles"))
    )

    writers = usage.agg(count_distinct("author")).scalar()
    rarities = (
        usage.groupBy("term").count().withColumn("rarity", log(writers / col("count")))
    )
    rated = Lookup(workspace, rarities, "term").attach(
        usage, "rarity", spread_by="author"
    )
    weighted = rated.selectExpr(
        "author", "term", "articles", "articles * rarity AS weight"
    )
    # Nine decimals let weights that are equal but for floating-point error tie, so that the term decides.
    best = top_rows(
        weighted,
        ["author"],
        [F.round("weight", 9).desc(), asc("term")],
        places,
        spread_by="term",
    )
    return best.select("author", "place", "term", "articles", "weight")
