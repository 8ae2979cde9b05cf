"""Checks on the trust score itself: whether it agrees with human verdicts, and who earns it too cheaply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    expr,
    posexplode,
    try_divide,
)

from bylines.functions import distinct_values
from bylines.operators.listings import per_signature
from bylines.operators.scoring import trust_scores
from bylines.sources.schema import BYLINE


def approval_by_score(articles: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each trust score: its named writers, how many have a decided review, and their mean ``approval``.

    A writer's approval is the favourable share of their reviews, so a much-reviewed agency weighs no more
    than anybody else. The score is worth showing only if approval rises with it.
    """
    decided = reviews.filter("trusted IS NOT NULL")
    approvals = decided.groupBy("author").agg(
        avg(col("trusted").cast("int")).alias("approval")
    )
    writers = (
        trust_scores(articles)
        .filter("author IS NOT NULL")
        .join(approvals, "author", "left")
    )
    return writers.groupBy("score").agg(
        count("*").alias("writers"),
        count("approval").alias("reviewed"),
        avg("approval").alias("approval"),
    )


def self_citations(articles: DataFrame) -> DataFrame:
    """How many of each writer's ``links`` lead to pages that they signed, and so pad their number of sources.

    An article counts each of its different non-null links once. Signed and cited addresses meet in one
    aggregation, so there is no join that a much-cited page could skew.
    """
    addresses = concat(array("long_url"), distinct_values("links"))
    mentions = per_signature(
        articles.select(BYLINE, posexplode(addresses).alias("position", "address"))
    )
    known = mentions.groupBy("author", "address").agg(
        expr("bool_or(position = 0) AS own"), expr("count_if(position > 0) AS links")
    )
    totals = known.groupBy("author").agg(
        F.sum("links").alias("links"), expr("sum(if(own, links, 0)) AS own_links")
    )
    return totals.withColumn("own_share", try_divide("own_links", "links"))
