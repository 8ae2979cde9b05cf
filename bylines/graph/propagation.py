"""Trust scores blended with those of a writer's partners."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from bylines.graph.teams import build_coauthor_edges, get_coauthored_articles
from bylines.operators.scoring import FEW_SOURCES_PENALTY, VOLUME_STEP, trust_scores
from bylines.operators.skew import Lookup, salted_join
from bylines.workspace import Workspace

SELF_WEIGHT = 0.5
_STEPS_PER_ITERATION = 4


def compute_network_scores(articles: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Each named writer's ``score``, number of ``partners`` and ``network_score``.

    The network score is half the own score plus half the mean network score of the partners, who weigh as
    many articles as they share. Each step halves the largest error, so the number of steps that brings
    everybody within ``tolerance`` points of the solution is known beforehand.
    """
    workspace = Workspace(articles.sparkSession, "propagation")
    scored = trust_scores(articles).filter("author IS NOT NULL")
    writers = Lookup(
        workspace,
        scored.select("author", "score", "articles"),
        "author",
        matches="articles",
    )
    seats = workspace.keep(_build_team_memberships(articles))

    first_error = (1 - SELF_WEIGHT) * (FEW_SOURCES_PENALTY + VOLUME_STEP)
    values = writers.rows.selectExpr("author", "score", "score AS value")
    kept = None
    for step in range(math.ceil(math.log(tolerance / first_error, 1 - SELF_WEIGHT))):
        if step and step % _STEPS_PER_ITERATION == 0:
            values = kept = workspace.keep(values, replacing=kept)
        values = _propagate_scores(seats, values, writers.hot)

    ends = build_coauthor_edges(articles).selectExpr(
        "explode(array(author_a, author_b)) AS author"
    )
    return (
        writers.rows.join(values.drop("score"), "author", "left")
        .join(ends.groupBy("author").count(), "author", "left")
        .selectExpr(
            "author",
            "score",
            "coalesce(count, 0) AS partners",
            "coalesce(value, score) AS network_score",
        )
    )


def _build_team_memberships(articles: DataFrame) -> DataFrame:
    """One row per ``team`` and member, with the articles that it ``shared`` and the number of ``others`` in it."""
    teams = (
        get_coauthored_articles(articles)
        .groupBy("names")
        .agg(count("*").alias("shared"))
    )
    identified = teams.selectExpr(
        "*", "unhex(sha2(to_json(names), 224)) AS team", "size(names) - 1 AS others"
    )
    return identified.withColumn("author", explode("names")).drop("names")


def _propagate_scores(
    seats: DataFrame, values: DataFrame, hot: DataFrame | None
) -> DataFrame:
    """One step. A member's partners add up to the team's sum less the member, so no pairs are formed."""
    seated = salted_join(seats, values, "author", hot, spread_by="team")
    heard = seated.withColumn(
        "team_value", F.sum("value").over(Window.partitionBy("team"))
    )
    partner_mean = "sum(shared * (team_value - value)) / sum(shared * others)"
    blend = f"{SELF_WEIGHT}D * score + {1 - SELF_WEIGHT}D * {partner_mean} AS value"
    return heard.groupBy("author", "score").agg(expr(blend))
