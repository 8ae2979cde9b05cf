"""Desks: groups of writers who work closely together, found by raising the network's modularity."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bylines.errors import ConvergenceError
from bylines.graph.teams import assign_group_names, build_coauthor_edges
from bylines.operators.skew import Lookup, null_safe_join, salted_join
from bylines.workspace import Workspace

log = logging.getLogger(__name__)

# Two writers draw each other to a desk only if neither has this many times the other's circle of partners.
AGENCY_RATIO = 10
# The search ends after so many steps in a row that raise the modularity by less than the gain.
PATIENCE, MIN_GAIN = 2, 1e-4
SAFETY_LIMIT = 500


def detect_communities(articles: DataFrame) -> DataFrame:
    """Every writer with their ``community``, called by its smallest name, and its number of ``members``.

    All names of a byline are tied, in whatever order they stand, and each spends one unit of weight on the others
    together. Everybody starts alone and keeps moving to the desk to which their ties most exceed what chance would
    give. An agency, which works with everybody, draws nobody. The result is the best grouping met on the way.
    """
    workspace = Workspace(articles.sparkSession, "desks")
    ties, hot = _build_weighted_edges(articles, workspace)
    alone = ties.filter("author = partner").selectExpr(
        "author", "author AS label", "strength"
    )
    best, found = workspace.keep_measured(alone, total=F.sum("strength"))
    labels = best
    total = found["total"]
    highest = -math.inf
    idle_steps = 0
    for step in range(SAFETY_LIMIT):
        if not total or idle_steps >= PATIENCE:
            return assign_group_names(articles, best, "community", workspace)
        moves = _update_labels(ties, labels, hot, total, downwards=step % 2 == 0)
        moved, found = workspace.keep_measured(
            moves, modularity=F.round(F.sum("modularity"), 9)
        )
        log.info("the modularity is %.4f after %d steps", found["modularity"], step)
        idle_steps = 0 if found["modularity"] > highest + MIN_GAIN else idle_steps + 1
        earlier = {best, labels}
        if found["modularity"] > highest:
            best, highest = labels, found["modularity"]
        workspace.discard(*(earlier - {best}))
        labels = moved
    raise ConvergenceError(f"the desks did not settle in {SAFETY_LIMIT} steps")


def _build_weighted_edges(
    articles: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """The ties both ways, plus one of each writer to themselves with their ``strength``; and who has very many."""
    both_ways = "stack(2, author_a, author_b, author_b, author_a) AS (author, partner)"
    ties = workspace.keep(
        build_coauthor_edges(articles).selectExpr(both_ways, "weight")
    )
    circle = expr("greatest(sum(least(weight, 1)), 1) AS circle")
    circles = Lookup(
        workspace,
        ties.groupBy("author").agg(circle, count("*").alias("count")),
        "author",
    )
    for end, far_end in (("author", "partner"), ("partner", "author")):
        ties = circles.attach(
            ties, f"circle AS {end}_circle", on=end, spread_by=far_end
        )
    ends = "author_circle, partner_circle"
    close = ties.filter(f"greatest({ends}) < {AGENCY_RATIO} * least({ends})").select(
        "author", "partner", "weight"
    )
    own = (
        close.groupBy("author")
        .agg(F.sum("weight").alias("strength"))
        .withColumn("partner", col("author"))
    )
    return workspace.keep(close.unionByName(own, allowMissingColumns=True)), circles.hot


def _update_labels(
    ties: DataFrame,
    labels: DataFrame,
    hot: DataFrame | None,
    total: float,
    downwards: bool,
) -> DataFrame:
    """Each writer's next ``label``, and their part of the ``modularity`` before the move.

    Moves go only to lower or only to higher labels, so two partners cannot swap desks.
    """
    heard = salted_join(
        ties,
        labels.selectExpr("author AS partner", "label"),
        "partner",
        hot,
        spread_by="author",
    )
    pulls = heard.groupBy("author", "label").agg(
        expr("coalesce(sum(weight), 0) AS pull")
    )
    desks = labels.groupBy("label").agg(F.sum("strength").alias("desk_strength"))
    options = null_safe_join(
        null_safe_join(pulls, desks, "label"),
        labels.withColumnRenamed("label", "present"),
        "author",
    )
    # Nine decimals keep the order of a floating-point sum from deciding a tie.
    gain = f"round(pull - strength * (desk_strength - if(label = present, strength, 0)) / {total}D, 9)"
    best = f"max(struct({gain}, label = present, label)).label"
    return options.groupBy("author", "strength").agg(
        expr(f"{'least' if downwards else 'greatest'}({best}, max(present)) AS label"),
        expr(
            f"sum(if(label = present, pull - strength * desk_strength / {total}D, 0)) / {total}D AS modularity"
        ),
    )
