"""Rank authors by the PageRank of their pages."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit

from bylines.functions import list_size
from bylines.graph.pages import build_citation_graph
from bylines.operators.listings import explode_distinct_authors
from bylines.operators.skew import Lookup, salted_join
from bylines.sources.schema import BYLINE_COLUMN
from bylines.workspace import Workspace

log = logging.getLogger(__name__)

DAMPING = 0.85
# Pruning rewrites the edge table, which only pays off if it can save at least this many rows.
PRUNE_ABOVE = 200_000
_STEPS_PER_PASS = 6


def compute_citation_ranks(articles: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Return each author's number of ``pages``, inbound ``citations`` and ``influence``.

    Influence is the sum of the pages' ranks, within a relative error of ``tolerance``. The mean rank is 1.
    """
    workspace = Workspace(articles.sparkSession, "citations")
    graph = build_citation_graph(articles.filter("long_url IS NOT NULL"), workspace)
    edges = graph.select("page", explode("cites").alias("cited")).filter(
        "cited <> page"
    )
    citations = workspace.keep(edges.distinct())

    page_metrics = (
        graph.select("page", list_size(BYLINE_COLUMN).alias("names"))
        .unionByName(
            citations.selectExpr("cited AS page", "true AS citation"),
            allowMissingColumns=True,
        )
        .unionByName(
            _compute_rank_contributions(citations, workspace, tolerance),
            allowMissingColumns=True,
        )
    )
    page_totals = page_metrics.groupBy("page").agg(
        F.sum("names").alias("names"),
        count("citation").alias("citations"),
        expr("1 + coalesce(sum(weight), 0) AS weight"),
    )
    page_lookup = Lookup(workspace, page_totals, "page", matches="names")
    # Redistributing rank from dangling pages scales all ranks equally, so normalising here accounts for it.
    mean_weight = page_lookup.rows.agg(avg("weight")).scalar()

    author_pages = explode_distinct_authors(
        graph.select("page", BYLINE_COLUMN)
    ).distinct()
    return (
        page_lookup.attach(author_pages, "citations", "weight", spread_by="author")
        .groupBy("author")
        .agg(
            count("*").alias("pages"),
            F.sum("citations").alias("citations"),
            F.sum("weight").alias("influence"),
        )
        .withColumn("influence", col("influence") / mean_weight)
    )


def _compute_rank_contributions(
    citations: DataFrame, workspace: Workspace, tolerance: float
) -> DataFrame:
    """Return the ``weight`` each ``page`` receives through citations, as multiple rows per page.

    Every page starts with one unit, which is damped and split across its outgoing edges at each step. Only
    the residual weight is joined, and it is dropped at dangling pages, so the joins shrink quickly. Once no
    page's residual exceeds ``tolerance``, no rank can grow by more than that fraction.
    """
    out_degrees = Lookup(workspace, citations.groupBy("page").count(), "page")
    weighted_edges = out_degrees.attach(
        citations, f"{DAMPING}D / count AS share", spread_by="cited"
    )
    edges, edge_metrics = workspace.keep_measured(weighted_edges, rows=count("*"))

    residuals = out_degrees.rows.selectExpr("page", "1D AS moving")
    contributions = []
    while True:
        weights, metrics = workspace.keep_measured(
            _propagate_weights(edges, residuals, out_degrees.hot), most=F.max("moving")
        )
        contributions.append(weights.drop("moving"))
        if (metrics["most"] or 0) <= tolerance:
            workspace.discard(edges)
            return reduce(DataFrame.union, contributions)

        log.info(
            "a weight of up to %g is still moving after %d passes",
            metrics["most"],
            len(contributions),
        )
        residuals = weights.filter("moving > 0").drop("weight")
        if edge_metrics["rows"] > PRUNE_ABOVE:
            # A page that receives no weight in one step receives none later, so its edges can be pruned.
            active_edges = salted_join(
                edges,
                residuals.select("page"),
                "page",
                out_degrees.hot,
                spread_by="cited",
            )
            edges, edge_metrics = workspace.keep_measured(
                active_edges, replacing=edges, rows=count("*")
            )


def _propagate_weights(
    edges: DataFrame, residuals: DataFrame, hot: DataFrame | None
) -> DataFrame:
    """Run one iteration; return each page's ``weight`` summed over all steps and its final residual (``moving``)."""
    # Spark would infer this filter for all steps but the last. Making it explicit lets all steps reuse one shuffle.
    edges = edges.filter("cited IS NOT NULL")
    contributions = []
    for step in range(1, _STEPS_PER_PASS + 1):
        messages = salted_join(edges, residuals, "page", hot, spread_by="cited")
        residuals = messages.groupBy(col("cited").alias("page")).agg(
            expr("sum(moving * share) AS moving")
        )
        contributions.append(residuals.withColumn("last", lit(step == _STEPS_PER_PASS)))
    by_page = reduce(DataFrame.union, contributions).groupBy("page")
    return by_page.agg(
        expr("sum(moving) AS weight"), expr("sum(if(last, moving, 0)) AS moving")
    )
