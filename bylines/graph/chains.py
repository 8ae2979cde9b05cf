"""Shortest citation paths from articles to sources outside the collection."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from bylines.graph.pages import build_citation_graph
from bylines.operators.skew import Lookup, hot_keys_among, salted_join
from bylines.workspace import Workspace

log = logging.getLogger(__name__)

# Above this many partial results, compact them into one table to keep the query plan small in deep searches.
_MAX_PARTS = 8


def compute_source_depths(articles: DataFrame) -> DataFrame:
    """Compute each article's ``depth``: 0 if it cites an external source, else the fewest hops to one that does.

    A link to a stored URL cites every article on that page; any other web URL is an external source.
    The depth is null if no external source is reachable at any distance.
    """
    workspace = Workspace(articles.sparkSession, "chains")
    graph = build_citation_graph(articles, workspace)
    # Most articles resolve immediately, so their citations are excluded from the search.
    resolved = graph.filter("outside OR size(cites) = 0").selectExpr(
        "_id", "if(outside, 0, NULL) AS depth"
    )
    citations = graph.filter("NOT outside").select(
        "_id", "page", explode("cites").alias("cited")
    )

    # Initial paths: one step to each cited page, or zero steps to an external source (``cited`` is null).
    external_paths = graph.filter("outside").selectExpr(
        "page", "NULL AS cited", "0L AS steps"
    )
    paths = (
        citations.selectExpr("page", "cited", "1L AS steps")
        .union(external_paths)
        .filter("page IS NOT NULL")
    )
    distances = _compute_external_distances(paths, workspace)

    page_refs = distances.unionByName(
        citations.selectExpr("cited AS page"), allowMissingColumns=True
    )
    pages = page_refs.groupBy("page").agg(
        F.min("steps").alias("steps"), count("*").alias("count")
    )
    joined = Lookup(workspace, pages, "page").attach(
        citations.drop("page"), "steps", on="cited", spread_by="_id"
    )
    return (
        joined.groupBy("_id").agg(expr("int(min(steps) + 1) AS depth")).union(resolved)
    )


def _compute_external_distances(paths: DataFrame, workspace: Workspace) -> DataFrame:
    """Return candidate distances (``steps``) from each ``page`` to an external source, including the shortest.

    Each iteration updates a page's distance from the best known distances of the pages its paths lead to.
    A path whose target has no outgoing path is then dropped. A path whose target has exactly one is extended
    by it (pointer jumping). This doubles the path length along linear chains, so a chain of n follow-up
    articles takes about log n iterations.
    """
    paths = paths.withColumn("known", lit(False))
    distance_parts = []
    while True:
        shortest_paths = paths.groupBy("page", "cited").agg(
            F.min("steps").alias("steps"), expr("min(if(known, steps, NULL)) AS before")
        )
        paths, metrics = workspace.keep_measured(
            shortest_paths.filter("NOT page <=> cited"),
            improved=expr("count_if(cited IS NULL AND NOT steps <=> before)"),
            open=count("cited"),
        )
        distance_parts.append(paths.filter("cited IS NULL").select("page", "steps"))
        if not metrics["improved"] or not metrics["open"]:
            return reduce(DataFrame.union, distance_parts)
        if len(distance_parts) > _MAX_PARTS:
            distance_parts = [
                workspace.keep(reduce(DataFrame.union, distance_parts).distinct())
            ]
        log.info(
            "%d pages found a shorter way out, %d routes are open",
            metrics["improved"],
            metrics["open"],
        )
        paths = _extend_paths(paths, metrics["open"])


def _extend_paths(paths: DataFrame, active_count: int) -> DataFrame:
    """Return the paths for the next iteration, pruning pages with no active incoming or outgoing path."""
    pages = paths.groupBy("page").agg(
        expr("min(if(cited IS NULL, steps, NULL)) AS way_out"),
        count("cited").alias("onward"),
        F.max("cited").alias("next_page"),
        expr("max(if(cited IS NULL, NULL, steps)) AS next_steps"),
    )
    active_paths = paths.filter("cited IS NOT NULL")
    hot_keys = hot_keys_among(active_paths, "cited", active_count)
    joined = salted_join(
        active_paths,
        pages.withColumnRenamed("page", "cited"),
        "cited",
        hot_keys,
        spread_by="page",
    )
    extended_paths = joined.selectExpr(
        """stack(4, page,  bigint(NULL), steps + way_out,                          false,
                    page,  next_page,    if(onward = 1, steps + next_steps, NULL), false,
                    page,  cited,        if(onward > 1, steps, NULL),              true,
                    cited, bigint(NULL), way_out,                                  true
           ) AS (page, cited, steps, known)"""
    )
    known_distances = pages.filter("onward > 0").selectExpr(
        "page", "NULL", "way_out", "true"
    )
    return extended_paths.union(known_distances).filter("steps IS NOT NULL")
