"""Connected components of the co-authorship graph."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from bylines.graph.teams import assign_group_names, get_coauthored_articles
from bylines.operators.skew import Lookup, salted_join
from bylines.workspace import Workspace

log = logging.getLogger(__name__)


def find_coauthor_networks(articles: DataFrame) -> DataFrame:
    """Return each author's ``network``, identified by its minimum author name, and its number of ``members``."""
    workspace = Workspace(articles.sparkSession, "networks")
    # Linking each author to the first in the byline yields the same components as linking all pairs.
    edges = get_coauthored_articles(articles).selectExpr(
        "names[0] AS one", "explode(names) AS other"
    )
    labels = connected_components(edges, workspace).toDF("author", "label")
    return assign_group_names(articles, labels, "network", workspace)


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of the undirected edges (``one``, ``other``).

    Each iteration contracts every node into the member of its neighbourhood with the lowest hash, then
    relabels the edges. Hash order is effectively random, so even a long chain shrinks by a constant fraction
    per iteration. Few iterations are needed, and each processes less data than the previous one.
    """
    contractions, checkpointed_edges = [], None
    while True:
        canonical_edges = edges.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        distinct_edges = canonical_edges.filter("one <> other").distinct()
        checkpointed_edges, metrics = workspace.keep_measured(
            distinct_edges, replacing=checkpointed_edges, links=count("*")
        )
        log.info(
            "%d links are left after %d passes", metrics["links"], len(contractions)
        )
        if not metrics["links"]:
            break
        contractions.append(
            Lookup(workspace, _find_min_neighbours(checkpointed_edges), "node")
        )
        edges = _relabel_edges(checkpointed_edges, contractions[-1])

    # Unwind the contractions, smallest first: each node inherits the final label of the node it merged into.
    labels = checkpointed_edges.toDF("node", "label")
    for contraction in reversed(contractions):
        joined = salted_join(
            contraction.rows,
            labels.toDF("label", "final"),
            "label",
            contraction.hot,
            "node",
            how="left",
        )
        labels = joined.selectExpr("node", "coalesce(final, label) AS label")
    return labels


def _relabel_edges(edges: DataFrame, contraction: Lookup) -> DataFrame:
    for endpoint, other_endpoint in (("one", "other"), ("other", "one")):
        edges = contraction.attach(
            edges, f"label AS new_{endpoint}", on=endpoint, spread_by=other_endpoint
        )
    return edges.selectExpr("new_one AS one", "new_other AS other")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, one, other, other, one) AS (node, near)")
    min_hash_node = "least(min(struct(xxhash64(near), near AS name)), struct(xxhash64(node), node AS name)).name"
    return neighbours.groupBy("node").agg(
        expr(f"{min_hash_node} AS label"), count("*").alias("count")
    )
