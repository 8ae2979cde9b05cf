"""Built-in graph queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bylines.graph import chains, citations, communities, components, propagation, teams
from bylines.sources.readers import load_articles


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-author pairs with their shared article count and Jaccard overlap."""
    return teams.compute_pair_overlaps(load_articles(spark, data_dir))


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph."""
    return components.find_coauthor_networks(load_articles(spark, data_dir))


def coauthor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of closely collaborating authors in the co-authorship graph."""
    return communities.detect_communities(load_articles(spark, data_dir))


def trust_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate trust scores between co-authors until convergence."""
    return propagation.compute_network_scores(load_articles(spark, data_dir))


def author_citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's citation count and PageRank-based influence."""
    return citations.compute_citation_ranks(load_articles(spark, data_dir))


def source_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest citation distance from each article to an external source."""
    return chains.compute_source_depths(load_articles(spark, data_dir))
