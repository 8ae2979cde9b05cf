"""Who writes with whom. A *team* is a set of two or more names that have signed articles together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, size, sort_array

from bylines.functions import article_time, distinct_values
from bylines.operators.listings import signatures
from bylines.operators.skew import Lookup
from bylines.sources.schema import BYLINE_COLUMN
from bylines.workspace import Workspace

# How many members of a long byline one task pairs up with the rest.
PAIR_BLOCK = 64


def get_coauthored_articles(articles: DataFrame) -> DataFrame:
    """The articles with at least two writers: ``_id``, ``time`` and their sorted ``names``."""
    joint = articles.filter(array_size(BYLINE_COLUMN) > 1)
    names = sort_array(distinct_values(BYLINE_COLUMN)).alias("names")
    return joint.select("_id", article_time().alias("time"), names).filter(
        "size(names) > 1"
    )


def build_coauthor_edges(articles: DataFrame) -> DataFrame:
    """Each pair of writers with a common article: how many they have ``shared``, and the ``last_time``.

    Towards the pair's ``weight``, an article with n names counts 1 / (n - 1).

    Pairs come from within single bylines, never from a self-join. Equal bylines are merged first, so a
    team is paired once however much it wrote, and a very long byline is split among tasks.
    """
    starts = expr(f"explode(sequence(1, size(names) - 1, {PAIR_BLOCK}))")
    blocks = get_coauthored_articles(articles).withColumn("start", starts)
    teams = blocks.groupBy("names", "start").agg(
        count("*").alias("shared"), F.max("time").alias("last_time")
    )
    firsts = teams.selectExpr(
        "*", f"posexplode(slice(names, start, {PAIR_BLOCK})) AS (offset, author_a)"
    )
    pairs = firsts.selectExpr(
        "*", "explode(slice(names, start + offset + 1, size(names))) AS author_b"
    )
    return pairs.groupBy("author_a", "author_b").agg(
        F.sum("shared").alias("shared"),
        F.max("last_time").alias("last_time"),
        F.sum(col("shared") / (size("names") - 1)).alias("weight"),
    )


def compute_pair_overlaps(articles: DataFrame) -> DataFrame:
    """The partnerships, with the share of the two writers' articles that they have in common."""
    counts = signatures(articles).groupBy("author").count()
    writers = Lookup(Workspace(articles.sparkSession, "pairs"), counts, "author")
    pairs = build_coauthor_edges(articles)
    for own, other in (("a", "b"), ("b", "a")):
        pairs = writers.attach(
            pairs,
            f"count AS total_{own}",
            on=f"author_{own}",
            spread_by=f"author_{other}",
        )
    return pairs.selectExpr(
        "author_a",
        "author_b",
        "shared",
        "shared / (total_a + total_b - shared) AS overlap",
        "last_time",
    )


def assign_group_names(
    articles: DataFrame, labels: DataFrame, name: str, workspace: Workspace
) -> DataFrame:
    """Every writer with their group, called by its smallest name, and the number of its ``members``.

    ``labels`` puts (``author``, ``label``) into groups. A writer who is not in it is a group of one.
    """
    labels = workspace.keep(labels.select("author", "label"))
    groups = labels.groupBy("label").agg(
        F.min("author").alias(name), count("*").alias("members")
    )
    grouped = Lookup(workspace, groups, "label", "members").attach(
        labels, name, "members", spread_by="author"
    )
    alone = (
        signatures(articles)
        .select("author")
        .distinct()
        .join(labels, "author", "left_anti")
    )
    return grouped.drop("label").unionByName(
        alone.selectExpr("author", f"author AS {name}", "1L AS members")
    )
