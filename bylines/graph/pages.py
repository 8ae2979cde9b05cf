"""The article-to-page citation graph. A *page* is a URL under which at least one article is stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    isnull,
    monotonically_increasing_id,
    posexplode,
    when,
)

from bylines.functions import distinct_values, is_web_address
from bylines.operators.skew import Lookup, is_hot_key
from bylines.sources.schema import BYLINE_COLUMN
from bylines.workspace import Workspace


def build_citation_graph(articles: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each article's ``_id``, byline, ``page``, cited pages (``cites``) and external link flag (``outside``).

    Pages get numeric IDs, so downstream iterations shuffle eight bytes instead of a URL. An article
    without a URL has a null page.
    """
    # Put the article's own URL at position 0 so that the same join resolves both it and the links.
    urls = concat(array("long_url"), distinct_values("links"))
    url_refs = articles.select(
        "_id", BYLINE_COLUMN, posexplode(urls).alias("position", "address")
    ).selectExpr(
        "_id",
        "address",
        "position = 0 AS own",
        f"if(position = 0, {BYLINE_COLUMN}, NULL) AS names",
    )
    with Workspace(articles.sparkSession, "pages") as temp_workspace:
        resolved = _assign_page_ids(url_refs, temp_workspace).attach(
            url_refs, "page", spread_by="_id", how="left"
        )
        flagged = resolved.withColumn(
            "outside", ~col("own") & isnull("page") & is_web_address("address")
        )
        graph = flagged.groupBy("_id").agg(
            flatten(collect_list("names")).alias(BYLINE_COLUMN),
            expr("max(if(own, page, NULL)) AS page"),
            expr("collect_list(if(own, NULL, page)) AS cites"),
            F.max("outside").alias("outside"),
        )
        return workspace.keep(graph)


def _assign_page_ids(url_refs: DataFrame, workspace: Workspace) -> Lookup:
    """Map URLs to page IDs. External URLs that are hot keys get a null ``page`` entry so that the join salts them."""
    url_stats = url_refs.groupBy("address").agg(
        expr("bool_or(own AND address IS NOT NULL) AS stored"),
        count("*").alias("count"),
    )
    lookup_urls = url_stats.filter(col("stored") | is_hot_key("count"))
    # The lookup is materialised before it is read, so a task retry cannot assign different IDs.
    page_id = when(col("stored"), monotonically_increasing_id())
    return Lookup(
        workspace,
        lookup_urls.select("address", "count", page_id.alias("page")),
        "address",
    )
