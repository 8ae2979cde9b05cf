"""Deduplication and merging of article versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, isnull, lit, when

from bylines.operators.listings import digests
from bylines.operators.ranking import top_n_per_group
from bylines.sources.schema import BYLINE_COLUMN


def get_latest_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the digest and ``change_id`` of each article's latest change, optionally per ``group_cols``.

    A delete becomes a tombstone with a null byline. It counts toward no author, but can be stored to stop a
    late-arriving older change from being applied.
    """
    with_tombstones = changes.withColumn(
        BYLINE_COLUMN, when(col("op") != "delete", col(BYLINE_COLUMN))
    )
    versions = digests(with_tombstones, "change_id", *group_cols)
    return top_n_per_group(versions, ["_id", *group_cols], [desc("change_id")], 1).drop(
        "place"
    )


def merge_changes(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change feed to ``articles`` and return the resulting digests."""
    unchanged = digests(articles).join(
        changes.select("_id").distinct(), "_id", "left_anti"
    )
    return unchanged.unionByName(get_latest_changes(changes).drop("change_id"))


def deduplicate_crawls(articles: DataFrame) -> DataFrame:
    """Return the digest of the latest crawl of each URL, breaking ties by the highest id.

    Articles without a URL are keyed by id instead, which also avoids skew on the null key.
    """
    dedup_key = ["long_url", when(isnull("long_url"), col("_id"))]
    crawls = digests(articles, "long_url", "crawl_time")
    return top_n_per_group(
        crawls, dedup_key, [desc_nulls_last("crawl_time"), desc("_id")], 1
    ).drop("place")


def merge_archive(articles: DataFrame, archive: DataFrame) -> DataFrame:
    """Union the digests of both collections with an ``archived`` flag, preferring ``articles`` for shared ids."""
    only_archived = digests(archive, lit(True).alias("archived")).join(
        articles.select("_id"), "_id", "left_anti"
    )
    return digests(articles, lit(False).alias("archived")).unionByName(only_archived)
