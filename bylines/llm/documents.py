"""Shared helpers for document tables, which have an integer ``doc_id`` column and a ``text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from bylines.operators.ranking import top_n_per_group
from bylines.operators.skew import Lookup
from bylines.workspace import Workspace

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, replacing null with the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def join_decisions(
    documents: DataFrame, key: Column, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Pack each document into a ``row`` struct and join it to ``decisions`` on ``key``.

    ``decisions`` has one row per ``key``, with the ``count`` of matching documents. Documents that share a key are
    deduplicated, keeping the first in content order. No text is shuffled if the measured size of ``decisions`` is small.
    """
    lookup = Lookup(Workspace(documents.sparkSession, "decisions"), decisions, "key")
    packed = documents.select(
        key.alias("key"), xxhash64("text").alias("spread"), struct("*").alias("row")
    )
    joined = lookup.attach(
        packed, *decisions.drop("key").columns, spread_by="spread", how=how
    )
    if lookup.rows.filter("count > 1").isEmpty():
        return joined
    deduplicated = top_n_per_group(
        joined.filter("count > 1"), ["key"], [to_json("row")], 1
    ).drop("place")
    return joined.filter("coalesce(count, 1) = 1").unionByName(deduplicated)


def filter_by_decisions(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return the documents, one per ``key``, that ``decisions`` (``key``, ``count``, ``kept``) keeps or does not list."""
    joined = join_decisions(
        documents, key, decisions.filter("NOT kept OR count > 1"), how="left"
    )
    return joined.filter("coalesce(kept, true)").select("row.*")
