"""Bringing stored tallies up to date with the listings that a batch adds and takes back.

Sums can be corrected by subtraction, but a list of newest articles cannot: when one is deleted, an older one
has to move up. So a few spare articles are stored, with the ``floor`` (time, id) from which on the list is
known to be complete; it is null while the list holds everything. Only a writer who runs out of spares is
counted again from the ledger.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, count_if, expr, get, inline

from bylines.operators.skew import Lookup, null_safe_join
from bylines.operators.tallies import (
    RECENT,
    Facets,
    merge,
    facet_filter_sql,
    spread,
    summarize_by_author,
)
from bylines.state.ledger import ArticleLedger
from bylines.workspace import Workspace

log = logging.getLogger(__name__)

SPARE_ARTICLES = 5

# Taking a sentiment beyond this size (or NaN) out of a floating-point sum would not restore the sum.
_MAX_RETRACTABLE_SENTIMENT = 1e4
# Notes about a writer pass through the merge as rows of these facets, which saves a join.
_STORED, _DISTORTED = -1, -2


@contextmanager
def updated_summaries(
    stored: DataFrame | None,
    movements: DataFrame,
    facets: Facets,
    ledger: ArticleLedger | None,
) -> Iterator[DataFrame]:
    """The new summary of each writer in ``movements``, which are listings with a ``weight`` of 1 or -1.

    ``stored`` has these writers' ``author``, ``articles``, ``tallies`` and ``floor`` so far. The result also
    has ``articles_before``, and can be read until the block ends. Taking listings back needs a ``ledger``.
    """
    kept = (
        facets._replace(last_n=max(facets.last_n, 0) + SPARE_ARTICLES)
        if ledger
        else facets
    )

    rows = spread(movements, kept, "weight")
    if stored is not None:
        rows = rows.unionByName(_explode_stored_aggregates(stored))
    if stored is not None and ledger:
        distorted = movements.filter(
            f"weight < 0 AND abs(sentimens) > {_MAX_RETRACTABLE_SENTIMENT}"
        )
        notes = distorted.selectExpr(
            "author", f"{_DISTORTED} AS facet", "1 AS listings"
        )
        rows = rows.unionByName(notes, allowMissingColumns=True)

    unsure = f"articles > 0 AND (distorted OR floor IS NOT NULL AND size({facet_filter_sql(RECENT)}) < {facets.last_n})"
    with Workspace(movements.sparkSession, "tallies") as scratch:
        summaries, found = scratch.keep_measured(
            _summarize(rows, kept), unsure=count_if(expr(unsure))
        )
        if found["unsure"]:
            log.info("counting %d writers again from the ledger", found["unsure"])
            recounted = _recompute_from_ledger(
                summaries.filter(unsure), ledger, kept, scratch
            )
            summaries = summaries.filter(f"NOT ({unsure})").unionByName(
                scratch.keep(recounted)
            )
        yield summaries


def _explode_stored_aggregates(stored: DataFrame) -> DataFrame:
    """The stored tallies as rows, plus one note per writer with their count and floor."""
    note = get("tallies", 0)
    fields = {
        "facet": _STORED,
        "listings": "bigint(articles)",
        "time": "floor.time",
        "_id": "floor._id",
    }
    for name, value in fields.items():
        note = note.withField(name, expr(str(value)))
    return stored.select("author", inline(array_append("tallies", note)))


def _summarize(rows: DataFrame, facets: Facets) -> DataFrame:
    summaries = summarize_by_author(
        merge(rows, facets),
        articles_before=f"sum(if(facet = {_STORED}, listings, 0))",
        floor=f"max(if(facet = {_STORED} AND time IS NOT NULL, struct(time, _id), NULL))",
        distorted=f"bool_or(facet = {_DISTORTED})",
    )
    # Below the floor, articles that are not stored may be newer than the ones that arrive.
    reliable = f"""filter(tallies, tally -> tally.facet NOT IN ({_STORED}, {_DISTORTED})
        AND (tally.facet <> {RECENT} OR floor IS NULL OR struct(tally.time, tally._id) >= floor))"""
    # A full list may have been cut, so the floor rises to its oldest article.
    positions = (
        f"transform({facet_filter_sql(RECENT)}, tally -> struct(tally.time, tally._id))"
    )
    floor = f"if(size({facet_filter_sql(RECENT)}) = {facets.last_n}, array_min({positions}), floor)"
    return summaries.withColumn("tallies", expr(reliable)).withColumn(
        "floor", expr(floor)
    )


def _recompute_from_ledger(
    unsure: DataFrame, ledger: ArticleLedger, facets: Facets, workspace: Workspace
) -> DataFrame:
    writers = Lookup(
        workspace,
        unsure.select("author", "articles", "articles_before"),
        "author",
        matches="articles",
    )
    theirs = writers.attach(ledger.listings(writers.rows), spread_by="_id")
    recounted = _summarize(spread(theirs, facets), facets).drop("articles_before")
    return null_safe_join(recounted, writers.rows.drop("articles"), "author")
