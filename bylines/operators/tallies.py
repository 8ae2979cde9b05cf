"""Everything that a profile needs to know about a writer, as sums that can be merged.

One aggregation counts each listing under several *facets*: its site, its weekday, each of its departments
and, to find the last texts, the article itself. So a whole profile costs one scan, two shuffles and no
join. Tallies of separate batches of articles add up to the tallies of all of them, which is what the
streaming and incremental jobs store.

    author  facet       label   time        _id   listings  words  ...
    Ada     SITE        herald                    2         310
    Ada     WEEKDAY     1                         2         310
    Ada     RECENT              2024-03-04  a17   1         120
    Ada     RECENT              2024-03-11  a52   1         190
    Ada     DEPARTMENT  Town                      1         120

Every listing has exactly one site, which may be null, so the ``SITE`` rows also give the writer's totals.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bylines.functions import iso_weekday
from bylines.operators.metrics import DEFAULT_LAST_TEXTS
from bylines.operators.ranking import top_n_per_group

SITE, WEEKDAY, RECENT, DEPARTMENT = range(4)

AGGREGATE_KEY = ("author", "facet", "label", "time", "_id")

# Each sum, and what one listing adds to it.
SUM_EXPRESSIONS = {
    "listings": "1",
    "words": "words",
    "texts": "int(words IS NOT NULL)",
    "sources": "sources",
    "sentiment": "sentimens",
    "rated": "int(sentimens IS NOT NULL)",
}


class Facets(NamedTuple):
    """What to tally beyond a writer's totals."""

    sites: bool = True
    weekdays: bool = True
    departments: bool = True
    last_n: int = DEFAULT_LAST_TEXTS


def aggregate_by_facet(listings: DataFrame, facets: Facets) -> DataFrame:
    """The tallies of some listings."""
    return merge(spread(listings, facets), facets)


def spread(listings: DataFrame, facets: Facets, weight: str = "1") -> DataFrame:
    """One unmerged tally row per listing and facet. A ``weight`` of -1 takes a listing back."""
    # A label's slot in this list is its facet; all slots from DEPARTMENT on are departments.
    site = "news_site" if facets.sites else "NULL"
    weekday = "string(day_number)" if facets.weekdays else "NULL"
    departments = "department" if facets.departments else "array()"
    labels = f"concat(array({site}, {weekday}, string(NULL)), {departments})"
    is_recent = f"slot = {RECENT}" if facets.last_n > 0 else "false"
    return (
        listings.withColumn("day_number", iso_weekday("time"))
        .selectExpr("*", f"posexplode({labels}) AS (slot, label)")
        .selectExpr(
            "author",
            f"least(slot, {DEPARTMENT}) AS facet",
            "label",
            f"if({is_recent}, time, NULL) AS time",
            f"if({is_recent}, _id, NULL) AS _id",
            *(
                f"{weight} * {value} AS {name}"
                for name, value in SUM_EXPRESSIONS.items()
            ),
        )
        .filter(
            f"NOT (facet = {WEEKDAY} AND label IS NULL OR facet = {RECENT} AND time IS NULL)"
        )
    )


def merge(rows: DataFrame, facets: Facets) -> DataFrame:
    """Add up tally rows, and keep only the newest of each writer's ``RECENT`` ones.

    The first shuffle has the article in its key, so a huge writer is spread over all tasks. Each task then
    sends only its newest few articles per writer into the second shuffle, which is keyed by writer.
    """
    sums = rows.groupBy(*AGGREGATE_KEY).agg(
        *(expr(f"sum({name}) AS {name}") for name in SUM_EXPRESSIONS)
    )
    # Site rows stay even when all their listings are taken back, to show that a writer is gone.
    live = sums.filter(f"listings > 0 OR facet = {SITE}")
    if facets.last_n <= 0:
        return live
    # The rows of all other facets share the first place, so the cut leaves them alone.
    newest_first = [
        expr(f"if(facet = {RECENT}, {name}, NULL)").desc_nulls_first()
        for name in ("time", "_id")
    ]
    places = facets.last_n + 1
    return top_n_per_group(
        live, ["author"], newest_first, places, spread_by="_id", share_places=True
    ).drop("place")


def summarize_by_author(tallies: DataFrame, **extra: str) -> DataFrame:
    """One row per writer with their totals and means, their sorted ``tallies``, and ``extra`` SQL aggregates.

    The list has one element per site, weekday, department and kept article, never one per listing.
    """

    def total(name: str) -> str:
        return f"sum(if(facet = {SITE}, {name}, NULL))"

    element = f"struct({', '.join([*AGGREGATE_KEY[1:], *SUM_EXPRESSIONS])})"
    columns = {
        "articles": total("listings"),
        "avg_words": f"try_divide({total('words')}, {total('texts')})",
        "avg_sources": f"try_divide({total('sources')}, {total('listings')})",
        "avg_sentiment": f"try_divide({total('sentiment')}, {total('rated')})",
        "last_time": f"max(if(facet = {RECENT}, time, NULL))",
        "tallies": f"sort_array(collect_list(if(listings > 0, {element}, NULL)))",
        **extra,
    }
    return tallies.groupBy("author").agg(
        *(expr(f"{value} AS {name}") for name, value in columns.items())
    )


def facet_filter_sql(facet: int) -> str:
    """SQL for the elements of a summary's ``tallies`` that belong to one facet."""
    return f"filter(tallies, tally -> tally.facet = {facet})"
