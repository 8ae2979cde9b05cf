"""Build author profiles: one document per author with nine metrics and the trust score."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    flatten,
    lit,
    reverse,
    struct,
    transform,
    try_divide,
)

from bylines.functions import as_count, utc_date, weekday_name
from bylines.operators.listings import listings
from bylines.operators.metrics import DEFAULT_LAST_TEXTS
from bylines.operators.scoring import trust_score, with_threshold, compute_author_totals
from bylines.operators.tallies import (
    DEPARTMENT,
    RECENT,
    SITE,
    WEEKDAY,
    Facets,
    facet_filter_sql,
    summarize_by_author,
    aggregate_by_facet,
)

# Profile fields after _id, in stored order.
METRICS = (
    "articles",
    "averageWords",
    "score",
    "daysPublished",
    "perWebsite",
    "perDepartment",
    "avgAmountOfSources",
    "lastTexts",
    "sentimentPerDepartment",
    "sentimentPerDay",
)

# Maps profile fields to their names in the documented output schema, in that schema's order.
DOCUMENTED_OUTPUT = {
    "articles": "amountOfArticles",
    "daysPublished": "amountOfArticlesPerDay",
    "perDepartment": "amountOfArticlesPerDepartment",
    "perWebsite": "amountOfArticlesPerWebsite",
    "avgAmountOfSources": "averageAmountOfSources",
    "averageWords": "averageWords",
    "score": "score",
    "sentimentPerDay": "sentimentPerDay",
    "sentimentPerDepartment": "sentimentPerDepartment",
    "lastTexts": "wordCountOfLastTexts",
}

# Maps listing columns to the metrics that depend on them.
_METRICS_BY_COLUMN = {
    "words": {"averageWords", "lastTexts"},
    "sources": {"avgAmountOfSources", "score"},
    "sentimens": {"sentimentPerDay", "sentimentPerDepartment"},
}


def build_profiles(
    articles: DataFrame,
    metrics: Collection[str] = METRICS,
    last_n: int = DEFAULT_LAST_TEXTS,
) -> DataFrame:
    """Build one profile per non-null author, with the selected ``metrics`` and the latest ``last_n`` articles.

    Sites, weekdays, departments and latest articles are aggregated only if a selected metric needs them.
    """
    return build_profiles_from_listings(listings(articles), metrics, last_n)


def build_profiles_from_listings(
    listings_df: DataFrame,
    metrics: Collection[str] = METRICS,
    last_n: int = DEFAULT_LAST_TEXTS,
) -> DataFrame:
    """Build profiles from listings instead of articles. See ``build_profiles``."""
    facets = get_required_facets(metrics, last_n)
    # Spark cannot prune sums inside collected aggregates, so replace unused columns with literals to skip reading them.
    unused_cols = {
        column: lit(0)
        for column, used_by in _METRICS_BY_COLUMN.items()
        if used_by.isdisjoint(metrics)
    }
    attributed = listings_df.filter("author IS NOT NULL").withColumns(unused_cols)
    # The threshold includes the null author. It comes from a second scan that reads only the byline column.
    summaries = with_threshold(
        summarize_by_author(aggregate_by_facet(attributed, facets)),
        compute_author_totals(listings_df),
    )
    return summaries.select(*profile_fields(metrics, last_n))


def get_required_facets(metrics: Collection[str], last_n: int) -> Facets:
    """Return the facets that must be aggregated to compute ``metrics``."""
    unknown_metrics = sorted(set(metrics) - set(METRICS))
    if unknown_metrics:
        raise ValueError(
            f"unknown metrics {unknown_metrics}; choose from {', '.join(METRICS)}"
        )
    return Facets(
        sites="perWebsite" in metrics,
        weekdays="daysPublished" in metrics or "sentimentPerDay" in metrics,
        departments="perDepartment" in metrics or "sentimentPerDepartment" in metrics,
        last_n=last_n if "lastTexts" in metrics else 0,
    )


def profile_fields(
    metrics: Collection[str] = METRICS, last_n: int = DEFAULT_LAST_TEXTS
) -> list[Column]:
    """Return the columns that project author summaries to profiles. The score requires a ``threshold`` column."""
    fields = {
        "articles": as_count("articles"),
        "averageWords": col("avg_words"),
        "score": trust_score(),
        "daysPublished": _facet_entries(WEEKDAY, _day_field, _count),
        "perWebsite": _site_counts(),
        "perDepartment": _facet_entries(DEPARTMENT, _department_field, _count),
        "avgAmountOfSources": col("avg_sources"),
        "lastTexts": _last_texts(max(last_n, 0)),
        "sentimentPerDepartment": _facet_entries(
            DEPARTMENT, _department_field, _sentiment_field
        ),
        "sentimentPerDay": _facet_entries(WEEKDAY, _day_field, _sentiment_field),
    }
    return [
        col("author").alias("_id"),
        *(fields[name].alias(name) for name in METRICS if name in metrics),
    ]


def _facet_entries(
    facet: int,
    label_fn: Callable[[Column], Column],
    value_fn: Callable[[Column], Column],
) -> Column:
    return transform(
        expr(facet_filter_sql(facet)), lambda row: struct(label_fn(row), value_fn(row))
    )


def _day_field(row: Column) -> Column:
    return weekday_name(row["label"].cast("int")).alias("day")


def _department_field(row: Column) -> Column:
    return row["label"].alias("department")


def _count(row: Column) -> Column:
    return as_count(row["listings"]).alias("count")


def _sentiment_field(row: Column) -> Column:
    return try_divide(row["sentiment"], row["rated"]).alias("sentiment")


def _site_counts() -> Column:
    """Build a map of site to listing count. Null sites are excluded because map keys cannot be null."""
    non_null_sites = f"filter({facet_filter_sql(SITE)}, site -> site.label IS NOT NULL)"
    return expr(
        f"map_from_entries(transform({non_null_sites}, site -> (site.label, double(site.listings))))"
    )


def _last_texts(last_n: int) -> Column:
    """Build an array of the latest ``last_n`` articles. An article that lists an author twice counts as two."""

    def repeat_per_listing(row: Column) -> Column:
        date = utc_date(row["time"]).cast("string").alias("date")
        words = try_divide(row["words"], row["texts"]).cast("int").alias("words")
        return array_repeat(struct(date, words), row["listings"].cast("int"))

    entries = flatten(transform(expr(facet_filter_sql(RECENT)), repeat_per_listing))
    return reverse(F.slice(reverse(entries), 1, last_n))
