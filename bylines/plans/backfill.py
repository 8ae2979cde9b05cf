"""Monthly author metrics that can be backfilled incrementally and recomputed for individual months."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, collect_set, isnotnull, isnull, lit

from bylines.functions import utc_instant, utc_month
from bylines.operators.listings import listings
from bylines.operators.metrics import compute_summary_metrics
from bylines.sources import folders
from bylines.sources.guard import require_no_overlap

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def monthly_metrics(articles: DataFrame) -> DataFrame:
    """Compute volume, length, source and sentiment metrics per non-null author and UTC month (null if undated)."""
    attributed_listings = listings(articles).filter(isnotnull("author"))
    return compute_summary_metrics(
        attributed_listings, utc_month("time").alias("month")
    )


def backfill_months(
    articles: DataFrame,
    target: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill the months from ``first`` through ``last`` into a table partitioned by month, and return the table.

    Partitions in the range are overwritten and all others are left untouched, so an interrupted run can safely
    be retried. Articles without a timestamp sort before all months, so they are included when ``first`` is
    omitted.
    """
    spark = articles.sparkSession
    require_no_overlap(spark, [target], [articles])
    start = first and first.replace(day=1)
    end = last and (last.replace(day=1) + timedelta(days=31)).replace(day=1)
    metrics = monthly_metrics(articles.filter(_written_between(start, end)))

    observation = Observation()
    months = collect_set(
        coalesce(col("month").cast("string"), lit(_NULL_PARTITION))
    ).alias("months")
    # Rebalancing writes a small month as one file while still splitting a large one across tasks.
    writer = (
        metrics.hint("rebalance", "month")
        .observe(observation, months)
        .write.partitionBy("month")
    )
    # Use uppercase because Spark converts the value's case with the JVM locale, which fails for Turkish.
    writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC").parquet(target)

    # Dynamic overwrite only replaces partitions that receive rows, so clear months that no longer have articles.
    for month in set(folders.partitions(spark, target, "month")) - set(
        observation.get["months"]
    ):
        if _in_range(month, start, end):
            metrics.drop("month").limit(0).write.mode("overwrite").parquet(
                f"{target}/month={month}"
            )
    return spark.read.schema(metrics.schema).parquet(target).select(*metrics.columns)


def _written_between(start: date | None, end: date | None) -> Column:
    """Filter on each timestamp column separately, since a predicate on ``coalesce`` is not pushed down to Parquet."""
    if not start and not end:
        return lit(True)

    def between(col_name: str) -> Column:
        after_start = col(col_name) >= utc_instant(start) if start else lit(True)
        return after_start & (col(col_name) < utc_instant(end)) if end else after_start

    crawled_in_range = (
        between("crawl_time") if start else between("crawl_time") | isnull("crawl_time")
    )
    return between("published_time") | (isnull("published_time") & crawled_in_range)


def _in_range(month: str, start: date | None, end: date | None) -> bool:
    if month == _NULL_PARTITION:
        return not start
    return (not start or month >= start.isoformat()) and (
        not end or month < end.isoformat()
    )
