"""Estimates from small, mergeable summaries, for questions whose exact answer needs a large shuffle."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from bylines.functions import utc_month
from bylines.operators.listings import listings, signatures
from bylines.sources.guard import require_no_overlap
from bylines.sources.locations import Location

# 2**13 registers: at most about 8 KiB per summary, with a standard error of 1.2%.
_SOURCE_SKETCH_BITS = 13
# A quantile is off by at most 1 / accuracy of the writer's articles.
_QUANTILE_ACCURACY = 1000


def write_source_sketches(articles: DataFrame, target: Location | str) -> DataFrame:
    """Store a link count and a HyperLogLog sketch per writer and UTC month of crawling; return the table."""
    require_no_overlap(articles.sparkSession, [target], [articles])
    signed = signatures(articles, utc_month("crawl_time").alias("month"), "links")
    cited = signed.select("author", "month", explode_outer("links").alias("link"))
    # The sketch would skip an empty string, so it is given hashes.
    sketch = hll_sketch_agg(
        when(isnotnull("link"), xxhash64("link")), _SOURCE_SKETCH_BITS
    )
    summaries = cited.groupBy("author", "month").agg(
        count("link").alias("links"), sketch.alias("sketch")
    )
    target = Location.of(target)
    target.write(summaries, "overwrite")
    return target.read(articles.sparkSession, summaries.schema)


def distinct_sources(
    summaries: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Estimate each writer's different sources in a range of months, from the stored summaries alone.

    Without any limit, articles that have no crawl time count too.
    """
    if first:
        summaries = summaries.filter(col("month") >= first.replace(day=1))
    if last:
        summaries = summaries.filter(col("month") <= last)
    return summaries.groupBy("author").agg(
        F.sum("links").alias("links"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_sources"),
    )


def word_quantiles(articles: DataFrame) -> DataFrame:
    """Estimate each named writer's short (10%), typical (50%) and long (90%) article length."""
    named = listings(articles.filter("text IS NOT NULL")).filter("author IS NOT NULL")
    lengths = named.groupBy("author").agg(
        count("*").alias("articles"),
        percentile_approx("words", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
            "lengths"
        ),
    )
    return lengths.selectExpr(
        "author",
        "articles",
        "lengths[0] AS p10",
        "lengths[1] AS p50",
        "lengths[2] AS p90",
    )


def dominant_bylines(articles: DataFrame, share: float = 0.005) -> DataFrame:
    """The names that hold at least ``share`` of all named listings, in one pass with no shuffle by name.

    A frequent-items sketch never underestimates, so no such name is missed. It overestimates by less than
    a fifth of ``share``, so a name that close below the limit may be reported as well.
    """
    tracked = int(20 / share)
    names = listings(articles).filter("author IS NOT NULL")
    found = names.agg(
        expr(f"approx_top_k(author, {int(2 / share)}, {tracked}) AS top"),
        count("*").alias("total_listings"),
    )
    counts = found.selectExpr("inline(top) AS (author, listings)", "total_listings")
    return counts.filter(f"listings >= {share} * total_listings")
