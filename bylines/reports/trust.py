"""The trust score by site, over time, between runs, per article, and under variants of the source rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lead,
    lit,
    struct,
    transform,
    when,
)

from bylines.functions import as_count, distinct_values, host, utc_month
from bylines.operators.listings import digests, listings, per_listing
from bylines.operators.quantiles import values_at_ranks
from bylines.operators.scoring import (
    MAX_SCORE,
    score_writers,
    source_penalty,
    trust_score,
    trust_scores,
    volume_rule,
    volume_thresholds,
    with_threshold,
    writer_totals,
)
from bylines.operators.skew import Lookup
from bylines.operators.versions import latest_changes
from bylines.sources.schema import BYLINE
from bylines.workspace import Workspace


def scores_per_site(articles: DataFrame) -> DataFrame:
    """Score writers within each news site, as if every site were a collection of its own."""
    totals = writer_totals(listings(articles), "news_site")
    workspace = Workspace(articles.sparkSession, "sites")
    sites = Lookup(
        workspace,
        volume_thresholds(totals, "news_site"),
        "news_site",
        matches="writers",
    )
    rated = sites.attach(totals, "threshold", spread_by="author")
    return rated.withColumns({"score": trust_score(), "articles": as_count("articles")})


def score_history(articles: DataFrame) -> DataFrame:
    """Each writer's score as the job would have given it at the end of every month of crawling.

    Listings are summed per writer and month once. Running totals are then carried forward through the
    months in which the writer was silent, so no article is read once per month.
    """
    crawled = digests(
        articles.filter("crawl_time IS NOT NULL"),
        utc_month("crawl_time").alias("month"),
    )
    monthly = per_listing(crawled).groupBy("author", "month")
    sums = monthly.agg(
        F.count("*").alias("listings"), F.sum("sources").alias("sources")
    )
    so_far = Window.partitionBy("author").orderBy("month")
    totals = sums.select(
        "author",
        col("month").alias("since"),
        lead("month").over(so_far).alias("until"),
        F.sum("listings").over(so_far).alias("articles"),
        (F.sum("sources").over(so_far) / F.sum("listings").over(so_far)).alias(
            "avg_sources"
        ),
    )
    running = Workspace(articles.sparkSession, "history").keep(totals)

    calendar = crawled.agg(collect_set("month")).scalar()
    months = (
        "filter(calendar, month -> month >= since AND (until IS NULL OR month < until))"
    )
    standing = running.withColumn("calendar", calendar).selectExpr(
        f"explode({months}) AS month", "author", "articles", "avg_sources"
    )

    # One row per calendar month, so 120,000 at the very most.
    thresholds = broadcast(volume_thresholds(standing, "month").drop("writers"))
    rated = standing.filter("author IS NOT NULL").join(thresholds, "month")
    return rated.withColumns(
        {"score": trust_score(), "articles": as_count("articles")}
    ).drop("avg_sources")


def relative_source_scores(articles: DataFrame) -> DataFrame:
    """The source rule with the writers' exact lower quartile and median as its two limits."""
    means = Workspace(articles.sparkSession, "limits").keep(
        writer_totals(listings(articles)).drop("articles")
    )
    ranks = {"low_limit": "(total + 3) DIV 4", "high_limit": "(total + 1) DIV 2"}
    everybody = means.withColumn("scope", lit("all"))
    limits = values_at_ranks(
        everybody,
        "scope",
        "avg_sources",
        ranks,
        cell_widths=[2**-12],
        spread_by="author",
    )
    rated = means.withColumn("limits", limits.select(struct(*ranks)).scalar())
    score = MAX_SCORE - source_penalty(
        "avg_sources", col("limits.low_limit"), col("limits.high_limit")
    )
    return rated.select("author", "avg_sources", "limits.*", score.alias("score"))


def outside_source_scores(articles: DataFrame) -> DataFrame:
    """The source rule counting only distinct hosts other than the article's own."""
    hosts = array_except(transform("links", host), array(host("long_url"), lit("")))
    named = listings(
        articles, coalesce(array_size(hosts), lit(0)).alias("outside")
    ).filter("author IS NOT NULL")
    means = named.groupBy("author").agg(
        avg("sources").alias("avg_links"), avg("outside").alias("avg_outside")
    )
    return means.withColumn("score", MAX_SCORE - source_penalty("avg_outside"))


def article_scores(articles: DataFrame) -> DataFrame:
    """Every article with the number of its writers and their lowest and mean score."""
    scores = trust_scores(articles).select("author", "articles", "score")
    writers = Lookup(
        Workspace(articles.sparkSession, "scores"), scores, "author", matches="articles"
    )
    bylines = articles.select("_id", distinct_values(BYLINE).alias("names"))
    signed = writers.attach(
        bylines.select("_id", explode("names").alias("author")),
        "score",
        spread_by="_id",
    )
    rated = signed.groupBy("_id").agg(
        F.count("*").cast("int").alias("signed_by"),
        F.min("score").alias("min_score"),
        avg("score").alias("mean_score"),
    )
    unsigned = bylines.filter("size(names) = 0").selectExpr("_id", "0 AS signed_by")
    return rated.unionByName(unsigned, allowMissingColumns=True)


def score_distribution_per_site(articles: DataFrame) -> DataFrame:
    """How many writers and listings each site has at each score, and their share of its output."""
    counts = listings(articles).groupBy("news_site", "author")
    sums = counts.agg(F.count("*").alias("listings"), F.sum("sources").alias("sources"))
    per_site = Workspace(articles.sparkSession, "bands").keep(sums)
    totals = per_site.groupBy("author").agg(
        F.sum("listings").alias("articles"),
        expr("sum(sources) / sum(listings) AS avg_sources"),
    )
    # Counting first leaves one row per site for a writer, so the join has no hot key.
    scored = per_site.join(score_writers(totals), "author")
    bands = scored.groupBy("news_site", "score").agg(
        F.count("*").alias("writers"), F.sum("listings").alias("listings")
    )
    return bands.withColumn(
        "share",
        col("listings") / F.sum("listings").over(Window.partitionBy("news_site")),
    )


def score_changes(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """The writers whose score appears, vanishes or moves when a change feed is applied.

    Both runs come from one aggregation, in which each version is marked with the runs that it belongs to.
    """
    changed = changes.selectExpr("_id", "true AS changed").distinct()
    stored = digests(articles).join(changed, "_id", "left")
    versions = stored.selectExpr(
        BYLINE, "sources", "true AS old", "changed IS NULL AS new"
    ).unionByName(
        latest_changes(changes).selectExpr(
            BYLINE, "sources", "false AS old", "true AS new"
        )
    )
    runs = ("old", "new")
    totals = Workspace(articles.sparkSession, "changes").keep(
        per_listing(versions)
        .groupBy("author")
        .agg(
            *(count_if(run).alias(f"{run}_articles") for run in runs),
            *(expr(f"avg(if({run}, sources, NULL)) AS {run}_sources") for run in runs),
        )
    )

    scored = totals
    for run in runs:
        count = col(f"{run}_articles")
        scored = with_threshold(scored, totals.select(count.alias("articles")))
        score = volume_rule(
            MAX_SCORE - source_penalty(f"{run}_sources"), count, "threshold"
        )
        scored = scored.withColumns(
            {f"{run}_score": when(count > 0, score), f"{run}_articles": as_count(count)}
        )
    change = """CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed'
                     WHEN new_score > old_score THEN 'raised' ELSE 'lowered' END AS change"""
    moved = scored.filter("author IS NOT NULL AND NOT old_score <=> new_score")
    return moved.selectExpr(
        "author", change, "old_articles", "new_articles", "old_score", "new_score"
    )
