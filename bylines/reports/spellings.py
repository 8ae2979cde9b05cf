"""Detect name spelling variants that split one author across multiple profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bylines.functions import fold_name
from bylines.operators.listings import listings
from bylines.operators.skew import Lookup
from bylines.workspace import Workspace


def spelling_counts(articles: DataFrame) -> DataFrame:
    """Count ``listings`` per distinct non-null ``spelling``, then normalize each spelling once."""
    author_listings = listings(articles).filter("author IS NOT NULL")
    counts = author_listings.groupBy(col("author").alias("spelling")).agg(
        count("*").alias("listings")
    )
    return counts.withColumn("folded", fold_name("spelling"))


def spelling_variants(articles: DataFrame) -> DataFrame:
    """Group spellings that differ only in case, whitespace or Unicode form; the most frequent is canonical."""
    workspace = Workspace(articles.sparkSession, "spellings")
    spellings = workspace.keep(spelling_counts(articles))
    groups = spellings.groupBy("folded").agg(
        expr("min(struct(-listings, spelling)).spelling AS canonical"),
        F.sum("listings").alias("group_listings"),
        count("*").alias("count"),
    )
    joined = Lookup(workspace, groups, "folded").attach(
        spellings, "canonical", "group_listings", spread_by="spelling"
    )
    return joined.select(
        "spelling", "folded", "canonical", "listings", "group_listings"
    )
