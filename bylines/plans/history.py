"""Article version history (SCD Type 2) and the per-author correction metrics derived from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count_distinct,
    expr,
    lag,
    lit,
    sha2,
    size,
    struct,
)

from bylines.functions import distinct_values, or_empty
from bylines.operators.listings import explode_distinct_authors
from bylines.operators.ranking import top_n_per_group
from bylines.operators.skew import Lookup
from bylines.sources.guard import require_no_overlap
from bylines.sources.locations import Location
from bylines.sources.schema import BYLINE_COLUMN, REQUIRED_COLUMNS
from bylines.workspace import Workspace

# Sort each article's changes within buckets of 2**16 change ids, so a live blog does not become a hot key.
CHANGE_BUCKET_BITS = 16


def write_history(
    articles: DataFrame, changes: DataFrame, target: Location | str
) -> DataFrame:
    """Overwrite ``target`` with every version of every article, and return the table.

    ``began`` is the change that created a version, or null for the version in ``articles``. ``ended`` is the change
    that replaced or deleted it, or null if it is current. Out-of-order and duplicate changes do not affect the result.
    """
    spark = articles.sparkSession
    target = Location.of(target)
    require_no_overlap(spark, [target], [articles, changes])
    columns = ["_id", *REQUIRED_COLUMNS]
    null_began = lit(None).cast("bigint").alias("began")
    upserts = changes.filter("op <> 'delete'").select(
        *columns, col("change_id").alias("began")
    )
    versions = articles.select(*columns, null_began).union(
        top_n_per_group(upserts, ["began"], [col("_id")], 1).drop("place")
    )
    with Workspace(spark, "history") as workspace:
        version_ends = _link_previous_changes(changes).selectExpr(
            "struct(_id, began) AS version", "ended", "1 AS count"
        )
        keyed = versions.withColumn("version", struct("_id", "began"))
        history = (
            Lookup(workspace, version_ends, "version")
            .attach(keyed, "ended", spread_by="_id", how="left")
            .drop("version")
        )
        target.write(history, "overwrite")
    return target.read(spark, history.schema)


def correction_metrics(history: DataFrame) -> DataFrame:
    """Count the withdrawals and edits of each author's article versions, with a breakdown by edit type.

    ``rewrites`` changed the text, ``source_losses`` removed a link, and ``name_losses`` removed the author.
    """
    versions = history.select(
        "_id",
        "began",
        "ended",
        BYLINE_COLUMN,
        "links",
        sha2("text", 256).alias("digest"),
    )
    next_versions = versions.filter("began IS NOT NULL").select(
        "_id",
        col("began").alias("ended"),
        struct(
            or_empty(BYLINE_COLUMN).alias("names"),
            or_empty("links").alias("links"),
            "digest",
        ).alias("next"),
    )
    transitions = versions.filter("ended IS NOT NULL").join(
        next_versions, ["_id", "ended"], "left"
    )
    author_transitions = explode_distinct_authors(
        transitions.withColumn(
            "lost", size(array_except(distinct_values("links"), "next.links"))
        )
    )
    conditions = {
        "withdrawals": "next IS NULL",
        "edits": "next IS NOT NULL",
        "rewrites": "next IS NOT NULL AND NOT digest <=> next.digest",
        "source_losses": "lost > 0",
        "name_losses": "next IS NOT NULL AND array_contains(next.names, author) IS NOT TRUE",
    }
    return author_transitions.groupBy("author").agg(
        count_distinct("_id").alias("changed_articles"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ),
    )


def _link_previous_changes(changes: DataFrame) -> DataFrame:
    """Pair each change (``ended``) with the article's previous change (``began``), or null if there is none."""
    bucketed = changes.selectExpr(
        "_id",
        "change_id AS ended",
        f"shiftright(change_id, {CHANGE_BUCKET_BITS}) stretch",
    ).distinct()
    bucket_ends = bucketed.groupBy("_id", "stretch").agg(F.max("ended").alias("last"))
    prev_bucket_ends = bucket_ends.withColumn(
        "last", lag("last").over(Window.partitionBy("_id").orderBy("stretch"))
    )
    prev_change = lag("ended").over(
        Window.partitionBy("_id", "stretch").orderBy("ended")
    )
    return bucketed.join(prev_bucket_ends, ["_id", "stretch"]).select(
        "_id", coalesce(prev_change, "last").alias("began"), "ended"
    )
