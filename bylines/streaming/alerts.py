"""Alerts for new articles by low-scoring or unknown authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull
from pyspark.sql.streaming import StreamingQuery

from bylines.operators.listings import explode_distinct_authors
from bylines.operators.skew import hot_keys_among, salted_join
from bylines.sources.schema import BYLINE_COLUMN
from bylines.sources.tables import BatchTable
from bylines.streaming.runner import start
from bylines.workspace import Workspace

LOW_TRUST_THRESHOLD = 75.0

# Change feed columns required by this job.
CHANGE_COLUMNS = ("change_id", "op", "_id", BYLINE_COLUMN)


def get_alerts_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table that ``start_alerts`` appends to."""
    return BatchTable(spark, f"{folder}/alerts")


def start_alerts(
    changes: DataFrame,
    scores: DataFrame,
    folder: str,
    threshold: float = LOW_TRUST_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per inserted article and author whose score is missing or at most ``threshold``.

    ``scores`` is snapshotted on the first run and never refreshed. A change may be redelivered at any
    time, so alerts are deduplicated against the alert table to avoid unbounded streaming state.
    """
    spark = changes.sparkSession
    alerts = get_alerts_table(spark, folder)
    score_snapshot = BatchTable(spark, f"{folder}/scores")
    score_snapshot.append(0, scores.select("author", "score"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(spark, "alerts") as workspace:
            candidates, stats = workspace.keep_measured(
                batch_df.distinct(),
                count=count("*"),
                first=F.min("change_id"),
                last=F.max("change_id"),
            )
            hot_keys = hot_keys_among(candidates, "author", stats["count"])
            scored = salted_join(
                candidates,
                score_snapshot.read(),
                "author",
                hot_keys,
                spread_by="change_id",
                how="left",
            )
            new_alerts = scored.filter(isnull("score") | (col("score") <= threshold))
            if alerts.batches:
                # Change IDs increase over time, so Parquet predicate pushdown skips nearly all of the history.
                existing_alerts = alerts.read().filter(
                    col("change_id").between(stats["first"], stats["last"])
                )
                new_alerts = new_alerts.join(
                    existing_alerts, ["change_id", "author"], "left_anti"
                )
            alerts.append(
                batch_id, new_alerts.select("change_id", "author", "_id", "score")
            )

    inserts = changes.filter("op = 'insert'").select("change_id", "_id", BYLINE_COLUMN)
    return start(explode_distinct_authors(inserts), folder, write_batch, every)
