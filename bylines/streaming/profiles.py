"""Profiles and writer metrics that follow a stream of articles or of changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from bylines.operators.listings import listings
from bylines.operators.metrics import DEFAULT_LAST_TEXTS
from bylines.state.ledger import ArticleLedger
from bylines.state.stores import MetricStore, ProfileStore
from bylines.streaming.runner import cached, start


def start_profiles(
    articles: DataFrame,
    folder: str,
    last_n: int = DEFAULT_LAST_TEXTS,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a ``ProfileStore`` current as articles arrive, in any order; it equals the batch job's result.

    A batch is added to the stored tallies of its writers. Earlier articles are never read again.
    """
    profiles = ProfileStore(articles.sparkSession, folder, last_n)

    def write_batch(rows: DataFrame, batch: int) -> None:
        with cached(rows):
            profiles.apply(batch, rows)

    return start(listings(articles, lit(1).alias("weight")), folder, write_batch, every)


def start_change_metrics(
    changes: DataFrame, articles: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Keep a ``MetricStore`` current from the change feed of a collection that began as ``articles``.

    What an edited or deleted article had contributed is taken back. Per article the highest ``change_id``
    wins, so repeats and late arrivals do no harm.
    """
    ledger = ArticleLedger(changes.sparkSession, f"{folder}/ledger")
    metrics = MetricStore(changes.sparkSession, folder)
    ledger.start(articles)
    metrics.apply(ledger.last_batch, ledger.last_movements(), ledger)

    def write_batch(rows: DataFrame, batch: int) -> None:
        ledger.record(batch, ledger.revisions(rows, period=lit(0)))
        metrics.apply(batch, ledger.last_movements(), ledger)

    return start(changes, folder, write_batch, every)
