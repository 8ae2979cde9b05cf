"""Per-author state tables, updated incrementally from batches of listings.

Each row holds both the output fields and their partial aggregates, so one write updates them atomically.
"""

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from bylines.functions import as_count
from bylines.operators.metrics import DEFAULT_LAST_TEXTS
from bylines.operators.profile import METRICS, profile_fields
from bylines.operators.scoring import histogram_threshold, trust_score
from bylines.operators.skew import null_safe_join
from bylines.operators.tallies import Facets
from bylines.sources.tables import BatchTable, KeyedTable
from bylines.state.ledger import ArticleLedger
from bylines.state.tallies import updated_summaries

_DELETE_CONDITION = "articles = 0"


class MetricStore:
    """Stores each author's article count, averages and latest article time."""

    _FACETS = Facets(sites=False, weekdays=False, departments=False, last_n=1)
    _FIELDS = (
        "author",
        "articles",
        "avg_words",
        "avg_sources",
        "avg_sentiment",
        "last_time",
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, f"{folder}/metrics", ["author"], indexed=True)

    def apply(
        self, batch_id: int, deltas: DataFrame, ledger: ArticleLedger | None = None
    ) -> None:
        """Upsert or delete the authors in ``deltas`` (listings with a ``weight``); see ``updated_summaries``."""
        if batch_id <= self._table.last_batch:
            return
        stored = self._table.look_up(deltas) if self._table.last_batch >= 0 else None
        with updated_summaries(stored, deltas, self._FACETS, ledger) as summaries:
            self._table.upsert(
                batch_id,
                summaries.select(*self._FIELDS, "tallies", "floor"),
                remove=_DELETE_CONDITION,
            )

    def read(self) -> DataFrame:
        """Return the current metrics for all non-null authors."""
        metrics = self._table.read().filter("author IS NOT NULL")
        return metrics.select(*self._FIELDS).withColumn(
            "articles", as_count("articles")
        )


class ProfileStore:
    """Stores profiles that match a full recompute after every batch. ``last_n`` must stay fixed for a ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, last_n: int = DEFAULT_LAST_TEXTS
    ):
        self._table = KeyedTable(spark, f"{folder}/profiles", ["_id"], indexed=True)
        self._volumes = ArticleCountHistogram(spark, f"{folder}/volumes")
        self._facets = Facets(last_n=last_n)
        self._fields = profile_fields(last_n=last_n)

    def apply(
        self, batch_id: int, deltas: DataFrame, ledger: ArticleLedger | None = None
    ) -> None:
        """Upsert or delete the authors in ``deltas``, and rescore any others affected by a threshold change."""
        previous_batch_id = self._table.last_batch
        if batch_id <= previous_batch_id:
            return
        stored = None
        if previous_batch_id >= 0:
            stored = self._table.look_up(
                deltas.selectExpr("author AS _id")
            ).withColumnRenamed("_id", "author")

        with updated_summaries(stored, deltas, self._facets, ledger) as summaries:
            old_threshold = self._volumes.threshold(previous_batch_id)
            self._volumes.apply(batch_id, summaries)
            new_threshold = self._volumes.threshold(batch_id)
            profiles = _with_threshold(summaries, new_threshold).select(
                *self._fields, "tallies", "floor"
            )

            if previous_batch_id >= 0 and (
                rescore_filter := _threshold_crossing_filter(
                    old_threshold, new_threshold
                )
            ):
                stale = null_safe_join(
                    self._table.read().filter(rescore_filter),
                    profiles,
                    "_id",
                    how="left_anti",
                )
                rescored = _with_threshold(stale, new_threshold).withColumn(
                    "score", trust_score("avgAmountOfSources")
                )
                profiles = profiles.unionByName(rescored.drop("threshold"))
            self._table.upsert(batch_id, profiles, remove=_DELETE_CONDITION)

    def read(self) -> DataFrame:
        """Return the current profiles, excluding the null author, which is stored because it affects the threshold."""
        return self._table.read().filter("_id IS NOT NULL").select("_id", *METRICS)


class ArticleCountHistogram:
    """Number of authors per article count, used to compute the threshold without scanning all authors.

    With n listings, the distinct counts sum to at most n, so the histogram has at most sqrt(2 n) rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = BatchTable(spark, path)
        self._latest: dict[int, float | None] = {}

    def apply(self, batch_id: int, summaries: DataFrame) -> None:
        """Move each author in ``summaries`` from the ``articles_before`` bucket to the ``articles`` bucket."""
        if batch_id in self._versions.batches:
            return
        deltas = summaries.selectExpr(
            "stack(2, articles, 1L, articles_before, -1L) AS (articles, writers)"
        )
        if self._versions.batches:
            deltas = deltas.unionByName(
                self._versions.read(self._versions.batches[-1:])
            )
        histogram = (
            deltas.filter("articles > 0")
            .groupBy("articles")
            .agg(F.sum("writers").alias("writers"))
        )
        observation = Observation()
        self._versions.append(
            batch_id,
            histogram.filter("writers > 0").observe(observation, histogram_threshold()),
        )
        self._latest = {batch_id: observation.get["threshold"]}

    def threshold(self, batch_id: int) -> float | None:
        """Return the volume rule's threshold as of a batch. It is read from storage only after a restart."""
        if batch_id < 0 or batch_id in self._latest:
            return self._latest.get(batch_id)
        return (
            self._versions.read([batch_id]).agg(histogram_threshold()).first().threshold
        )


def _with_threshold(df: DataFrame, threshold: float | None) -> DataFrame:
    return df.withColumn("threshold", lit(threshold).cast("double"))


def _threshold_crossing_filter(
    old_threshold: float | None, new_threshold: float | None
) -> str | None:
    """Return a SQL predicate for the ``articles`` counts affected by a threshold change, or None if there are none."""
    if old_threshold == new_threshold:
        return None
    if old_threshold is None or new_threshold is None:
        return "true"
    low = math.ceil(min(old_threshold, new_threshold))
    high = math.floor(max(old_threshold, new_threshold))
    return f"articles BETWEEN {low} AND {high}" if low <= high else None
