"""Incremental refresh of stored profiles from a change feed, in daily batches."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bylines.functions import utc_date
from bylines.operators.metrics import DEFAULT_LAST_TEXTS
from bylines.state.ledger import ArticleLedger
from bylines.state.stores import ProfileStore
from bylines.workspace import Workspace

log = logging.getLogger(__name__)


class ProfileRefresh:
    """Maintains profiles and their state in one directory. After each daily batch they match a full recompute.

    Every method is safe to retry after an interruption: completed work is skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, last_n: int = DEFAULT_LAST_TEXTS
    ):
        self._ledger = ArticleLedger(spark, f"{folder}/ledger")
        self._profiles = ProfileStore(spark, folder, last_n)

    @property
    def is_started(self) -> bool:
        """Whether the source collection has been loaded, so ``catch_up`` can run without it."""
        return self._ledger.last_batch >= 0

    def start(self, articles: DataFrame) -> None:
        """Write the initial profiles. This is the only step that reads the source collection."""
        self._ledger.start(articles)
        self._finish_batch()

    def catch_up(self, changes: DataFrame) -> list[date]:
        """Apply changes in one batch per UTC day of ``received_at``, and return the days that had an effect.

        Previously applied changes are no-ops, so the feed may overlap with earlier calls.
        """
        self._finish_batch()
        with Workspace(changes.sparkSession, "refresh") as scratch:
            revisions_by_day = scratch.keep_divided(
                self._ledger.revisions(changes, utc_date("received_at")), "period"
            )
            for day in sorted(revisions_by_day):
                self._ledger.record(self._ledger.last_batch + 1, revisions_by_day[day])
                self._finish_batch()
                log.info(
                    "applied the changes of %s as batch %d",
                    day,
                    self._ledger.last_batch,
                )
        return sorted(map(date.fromisoformat, revisions_by_day))

    def profiles(self) -> DataFrame:
        """Return the profiles as of the last completed batch."""
        return self._profiles.read()

    def _finish_batch(self) -> None:
        """Apply the ledger's latest batch to the profiles, unless it has already been applied."""
        self._profiles.apply(
            self._ledger.last_batch, self._ledger.last_movements(), self._ledger
        )
