"""Track the current version of each article so that updates and deletes can retract its previous contribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, lag, lit

from bylines.operators.listings import DIGEST_COLUMNS, digests, explode_byline
from bylines.operators.versions import get_latest_changes
from bylines.sources.tables import KeyedTable

# Batches between author index updates. In between, every author lookup also reads the few unindexed articles.
REGISTER_EVERY = 12

_DIGEST_STRUCT_SQL = f"struct({', '.join(DIGEST_COLUMNS)})"


class ArticleLedger:
    """One row per article with its current digest, latest ``change_id`` and previous digest (``replaced``).

    A deleted article remains as a tombstone without a byline, so that older, late-arriving changes are ignored.
    A large ledger also maintains a secondary index of current and past author-article pairs, sorted by author.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["_id"], indexed=True)
        self._register = KeyedTable(
            spark, f"{path}/register", ["author", "_id"], indexed=True
        )

    @property
    def last_batch(self) -> int:
        """The latest committed batch ID: 0 for the initial load, -1 before that."""
        return self._table.last_batch

    def start(self, articles: DataFrame) -> None:
        """Load the initial snapshot of articles, unless the ledger is already initialized."""
        digest_df = digests(articles)
        null_change_columns = {
            "change_id": lit(None).cast("bigint"),
            "replaced": lit(None).cast(digest_df.schema),
        }
        self._table.upsert(0, digest_df.withColumns(null_change_columns))
        self._extend_register()

    def revisions(self, changes: DataFrame, period: Column) -> DataFrame:
        """Return the rows to ``record`` when applying changes in period order, each tagged with its ``period``.

        A change applies only if it is newer than the stored version and all changes from earlier periods,
        so duplicate and stale changes are dropped. A single lookup covers all periods, and changes are
        deduplicated to one row per article and period before the window is evaluated.
        """
        stored = self._table.look_up(changes).drop("replaced")
        latest_changes = get_latest_changes(
            changes.withColumn("period", period), "period"
        )
        article_window = Window.partitionBy("_id").orderBy(asc_nulls_first("period"))
        max_prior_change_id = F.max("change_id").over(
            article_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            latest_changes.unionByName(stored, allowMissingColumns=True)
            .withColumn("outdated", col("change_id") <= max_prior_change_id)
            .filter("outdated IS NOT TRUE")
            .withColumn("replaced", lag(expr(_DIGEST_STRUCT_SQL)).over(article_window))
            .filter("period IS NOT NULL")
            .drop("outdated")
        )

    def record(self, batch_id: int, revisions: DataFrame) -> None:
        """Upsert the ``revisions`` for one period."""
        self._table.upsert(
            batch_id, revisions.select(*DIGEST_COLUMNS, "change_id", "replaced")
        )
        self._extend_register()

    def last_movements(self) -> DataFrame:
        """Return the listings that the latest batch added (``weight`` 1) and retracted (``weight`` -1)."""
        deltas_sql = (
            f"stack(2, 1, {_DIGEST_STRUCT_SQL}, -1, replaced) AS (weight, digest)"
        )
        return explode_byline(
            self._table.last_written()
            .selectExpr(deltas_sql)
            .select("digest.*", "weight")
        )

    def listings(self, authors: DataFrame | None = None) -> DataFrame:
        """Return all current listings or, if ``authors`` is given, a superset of those authors' listings."""
        if authors is None or self._register.last_batch < 0:
            return explode_byline(self._table.read())
        unindexed_ids = self._table.written_after(self._register.last_batch).select(
            "_id"
        )
        article_ids = (
            self._register.look_up(authors, columns=1)
            .select("_id")
            .union(unindexed_ids)
        )
        return explode_byline(self._table.look_up(article_ids))

    def _extend_register(self) -> None:
        last_indexed_batch = self._register.last_batch
        if last_indexed_batch < 0 and self._table.has_index:
            articles = self._table.read()
        elif 0 <= last_indexed_batch <= self.last_batch - REGISTER_EVERY:
            articles = self._table.written_after(last_indexed_batch)
        else:
            return
        self._register.upsert(
            self.last_batch, explode_byline(articles).select("author", "_id").distinct()
        )
