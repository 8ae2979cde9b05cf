"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import dense_rank, lit, pmod, row_number, xxhash64

from bylines.functions import ColumnOrName

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SHARDS = 1024


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[Column],
    n: int,
    spread_by: str | None = None,
    share_places: bool = False,
) -> DataFrame:
    """Return the rows ranked in the top ``n`` of each group, with their 1-based rank in a ``place`` column.

    If ``share_places`` is set, tied rows get the same rank (dense ranking).

    Spark applies the window group limit in each task before the shuffle, so even a large group shuffles only a few
    rows per task. This optimisation is disabled when ``n`` exceeds a configured threshold. In that case, groups
    are salted with a hash of ``spread_by``, if given, and the limit is first applied to each shard.
    """
    rank_expr = dense_rank() if share_places else row_number()

    def filter_top_n(input_df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        rank = rank_expr.over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn("place", rank).filter(f"place <= {n}")

    if spread_by and n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = filter_top_n(df, *keys, pmod(xxhash64(spread_by), lit(_NUM_SHARDS)))
    return filter_top_n(df, *keys)
