"""Skewed joins, where a few hot keys, such as a news agency or a frequently cited page, dominate one side.

``Lookup`` measures the other side, then either broadcasts it or salts the hot keys. Iterative algorithms, whose
other side changes on every iteration, use ``salted_join``. Pre-aggregated tables use ``null_safe_join``, which
leaves skew handling to adaptive query execution (AQE).
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, xxhash64

from bylines.workspace import Workspace

# Broadcast a lookup only if its measured uncompressed size is within this limit.
BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SHARD = 50_000
# Caps the size of the hot key broadcast. Any key beyond the cap has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000

_BYTES_PER_FIELD = 16


class Lookup:
    """A materialized lookup table with one or a few rows per ``key``, for joining to fact tables.

    The ``matches`` column estimates the number of matching fact rows for each key.
    """

    def __init__(
        self, workspace: Workspace, rows: DataFrame, key: str, matches: str = "count"
    ):
        self.rows, stats = workspace.keep_measured(
            rows, size=F.sum(_estimate_row_bytes(rows)), hot=F.max(is_hot_key(matches))
        )
        self._workspace = workspace
        self._key = key
        self._matches = matches
        self._is_small = (stats["size"] or 0) <= BROADCAST_BYTES
        self._is_skewed = bool(stats["hot"])

    @cached_property
    def hot(self) -> DataFrame | None:
        """The materialized result of ``find_hot_keys``, or None if there are no hot keys."""
        return (
            self._workspace.keep(find_hot_keys(self.rows, self._key, self._matches))
            if self._is_skewed
            else None
        )

    def attach(
        self,
        facts: DataFrame,
        *columns: str,
        spread_by: str,
        on: str | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Add ``columns`` (SQL expressions over the lookup) to ``facts`` with a null-safe inner or left join.

        ``on`` is the join key in ``facts`` and must have the lookup key's type. See ``salted_join`` for ``spread_by``.
        """
        on = on or self._key
        lookup = self.rows.selectExpr(f"`{self._key}` AS `{on}`", *columns)
        if self._is_small:
            return null_safe_join(facts, broadcast(lookup), on, how=how)
        facts, lookup = _add_salt(facts, lookup, on, self.hot, spread_by)
        return null_safe_join(facts, lookup, "_salt", on, how=how).drop("_salt")


def null_safe_join(
    facts: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``facts``.

    Null-safe equality makes Spark shuffle both sides immediately before the join, even a side that is already
    aggregated on the keys. AQE needs that plan shape to split a hot key across tasks.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: DataFrame | None,
    spread_by: str,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join to a ``lookup`` with few rows per key. ``key`` and ``also_on`` must be non-null columns.

    Fact rows with a ``hot`` key are sharded by a hash of the ``spread_by`` column, and the matching lookup rows
    are replicated to each shard. Other keys use a single shard, so the lookup barely grows. Hashing keeps the
    salt deterministic across task retries. ``hot`` affects only the partitioning, never the result.
    """
    if hot is None:
        return facts.join(lookup, [key, *also_on], how)
    facts, lookup = _add_salt(facts, lookup, key, hot, spread_by)
    return facts.join(lookup, ["_salt", key, *also_on], how).drop("_salt")


def is_hot_key(rows: str) -> Column:
    """Return whether a key's row count, in the ``rows`` column, is too large for one task."""
    return col(rows) > ROWS_PER_SHARD


def find_hot_keys(key_counts: DataFrame, key: str, rows: str = "count") -> DataFrame:
    """Return the hash and required shard count of each hot key, given per-key counts in the ``rows`` column."""
    hot_key_groups = key_counts.filter(is_hot_key(rows)).groupBy(
        xxhash64(key).alias("_hot")
    )
    shard_counts = hot_key_groups.agg(
        ceil(F.max(rows) / ROWS_PER_SHARD).alias("_shards")
    )
    return shard_counts.orderBy(desc("_shards"), "_hot").limit(MAX_HOT_KEYS)


def hot_keys_among(facts: DataFrame, key: str, size: int) -> DataFrame | None:
    """Find the hot keys in a table of ``size`` rows. Return None without counting if it is too small to have any."""
    return (
        find_hot_keys(facts.groupBy(key).count(), key)
        if size > ROWS_PER_SHARD
        else None
    )


def _add_salt(
    facts: DataFrame, lookup: DataFrame, key: str, hot: DataFrame | None, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column, a hash of the key and its shard, to both sides.

    As the leading join key, it also sorts much faster than long keys with a common prefix, such as URLs.
    """
    if hot is None:
        return facts.withColumn("_salt", xxhash64(key)), lookup.withColumn(
            "_salt", xxhash64(key)
        )

    def with_salt(rows: DataFrame, shard_expr: str) -> DataFrame:
        with_shard_counts = rows.join(
            broadcast(hot), expr(f"xxhash64(`{key}`) = _hot"), "left"
        )
        sharded = with_shard_counts.selectExpr(
            "* EXCEPT (_hot, _shards)", f"{shard_expr} AS _shard"
        )
        return sharded.selectExpr(
            "* EXCEPT (_shard)", f"xxhash64(`{key}`, _shard) AS _salt"
        )

    return (
        with_salt(facts, f"pmod(xxhash64(`{spread_by}`), coalesce(_shards, 1))"),
        with_salt(lookup, "explode(sequence(0L, coalesce(_shards, 1) - 1))"),
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an upper bound on row size. In nested values, every eight bytes yield at least two JSON characters."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(rows.columns)}L"]
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith(("array", "struct", "map")):
            size_exprs.append(f"4L * coalesce(octet_length(to_json(`{name}`)), 0)")
    return expr(" + ".join(size_exprs))
