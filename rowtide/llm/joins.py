"""Helpers for skew-aware, broadcast and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

# With a few fixed-width columns per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_KEYS = 500_000
# Once this many hot keys are split off, no remaining key has more than 1/HOT_KEYS of the rows.
HOT_KEYS = 4096
# Keys with fewer rows than this cannot skew a task.
MIN_HOT_KEY_ROWS = 32


def skew_join(
    rows: DataFrame, key_stats: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Inner join ``rows`` with ``key_stats``, handling hot keys separately to avoid skew.

    ``key_stats`` has one narrow row per ``key``, with the key's row count in ``count_column``.
    The ``HOT_KEYS`` most frequent keys use a broadcast join; only the remaining rows are shuffled.
    Both inputs are read repeatedly, so they should be materialized. Without any hot keys this is a
    plain join, which reads ``rows`` once.
    """
    hot_key_candidates = key_stats.where(col(count_column) >= MIN_HOT_KEY_ROWS)
    if hot_key_candidates.isEmpty():
        return rows.join(key_stats, key)
    hot_keys = broadcast(
        hot_key_candidates.orderBy(desc(count_column), key).limit(HOT_KEYS)
    )
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys, key, "left_anti").join(key_stats, key)
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width columns if it is small enough."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    left, right = left.alias("left_side"), right.alias("right_side")
    join_condition = [
        col(f"left_side.{key}").eqNullSafe(col(f"right_side.{key}")) for key in keys
    ]
    joined = left.join(right, join_condition, how)
    if how in ("left_semi", "left_anti"):
        return joined
    right_columns = [f"right_side.{name}" for name in right.columns if name not in keys]
    return joined.select("left_side.*", *right_columns)
