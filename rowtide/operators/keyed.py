"""Skew-tolerant aggregations and lookups by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from rowtide.functions.names import quoted
from rowtide.operators.small_side import MAX_BROADCAST_BYTES

MAX_BROADCAST_HASHES = MAX_BROADCAST_BYTES // 8


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(agg_exprs)`` with a hash of the keys as the leading grouping column.

    Sort-based aggregation then compares a single long instead of strings with a common prefix. A
    downstream join also gets its own shuffle of this side, which adaptive query execution (AQE)
    needs in order to split the other side's skewed partitions.
    """
    hashed = rows.withColumn("_key_hash", xxhash64(*keys))
    if not agg_exprs:
        return hashed.select("_key_hash", *keys).distinct().drop("_key_hash")
    return hashed.groupBy("_key_hash", *keys).agg(*agg_exprs).drop("_key_hash")


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first). Hot keys are reduced map-side."""
    return _select_row_per_key("max_by", rows, keys, order)


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first). Hot keys are reduced map-side."""
    return _select_row_per_key("min_by", rows, keys, order)


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``lookup``, which should be materialized or cached."""
    distinct_keys = aggregate(lookup, keys)
    candidates, _ = split_by_keys(rows, distinct_keys, keys)
    return candidates.join(distinct_keys, list(keys), "left_semi").select(
        *map(quoted, rows.columns)
    )


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose keys may occur in ``lookup`` and the rest, without a shuffle.

    Key hashes are broadcast if they fit the limit. Otherwise every row is a candidate match.
    """
    if lookup.count() > MAX_BROADCAST_HASHES:
        return rows, rows.where("false")
    key_hash = xxhash64(*keys)
    hashes = broadcast(lookup.select(key_hash.alias("_wanted")))
    hash_matches = key_hash == col("_wanted")
    return rows.join(hashes, hash_matches, "left_semi"), rows.join(
        hashes, hash_matches, "left_anti"
    )


def _select_row_per_key(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    values_sql = ", ".join(quoted(name) for name in rows.columns if name not in keys)
    order_sql = ", ".join(map(quoted, order))
    selected_row = expr(
        f"{agg_func}(struct({values_sql}), struct({order_sql})) AS _picked"
    )
    return aggregate(rows, keys, selected_row).selectExpr(
        *(
            quoted(name) if name in keys else f"_picked.{quoted(name)}"
            for name in rows.columns
        )
    )
