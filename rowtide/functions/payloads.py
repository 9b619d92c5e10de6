"""Column expressions for row payloads, which map column names to string values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    find_in_set,
    map_contains_key,
    map_entries,
    map_filter,
    sha2,
    sort_array,
    unhex,
    when,
)

ENTRIES_TYPE = "array<struct<key:string,value:string>>"


def sorted_entries(payload: Column | str) -> Column:
    """Return the map entries sorted by key. Unlike maps, these can be compared and grouped."""
    return sort_array(map_entries(payload))


def prune_payload(payload: Column | str, keys: Column | str) -> Column:
    """Keep the entries listed in the comma-separated ``keys``; missing keys are not added."""
    return map_filter(payload, lambda key, _: find_in_set(key, keys) > 0)


def diff_payload(payload: Column, other: Column) -> Column:
    """Return the ``payload`` entries that differ in ``other``, treating missing keys as null."""
    return map_filter(payload, lambda key, value: ~value.eqNullSafe(other[key]))


def merge_entries(payload: Column, overrides: Column) -> Column:
    """Merge ``overrides``, which may be null, into ``payload`` and return the sorted entries."""
    unchanged_fields = map_filter(
        payload, lambda key, _: ~map_contains_key(overrides, key)
    )
    merged = concat(map_entries(overrides), map_entries(unchanged_fields))
    return sort_array(when(overrides.isNull(), map_entries(payload)).otherwise(merged))


def digest(value: Column | str) -> Column:
    """Return a message's SHA-256 digest, to detect duplicates without shuffling full messages."""
    return unhex(sha2(value, 256))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator, for use as a top-level column.

    Catalyst inlines a plain projection into every filter that it pushes down, but not a generator.
    """
    return explode(array(expr))
