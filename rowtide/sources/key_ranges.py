"""Range-partition stored rows by key so that lookups benefit from Spark's built-in pruning.

A key's *slot* is its value if it is a non-negative integer, which clusters recent IDs, or otherwise
a negative hash, which distributes keys evenly. Files are sorted by slot and partitioned by *block*,
a range of slots. A lookup reads only the blocks containing its keys, and Parquet statistics skip
most pages within them.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright, when, xxhash64

from rowtide.functions.values import parse_long

SLOT, BLOCK = "key_slot", "key_block"

# A block spans 2^MIN_BLOCK_BITS slots or, for larger values, all slots sharing BLOCK_DIGITS leading
# bits. Blocks therefore never wrap, and outlier IDs create at most a few thousand partitions.
MIN_BLOCK_BITS, BLOCK_DIGITS = 16, 8
HASH_BLOCK_BITS = 4
# Spark aggregates a batch's keys into at most MAX_CELLS ranges, which are then merged down to
# MAX_RANGES. With many more, the filter's generated code would be too large for the JVM to compile.
MAX_CELLS, MAX_RANGES = 4096, 64


def with_slots(rows: DataFrame, key: str) -> DataFrame:
    """Add the ``SLOT`` and ``BLOCK`` columns derived from a key column."""
    numeric_key = parse_long(f"string({key})")
    slot = when(numeric_key >= 0, numeric_key).otherwise(
        xxhash64(key).bitwiseOR(lit(-(2**63)))
    )
    shift_sql = f"greatest({MIN_BLOCK_BITS}, length(bin({SLOT})) - {BLOCK_DIGITS})"
    range_start_sql = f"shiftleft(shiftright({SLOT}, {shift_sql}), {shift_sql})"
    block_sql = (
        f"if({SLOT} < 0, shiftright({SLOT}, {63 - HASH_BLOCK_BITS}), {range_start_sql})"
    )
    return rows.withColumn(SLOT, slot).withColumn(BLOCK, expr(block_sql))


def build_range_filter(keys_df: DataFrame, name: str = SLOT) -> Column:
    """Build a scan filter covering a long column's values in ``keys_df``, excluding wide gaps."""
    for shift in range(0, 64, 8):
        bounds_df = keys_df.groupBy(shiftright(name, shift)).agg(
            F.min(name), F.max(name)
        )
        ranges = sorted(
            (low, high) for _, low, high in bounds_df.limit(MAX_CELLS + 1).collect()
        )
        if len(ranges) <= MAX_CELLS:
            break
    if not ranges:
        return lit(False)
    gaps = [(high, low) for (_, high), (low, _) in pairwise(ranges) if low - high > 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds_sql = f"{name} >= {ranges[0][0]}L AND {name} <= {ranges[-1][1]}L"
    return expr(f"{bounds_sql} AND {_build_gap_exclusion_sql(name, widest_gaps)}")


def _build_gap_exclusion_sql(name: str, gaps: list[tuple[int, int]]) -> str:
    """Build SQL excluding sorted open intervals, nested as a binary search to limit comparisons."""
    if not gaps:
        return "true"
    mid = len(gaps) // 2
    left_sql = (
        f"{name} <= {gaps[mid][0]}L AND {_build_gap_exclusion_sql(name, gaps[:mid])}"
    )
    right_sql = f"{name} >= {gaps[mid][1]}L AND {_build_gap_exclusion_sql(name, gaps[mid + 1 :])}"
    return f"({left_sql} OR {right_sql})"
