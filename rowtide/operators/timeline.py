"""Skew-resistant window functions over each key's ordered rows.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. A ``Timeline`` first splits
hot keys into slices of consecutive rows, using sampled range boundaries. Each slice is scanned
independently and then combined with a one-row aggregate of the preceding or following slices.
Sampling only affects load balancing: any boundaries give the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from rowtide.functions.names import quoted

# Use several slices per task so that a hot key's slices are distributed evenly.
SLICES_PER_TASK = 8
MAX_SLICES = 32_768
MIN_SLICE_ROWS = 10_000
SAMPLES_PER_SLICE = 16
# Inputs up to this size are not worth sampling: a single task can sort them.
UNSLICED_ROWS = 200_000

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """An associative aggregation of ``value`` over the rows before or after the current row."""

    value: Column
    summarise: Callable[[Column, Column], Column]
    over: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value among the key's preceding rows."""
    return Scan(
        value,
        summarise=lambda value, sort_key: max_by(
            value, when(value.isNotNull(), sort_key)
        ),
        over=lambda name, window: last(name, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        combine=coalesce,
    )


def first_after(value: Column) -> Scan:
    """Build a scan for the first non-null value among the key's following rows."""
    return Scan(
        value,
        summarise=lambda value, sort_key: min_by(
            value, when(value.isNotNull(), sort_key)
        ),
        over=lambda name, window: expr(f"lead({name}) ignore nulls").over(window),
        combine=coalesce,
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum value among the key's preceding rows."""
    return Scan(
        value,
        summarise=lambda value, _: F.max(value),
        over=lambda name, window: F.max(name).over(_preceding_rows_frame(window)),
        combine=greatest,
    )


def count_before(condition: Column) -> Scan:
    """Build a scan that counts the key's preceding rows matching ``condition``."""
    return Scan(
        condition.cast("long"),
        summarise=lambda value, _: F.sum(value),
        over=lambda name, window: zeroifnull(
            F.sum(name).over(_preceding_rows_frame(window))
        ),
        combine=lambda slice_count, offset: slice_count + zeroifnull(offset),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Any number of scans and filters share one shuffle.

    ``is_cut`` is true for rows whose key was split into slices; it is None if no key was split.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Build a timeline. ``rows`` is read several times, so it should be materialized or cached.

        Rows with a null key must not supply values to a scan.
        """
        key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
        point = struct(expr(f"{key_hash} AS key_hash"), *order)
        points = rows.select(point.alias("point"))
        boundaries = _compute_slice_boundaries(points)
        if not boundaries:
            return cls(rows, tuple(keys), tuple(order))
        # Embed the boundaries in the plan as one constant array; a join would copy them to every row.
        boundaries_json = lit(
            "[" + ",".join(boundary.text for boundary in boundaries) + "]"
        )
        boundary_array = from_json(
            boundaries_json,
            ArrayType(points.schema["point"].dataType),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        slice_index = _bisect_right(sort_array(boundary_array), len(boundaries), point)
        hot_key_hashes = ", ".join({f"{boundary.key_hash}L" for boundary in boundaries})
        is_hot_key = expr(f"{key_hash} IN ({hot_key_hashes})")
        sliced_df = rows.withColumn(
            "_slice", when(is_hot_key, slice_index).otherwise(0)
        )
        return cls(sliced_df, tuple(keys), tuple(order), is_hot_key)

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added by scans."""
        return self.frame.drop("_slice")

    def where(self, condition: Column) -> "Timeline":
        """Filter the rows; subsequent scans only see those matching ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **scans: Scan) -> "Timeline":
        """Add one column per scan."""
        partition_cols = (
            [*self.keys, "_slice"] if self.is_cut is not None else list(self.keys)
        )
        values_df = self.frame.withColumns(
            {name: scan.value for name, scan in scans.items()}
        )
        slice_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        result_df = values_df.withColumns(
            {name: scan.over(name, slice_window) for name, scan in scans.items()}
        )
        if self.is_cut is not None:
            combined_cols = {
                name: scan.combine(col(name), col("_beyond")[name])
                for name, scan in scans.items()
            }
            cross_slice_df = self._beyond_slices(values_df, scans)
            result_df = (
                result_df.join(cross_slice_df, partition_cols, "left")
                .withColumns(combined_cols)
                .drop("_beyond")
            )
        return replace(self, frame=result_df)

    def _beyond_slices(self, values_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """For each slice of a hot key, evaluate every scan over the preceding or following slices."""
        sort_key = struct(*self.order)
        slice_aggregates = (
            values_df.where(self.is_cut)
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    scan.summarise(col(name), sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy("_slice")
        scan_results = struct(
            *(scan.over(name, key_window).alias(name) for name, scan in scans.items())
        )
        return slice_aggregates.select(
            *self.keys, "_slice", scan_results.alias("_beyond")
        )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_slice_boundaries(points: DataFrame) -> list[Row]:
    """Sample slice boundaries for hot keys, returning each one's ``key_hash`` and JSON ``text``.

    Slice size grows with the input, so there are never many more than ``MAX_SLICES`` boundaries.
    """
    row_count = points.count()
    if row_count <= UNSLICED_ROWS:
        return []
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(
        MIN_SLICE_ROWS, row_count // min(MAX_SLICES, num_partitions * SLICES_PER_TASK)
    )
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    rank = row_number().over(Window.partitionBy("point.key_hash").orderBy("point"))
    return (
        points.sample(stride / rows_per_slice, seed=0)
        .withColumn("rank", rank)
        .where(f"rank % {stride} = 0")
        .select(
            "point.key_hash",
            to_json("point", _MICROSECOND_TIMESTAMP_OPTIONS).alias("text"),
        )
        .collect()
    )


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    steps = lit([2**power for power in reversed(range(length.bit_length()))])

    def search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            next_count = count + step
            return when(
                get(sorted_array, next_count - 1) <= target, next_count
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)

    # Bind the value to a lambda variable so it is evaluated once rather than at every step.
    return transform(array(value), search)[0]
