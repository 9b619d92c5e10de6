"""Merge-on-read tables for streaming upserts: batches are appended, then merged by key when read.

Upsert cost scales with batch size rather than table size. Merges are ordinary aggregations, so hot
keys are reduced map-side, whereas a per-key state function receives all of a key's rows in one task.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.functions.names import quoted
from rowtide.operators.keyed import latest, semi_join, split_by_keys
from rowtide.runtime.scratch import cached
from rowtide.sources.datasets import (
    REWRITE_RATIO,
    Dataset,
    Rewrite,
    create_empty_df,
    to_struct_type,
)
from rowtide.sources.key_ranges import BLOCK, SLOT, build_range_filter, with_slots

COMPACT_AFTER = 24


class KeyedTable:
    """A table with one row per key: the latest by ``order``, or the ``merge`` aggregation's result.

    If neither is given, rows that share a key must be identical. Rows matching the SQL predicate
    ``expired``, such as tombstones, are dropped once compaction has removed all older versions.

    ``by`` partitions the table by columns that are functionally dependent on the key.
    ``ranged_by``, which must also depend on the key, range-partitions and sorts the table, as
    needed for lookups in every batch. Lookups and compaction skip data a batch does not affect.

    Reads accept a batch token as ``without`` to see the table as it was before that batch, even
    when the batch is being replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        *,
        order: Sequence[str] = (),
        merge: Rewrite = lambda rows: rows.distinct(),
        by: Sequence[str] = (),
        ranged_by: str | None = None,
        expired: str = "false",
    ):
        self.schema = storage_schema = to_struct_type(schema)
        self.keys = list(keys)
        self.merge = partial(latest, keys=keys, order=order) if order else merge
        self._ranged_by = ranged_by
        self._expired = expired
        sort_columns = []
        if ranged_by:
            storage_schema = f"{self.schema.toDDL()}, {SLOT} bigint, {BLOCK} bigint"
            by, sort_columns = [*by, BLOCK], [SLOT]
        self.dataset = Dataset(
            spark, path, storage_schema, by=by, sorted_by=sort_columns, gather=False
        )

    def is_empty(self, without: str | None = None) -> bool:
        """Return True if nothing has been written yet."""
        return self.dataset.last(without) is None

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``, one per key, unless it is already initialized."""
        if self.is_empty():
            self.dataset.replace(self._placed(rows))

    def upsert(self, rows: DataFrame, token: str) -> None:
        """Merge a batch into the table, unless its token has already been committed."""
        self.put(self._merged(rows), token)

    def put(self, rows: DataFrame, token: str) -> None:
        """Like ``upsert``, for a batch that is already deduplicated by key."""
        if self.dataset.has(token):
            return
        # Compact before writing so the batch stays separate from earlier data, as replay requires.
        self.dataset.compact(
            lambda full_df: self._placed(
                self._merged(full_df).where(f"NOT ({self._expired})")
            ),
            COMPACT_AFTER,
            merge_newer=lambda delta_df: self._placed(self._merged(delta_df)),
        )
        self.dataset.append(self._placed(rows), token)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions.

        If the deltas are small relative to the base data, only their keys are shuffled and merged.
        """
        partition_commits = {
            p: commits
            for p, commits in self.dataset.parts().items()
            if parts is None or p in parts
        }
        base_parts = [
            commits[0].part(part) for part, commits in partition_commits.items()
        ]
        delta_parts = [
            commit.part(part)
            for part, commits in partition_commits.items()
            for commit in commits[1:]
        ]
        if not delta_parts:
            return self._own(self.dataset.load(base_parts))
        if self.dataset.size(base_parts) <= REWRITE_RATIO * self.dataset.size(
            delta_parts
        ):
            return self._merged(self.dataset.load(base_parts + delta_parts))
        delta_df = self.dataset.load(delta_parts)
        matched_df, unmatched_df = split_by_keys(
            self.dataset.load(base_parts), delta_df, self.keys
        )
        return self._merged(matched_df.unionByName(delta_df)).unionByName(
            self._own(unmatched_df)
        )

    def lookup(
        self,
        keys_df: DataFrame,
        on: Sequence[str] | None = None,
        *,
        without: str | None = None,
    ) -> DataFrame:
        """Return the rows matching ``keys_df`` on the full key, or on the key columns in ``on``.

        ``keys_df`` is read more than once, so it should be cached or materialized.
        """
        if self.is_empty(without):
            return create_empty_df(self.dataset.spark, self.schema)
        slotted_keys_df = self._placed(keys_df)
        stored_df = self.dataset.read(
            without=without, parts=self.dataset.parts_of(slotted_keys_df)
        )
        if self._ranged_by:
            stored_df = stored_df.where(build_range_filter(slotted_keys_df))
        return self._merged(semi_join(stored_df, keys_df, on or self.keys))

    @contextmanager
    def transition(
        self, token: str, on: Sequence[str] | None = None
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the before and after states of the rows affected by a committed batch.

        Affected rows match a batch row on the full key, or on the key columns in ``on``.
        """
        batch_df = self._own(self.dataset.written(token))
        before_df = self.lookup(batch_df, on, without=token)
        if self.is_empty(without=token):
            yield before_df, batch_df
        else:
            with cached(before_df):
                yield before_df, self.merge(before_df.unionByName(batch_df))

    def _own(self, rows: DataFrame) -> DataFrame:
        return rows.select(*map(quoted, self.schema.names))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._own(self.merge(self._own(rows)))

    def _placed(self, rows: DataFrame) -> DataFrame:
        return with_slots(rows, quoted(self._ranged_by)) if self._ranged_by else rows
