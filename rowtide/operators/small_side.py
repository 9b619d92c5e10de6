"""Broadcast a join side only after checking its size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rowtide.runtime.scratch import materialize

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 * 2**20
# Longer value lists are not worth inlining as literals in a query plan.
MAX_IN_LIST_VALUES = 200


class SmallSide:
    """A join side that is expected to be small, such as the routing rules.

    ``rows`` is a snapshot, so every output of a batch sees the same rows. Within the size limits,
    ``frame`` is that snapshot with a broadcast hint, so the large side is not shuffled. Otherwise
    the snapshot is a scratch table and joins shuffle, with adaptive query execution handling skew.
    """

    def __init__(self, rows: DataFrame):
        arrow_table = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if (
            arrow_table.num_rows <= MAX_BROADCAST_ROWS
            and arrow_table.nbytes <= MAX_BROADCAST_BYTES
        ):
            self._table = arrow_table
            self.rows = rows.sparkSession.createDataFrame(arrow_table, rows.schema)
            self.frame = broadcast(self.rows)
        else:
            self._table = None
            self.rows = self.frame = materialize(rows)

    def values(self, column: str) -> list | None:
        """Return a column's distinct non-null values, or None if a size limit is exceeded."""
        if self._table is None:
            return None
        distinct_values = self._table[column].drop_null().unique()
        return (
            distinct_values.to_pylist()
            if len(distinct_values) <= MAX_IN_LIST_VALUES
            else None
        )

    def repeats(self, other: "SmallSide") -> bool:
        """Check whether both sides are broadcastable and have the same rows in the same order."""
        return self._table is not None and self._table == other._table
