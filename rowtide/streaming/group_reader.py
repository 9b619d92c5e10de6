"""Read a JSON topic as a typed table on behalf of a consumer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from rowtide.functions.times import to_utc_ntz
from rowtide.operators.json_tables import decode_rows
from rowtide.operators.offsets import positions, get_unread_messages
from rowtide.operators.rejects import filter_accepted, rejected
from rowtide.runtime.scratch import cached
from rowtide.schemas import OFFSET_SCHEMA, POSITION_SCHEMA
from rowtide.sources.datasets import AppendOnlyDataset, Dataset
from rowtide.sources.set_aside import open_rejected_messages
from rowtide.streaming.runner import MicroBatchJob, get_run_id


class GroupReader(MicroBatchJob):
    """Resumes from a consumer group's committed offsets and records its own progress.

    ``commits`` is the log of offsets that consumer groups have committed externally. Starting
    offsets are fixed when a checkpoint is first used; after that, the checkpoint tracks progress.
    """

    name = "reader"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group: str,
        topic: str,
        schema: StructType,
        commits: DataFrame,
    ):
        self.rows = AppendOnlyDataset(
            spark, f"{path}/rows", f"{POSITION_SCHEMA}, {schema.toDDL()}"
        )
        self.set_aside = open_rejected_messages(spark, path)
        self._recorded = Dataset(spark, f"{path}/positions", OFFSET_SCHEMA)
        self._starts = Dataset(spark, f"{path}/starts", OFFSET_SCHEMA)
        self._reader = {"group_id": lit(group), "topic": lit(topic)}
        self._commits = commits.where(
            (col("group_id") == group) & (col("topic") == topic)
        )
        self._schema = schema

    def positions(self) -> DataFrame:
        """Return the consumer group's current offsets."""
        return positions(self._commits.unionByName(self._recorded.read()))

    def process(self, batch_df: DataFrame, token: str) -> None:
        self._starts.append(self.positions(), get_run_id(token))
        start_offsets_df = self._starts.written(get_run_id(token))
        with cached(
            decode_rows(get_unread_messages(batch_df, start_offsets_df), self._schema)
        ) as decoded_df:
            self.set_aside.append(rejected(decoded_df), token)
            self.rows.append(filter_accepted(decoded_df), token)
        self._recorded.replace(self._positions_after(batch_df, start_offsets_df), token)

    def _positions_after(
        self, batch_df: DataFrame, start_offsets_df: DataFrame
    ) -> DataFrame:
        commit_columns = {
            **self._reader,
            "committed_at": to_utc_ntz(current_timestamp()),
        }
        return (
            batch_df.selectExpr("msg_partition", "msg_offset + 1 AS next_offset")
            .withColumns(commit_columns)
            .unionByName(start_offsets_df)
            .unionByName(self._recorded.read())
            .groupBy("group_id", "topic", "msg_partition")
            .agg(*(F.max(name).alias(name) for name in ("next_offset", "committed_at")))
        )
