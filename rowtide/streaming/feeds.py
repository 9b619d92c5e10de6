"""Stateful jobs: deduplication, a change feed and a buffered dimension lookup.

Records are processed in strict arrival order within a batch, and in batch order across batches.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from rowtide.functions.json_text import EMPTY_SCHEMA, string_schema
from rowtide.functions.payloads import ENTRIES_TYPE, digest, sorted_entries
from rowtide.functions.times import SECONDS_PER_HOUR
from rowtide.operators.envelopes import decode_envelopes
from rowtide.operators.facts import (
    FactLookup,
    extract_facts_and_versions,
    lookup_on_arrival,
)
from rowtide.operators.keyed import earliest
from rowtide.operators.routing import route_changes
from rowtide.operators.timeline import Timeline, max_before
from rowtide.runtime.scratch import cached, staged_briefly
from rowtide.schemas import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    CHANGE_ORDER,
    CHANGE_ORDER_SCHEMA,
    DIMENSION_ROW_KEY,
    POSITION_SCHEMA,
)
from rowtide.sources.datasets import AppendOnlyDataset, Dataset
from rowtide.sources.keyed_tables import KeyedTable
from rowtide.streaming.configuration import RuleSource
from rowtide.streaming.runner import MicroBatchJob


class Deduplicator(MicroBatchJob):
    """Deduplicates byte-identical envelopes, keeping the first no matter how far apart they arrive.

    The state holds only a digest of each envelope. Duplicates have the same ``ts``, so digests are
    range-partitioned by it and each batch looks up only its own time ranges.
    """

    name = "dedup"

    def __init__(self, spark: SparkSession, path: str):
        state_schema = "ts bigint, digest binary"
        output_schema = f"{ARRIVAL_SCHEMA}, value string, {state_schema}"
        self._output = AppendOnlyDataset(spark, f"{path}/messages", output_schema)
        self._seen = KeyedTable(
            spark, f"{path}/seen", state_schema, ["digest"], ranged_by="ts"
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        envelopes_df = decode_envelopes(batch_df, data=EMPTY_SCHEMA).where(
            "NOT malformed"
        )
        hashed_df = envelopes_df.select(
            "ts",
            digest("msg_value").alias("digest"),
            *ARRIVAL_ORDER,
            col("msg_value").cast("string").alias("value"),
        )
        deduped_df = earliest(hashed_df, ["digest"], ARRIVAL_ORDER)
        # Skip caching for the first batch (often a large backlog), as there is no state to look up.
        with (
            nullcontext() if self._seen.is_empty(without=token) else cached(deduped_df)
        ):
            seen_df = self._seen.lookup(deduped_df, without=token)
            self._output.append(deduped_df.join(seen_df, "digest", "left_anti"), token)
        self._seen.put(self._output.written(token), token)

    def read(self) -> DataFrame:
        """Return the deduplicated messages emitted so far."""
        return self._output.read().drop("ts", "digest")


class ChangeFeed(MicroBatchJob):
    """Emits only changes that modify a dimension row, ignoring stale out-of-order changes."""

    name = "feed"

    def __init__(self, spark: SparkSession, path: str, rules: RuleSource):
        key_schema = "sink_table string, row_key string"
        output_schema = f"{POSITION_SCHEMA}, {key_schema}, action string, ts bigint, data {ENTRIES_TYPE}"
        self.output = AppendOnlyDataset(spark, f"{path}/feed", output_schema)
        self._rules = rules
        self._held = KeyedTable(
            spark,
            f"{path}/held",
            f"{key_schema}, {CHANGE_ORDER_SCHEMA}, data {ENTRIES_TYPE}",
            DIMENSION_ROW_KEY,
            order=CHANGE_ORDER,
            ranged_by="row_key",
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        routed_df = (
            route_changes(batch_df, self._rules())
            .where("row_key IS NOT NULL")
            .select(
                *DIMENSION_ROW_KEY,
                "msg_time",
                *CHANGE_ORDER,
                sorted_entries("data").alias("data"),
            )
        )
        change = struct(*CHANGE_ORDER, "data")
        is_update = (change > col("before")) & expr("data != before.data")
        action = when(isnull("before"), "insert").when(is_update, "update")
        with (
            staged_briefly(routed_df) as changes_df,
            cached(self._held.lookup(changes_df, without=token)) as state_df,
        ):
            # State rows have a null arrival time, so they sort before this batch's changes.
            combined_df = changes_df.unionByName(state_df, allowMissingColumns=True)
            timeline = Timeline.of(combined_df, DIMENSION_ROW_KEY, ARRIVAL_ORDER)
            feed_df = timeline.scan(before=max_before(change)).rows.withColumn(
                "action", action
            )
            self.output.append(feed_df.dropna(subset=["msg_time", "action"]), token)
            self._held.upsert(changes_df, token)


class FactEnricher(MicroBatchJob):
    """Enriches facts from a live dimension, buffering unmatched facts until a match or a timeout.

    The timeout is measured using the topic's arrival timestamps, so replays are deterministic.
    """

    name = "facts"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: RuleSource,
        lookup: FactLookup,
        max_wait_seconds: int = SECONDS_PER_HOUR,
    ):
        fact_field = f"fact struct<{string_schema(*lookup.fact_members).toDDL()}>"
        version_field = (
            f"version struct<{string_schema(*lookup.dimension_members).toDDL()}>"
        )
        base_schema = f"row_key string, {ARRIVAL_SCHEMA}"
        output_schema = f"{base_schema}, {fact_field}, status string, {version_field}"
        self.output = AppendOnlyDataset(spark, f"{path}/facts", output_schema)
        self._waiting = Dataset(
            spark, f"{path}/waiting", f"{base_schema}, {fact_field}"
        )
        self._versions = KeyedTable(
            spark,
            f"{path}/versions",
            f"{base_schema}, {version_field}",
            ["row_key"],
            order=ARRIVAL_ORDER,
            ranged_by="row_key",
        )
        self._rules = rules
        self._lookup = lookup
        self._patience = max_wait_seconds

    def process(self, batch_df: DataFrame, token: str) -> None:
        (max_arrival_time,) = batch_df.select(F.max("msg_time")).first()
        if max_arrival_time is None:
            return
        pending_df = self._waiting.read(without=token)
        incoming_df = extract_facts_and_versions(
            batch_df, self._rules(), self._lookup
        ).drop("ts", "xid")
        # Pending facts have no stored dimension version, so only this batch's keys need a lookup.
        with (
            cached(incoming_df),
            cached(self._versions.lookup(incoming_df, without=token)) as versions_df,
        ):
            state_df = pending_df.unionByName(versions_df, allowMissingColumns=True)
            combined_df = incoming_df.unionByName(state_df, allowMissingColumns=True)
            with cached(
                lookup_on_arrival(combined_df, self._patience, max_arrival_time)
            ) as facts_df:
                self.output.append(facts_df.where("status IS NOT NULL"), token)
                self._waiting.replace(facts_df.where("status IS NULL"), token)
            self._versions.upsert(incoming_df.where("version IS NOT NULL"), token)

    def finish(self) -> None:
        """Flush pending facts with status ``missing`` at the end of the input."""
        pending_df = self._waiting.read()
        if pending_df.isEmpty():
            return
        token = f"end.{self._waiting.commits()[-1].number}"
        null_version = lit(None).cast(self.output.schema["version"].dataType)
        unmatched_df = pending_df.withColumns(
            {"status": lit("missing"), "version": null_version}
        )
        self.output.append(unmatched_df, token)
        self._waiting.replace(pending_df.limit(0), token)
