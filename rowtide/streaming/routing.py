"""Route a change stream to dimension tables using rules that can be updated at runtime."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from rowtide.functions.json_text import STRING_MAP
from rowtide.operators.envelopes import CHANGE_TYPES, WRITE_TYPES
from rowtide.operators.outcomes import (
    DROPPED_OUTCOMES,
    OUTCOMES,
    ROUTED,
    QUARANTINE_OUTCOMES,
    classify_messages,
)
from rowtide.operators.routing import build_enriched_envelopes
from rowtide.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from rowtide.sources.datasets import AppendOnlyDataset
from rowtide.sources.topics import Topic, build_records
from rowtide.streaming.configuration import RuleManager, RuleSource
from rowtide.streaming.runner import MicroBatchJob, RunOptions, run

log = logging.getLogger(__name__)

_OUTPUT_SCHEMA = (
    f"{MESSAGE_SCHEMA}, outcome string, source_db string, source_table string, change_type string, "
    "ts bigint, xid bigint, sink_table string, data map<string,string>, old map<string,string>"
)


class DimensionRouter(MicroBatchJob):
    """Writes routed changes partitioned by sink table and quarantines unroutable messages.

    Each batch is parsed once and written in one commit, so a message is routed or quarantined
    exactly once. Markers are counted and dropped, as are deletes unless ``propagate_deletes`` is
    set. If ``target`` is given, routed changes are also published to it at least once, as JSON
    envelopes with their original keys.

    By default there is no shuffle, so each task writes one file per sink table in its partition.
    Small files are compacted in later batches; ``gather`` adds a shuffle to write fewer, larger
    files up front.
    """

    name = "routing"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: RuleSource,
        *,
        propagate_deletes: bool = False,
        target: Topic | None = None,
        gather: bool = False,
    ):
        self._rules = rules
        self._target = target
        self._types = CHANGE_TYPES if propagate_deletes else WRITE_TYPES
        self._output = AppendOnlyDataset(
            spark,
            f"{path}/changes",
            _OUTPUT_SCHEMA,
            by=["outcome", "sink_table"],
            part_depth=1,
            gather=gather,
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        rules_df = self._rules()
        self._store(
            classify_messages(batch_df, rules_df, types=self._types, old=STRING_MAP),
            token,
        )
        if self._target is not None:
            envelopes_df = build_enriched_envelopes(
                batch_df, rules_df, "msg_time", "msg_key", types=self._types
            )
            self._target.send(build_records(envelopes_df, col("value")))

    def routed(self) -> DataFrame:
        """Return all changes routed so far."""
        return self._read(ROUTED).drop("outcome", "msg_key", "msg_value")

    def set_aside(self) -> DataFrame:
        """Return all quarantined messages in raw form, with the rejection ``reason``."""
        return self._read(*QUARANTINE_OUTCOMES).selectExpr(
            *MESSAGE_COLUMNS, "outcome AS reason"
        )

    def _store(self, classified_df: DataFrame, token: str) -> None:
        observation = Observation()
        count_exprs = [
            expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES
        ]
        is_routed = f"outcome = '{ROUTED}'"
        # Store the decoded payload for routed changes and the raw key and value for other messages.
        decoded_columns = {
            name: expr(f"if({is_routed}, {name}, NULL)") for name in ("data", "old")
        }
        raw_columns = {
            name: expr(f"if({is_routed}, NULL, {name})")
            for name in ("msg_key", "msg_value")
        }
        output_df = classified_df.observe(observation, *count_exprs).where(
            ~col("outcome").isin(*DROPPED_OUTCOMES)
        )
        if self._output.append(
            output_df.withColumns(decoded_columns | raw_columns), token
        ):
            log.info("Batch %s: %s", token, observation.get)

    def _read(self, *outcomes: str) -> DataFrame:
        return self._output.read(
            parts=[f"by_outcome={outcome}" for outcome in outcomes]
        )


def run_live_routing(
    router: MicroBatchJob,
    messages_df: DataFrame,
    rule_manager: RuleManager,
    rule_log_df: DataFrame,
    options: RunOptions,
) -> None:
    """Run a router and its rule manager concurrently; each batch uses the rules received so far.

    The backlog of rule changes is drained first. Otherwise, on startup or after long downtime, the
    router would race the rule manager and quarantine changes whose rules exist but are not loaded.
    """
    rule_manager.run(rule_log_df, replace(options, drain=True))
    run(
        {
            rule_manager.name: rule_manager.writer(rule_log_df),
            router.name: router.writer(messages_df),
        },
        options,
    )
