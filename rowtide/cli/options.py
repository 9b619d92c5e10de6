"""Shared CLI options and helpers that resolve them to job inputs."""

from argparse import ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.changelogs import Changelog
from rowtide.operators.rules import ConfigTable, rule_steps, snapshot_to_steps
from rowtide.plans.catalog import PLANS
from rowtide.schemas import RULE_SCHEMA
from rowtide.sources.addresses import open_topic, read_log, stream_log
from rowtide.sources.datasets import create_empty_df
from rowtide.sources.topics import KafkaTopic, Topic, deduplicate_records
from rowtide.streaming.configuration import load_rules_from_log
from rowtide.streaming.copies import DeduplicatingJob
from rowtide.streaming.runner import MicroBatchJob, RunOptions


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("settings are written KEY=VALUE")
    return key.strip(), value.strip()


def _read_settings_file(path: str) -> dict[str, str]:
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return dict(
        _parse_setting(line) for line in lines if line and not line.startswith("#")
    )


def _parse_config_table(text: str) -> ConfigTable:
    return ConfigTable(*text.split(".", 1))


def _option(metavar: str, help_text: str, **kwargs: Any) -> dict[str, Any]:
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return {"metavar": metavar, "help": help_text + default_suffix, **kwargs}


def _flag(help_text: str) -> dict[str, Any]:
    return {"action": "store_true", "help": help_text}


OPTIONS = {
    # Topics and change logs: kafka://SERVERS/NAME, or a directory of Parquet files.
    "source": _option(
        "ADDRESS", "the database's change log: kafka://SERVERS/NAME or a folder"
    ),
    "topic": _option("ADDRESS", "the topic: kafka://SERVERS/NAME or a folder"),
    "target": _option("ADDRESS", "the topic to publish to"),
    "group": _option(
        "NAME", "consumer group; each keeps its own progress in the checkpoint"
    ),
    "carts": _option("ADDRESS", "the keyed topic of cart lines"),
    "start": _option(
        "WHERE",
        "earliest or latest: where a first run begins (default: latest on Kafka, else earliest)",
        choices=("earliest", "latest"),
    ),
    "drop-copies": {
        "action": BooleanOptionalAction,
        "help": "take a record that was published twice only once (default: on Kafka)",
    },
    "read-option": _option(
        "KEY=VALUE",
        "option of Spark's source, such as startingOffsets=latest or maxFilesPerTrigger=100",
        type=_parse_setting,
        action="append",
    ),
    "kafka-config": _option(
        "FILE",
        "KEY=VALUE lines for Spark's Kafka connector, such as logins",
        type=_read_settings_file,
    ),
    # Rules.
    "rules": _option("PATH", "Parquet snapshot of the configuration table"),
    "rule-changes": _option("ADDRESS", "change log of the configuration table"),
    "config-table": _option(
        "DB.TABLE",
        "the configuration table's name in --rule-changes",
        type=_parse_config_table,
    ),
    # Source tables.
    "database": _option("NAME", "the source database"),
    "table": _option("NAME", "the source table"),
    "columns": _option("DDL", "the table's columns, such as 'id bigint, name string'"),
    "key": _option("COLUMN", "the table's key column", default="id"),
    "keys": _option("COLUMN", "the columns of the message key", nargs="+"),
    "dump": _option("PATH", "Parquet dump of the source table, with a read_at column"),
    "rows": _option("PATH", "the Parquet table to publish"),
    "cells": _option(
        "PATH", "Parquet cells of an earlier store, taken over on the first run"
    ),
    "commits": _option(
        "PATH", "Parquet log of the positions that groups have committed"
    ),
    "routed": _option("PATH", "the output of the command route"),
    "data": _option("PATH", "folder of the shop's tables"),
    # Outputs.
    "output": _option("PATH", "folder for the job's outputs"),
    "store": _option("PATH", "folder of the dimension store"),
    "tables": _option(
        "PATH", "after draining, also write the rows there as plain tables"
    ),
    "catalog-database": _option(
        "NAME", "also create the tables in this database of the catalog"
    ),
    "store-schema": _option(
        "NAME", "schema in the external SQL store", default="DIM_STORE"
    ),
    "external": _flag(
        "also write the statements that create the tables in an external store"
    ),
    "connect": _option(
        "MODULE:FUNCTION", "opens a DB-API connection to the external store"
    ),
    "console": _flag("also print what is published"),
    # Streaming execution.
    "checkpoint": _option("PATH", "folder for the job's progress; reuse it to resume"),
    "interval": _option(
        "DURATION", "time between batches", default=RunOptions.interval
    ),
    "drain": _flag("work off what is there and stop"),
    "restarts": _option(
        "N", "restarts after a failure", type=int, default=RunOptions.restarts
    ),
    "restart-seconds": _option(
        "S", "pause before a restart", type=float, default=RunOptions.restart_seconds
    ),
    # Job-specific options.
    "propagate-deletes": _flag("route deletes too instead of dropping them"),
    "gather": _flag("shuffle each batch into few files per sink table"),
    "query": _option(
        "SQL", "query of the view topic_db; without one all its rows are stored"
    ),
    "partitions": _option("N", "partitions of the target topic", type=int, default=12),
    "first-day": _option("DATE", "first day to write", type=date.fromisoformat),
    "last-day": _option("DATE", "last day to write", type=date.fromisoformat),
    "plan": _option("NAME", "one of: %(choices)s", choices=sorted(PLANS)),
}

# Shared groups of optional arguments.
READ_OPTIONS = "read-option kafka-config"
RULE_OPTIONS = "rules rule-changes config-table"
STREAM_OPTIONS = f"group interval drain restarts restart-seconds {READ_OPTIONS}"
TOPIC_READ_OPTIONS = f"drop-copies {READ_OPTIONS}"
TOPIC_STREAM_OPTIONS = f"drop-copies {STREAM_OPTIONS}"


class Inputs:
    """Resolves a command's parsed options to topics, DataFrames and run settings."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self._args = args

    def topic(self, address: str) -> Topic:
        """Open a topic for publishing or as a secondary input."""
        return open_topic(address, kafka_options=self._args.kafka_config)

    def main_input(self, address: str) -> Topic:
        """Open the primary topic or change log with the consumer group and read options."""
        group = getattr(self._args, "group", None)
        options = dict(self._args.read_option or ())
        return open_topic(address, group, options, self._args.kafka_config)

    def messages(self) -> DataFrame:
        """Read the topic as a batch DataFrame, deduplicating records if enabled."""
        messages = self.main_input(self._args.topic).read(self.spark)
        return deduplicate_records(messages) if self._drops_copies() else messages

    def following(self, job: MicroBatchJob) -> MicroBatchJob:
        """Return the job, wrapped in a ``DeduplicatingJob`` if deduplication is enabled."""
        if not self._drops_copies():
            return job
        return DeduplicatingJob(
            self.spark, f"{self.run_options().checkpoint}/{job.name}-origins", job
        )

    def follow(self, job: MicroBatchJob) -> None:
        """Run a job on the topic's stream."""
        self.following(job).run(self.message_stream(), self.run_options())

    def message_stream(self) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return self.main_input(self._args.topic).stream(self.spark)

    def log(self) -> DataFrame:
        """Read the change log as a batch DataFrame."""
        return read_log(self.spark, self.main_input(self._args.source))

    def log_stream(self) -> DataFrame:
        """Read the change log as a streaming DataFrame."""
        return stream_log(self.spark, self.main_input(self._args.source))

    def table(self, path: str | None, schema: str) -> DataFrame:
        """Read Parquet with the given schema, or return an empty DataFrame if ``path`` is None."""
        if path is None:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def rule_snapshot(self) -> DataFrame:
        """Read the initial rules, which may be empty if the change log has its own snapshot."""
        return self.table(self._args.rules, RULE_SCHEMA)

    def rule_log_stream(self) -> DataFrame:
        """Read the configuration table's change log as a streaming DataFrame."""
        return stream_log(self.spark, self.topic(self._args.rule_changes))

    def rules(self) -> DataFrame:
        """Return the current rules, reloaded on each call."""
        if self._args.rule_changes is None:
            return self.rule_snapshot()
        rule_topic = self.topic(self._args.rule_changes)
        return load_rules_from_log(
            self.rule_snapshot(), rule_topic, self._args.config_table
        )

    def rule_steps(self) -> DataFrame:
        """Return the full rule history, reloaded on each call."""
        if self._args.rule_changes is None:
            return snapshot_to_steps(self.rule_snapshot())
        changes = read_log(self.spark, self.topic(self._args.rule_changes))
        return rule_steps(self.rule_snapshot(), changes, self._args.config_table)

    def changelog(self) -> Changelog:
        """Return the changelog definition (schema and key columns) for a keyed topic."""
        return Changelog(self._args.columns, tuple(self._args.keys))

    def run_options(self) -> RunOptions:
        """Build the streaming job's checkpoint, trigger and restart options."""
        args = self._args
        checkpoint = (
            f"{args.checkpoint}/{args.group}" if args.group else args.checkpoint
        )
        restart_policy = args.restarts, args.restart_seconds
        return RunOptions(checkpoint, args.interval, args.drain, *restart_policy)

    def _drops_copies(self) -> bool:
        override = getattr(self._args, "drop_copies", None)
        return (
            isinstance(self.topic(self._args.topic), KafkaTopic)
            if override is None
            else override
        )


Action = Callable[[Inputs, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A command handler and the names of its required and optional ``OPTIONS``."""

    run: Action
    required: list[str]
    optional: list[str]


def command(required: str, optional: str = "") -> Callable[[Action], Command]:
    """Declare a CLI command that takes its name and help from the function's name and docstring."""
    return lambda handler: Command(handler, required.split(), optional.split())
