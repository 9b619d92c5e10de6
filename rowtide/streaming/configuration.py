"""Track changes to the configuration table and provide the active rules to running jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowtide.operators.rules import (
    STEP_ORDER,
    STEP_SCHEMA,
    ConfigTable,
    get_current_rules,
    decode_rule_events,
    normalize_rules,
    events_to_steps,
    is_creatable,
    rule_steps,
    snapshot_to_steps,
    stored_rules,
)
from rowtide.operators.small_side import SmallSide
from rowtide.runtime.scratch import cached
from rowtide.sources.addresses import read_log
from rowtide.sources.dimension_tables import TableRegistry
from rowtide.sources.keyed_tables import KeyedTable
from rowtide.sources.set_aside import open_rejected_log_rows
from rowtide.sources.sql_store import ExternalTables
from rowtide.sources.topics import Topic
from rowtide.streaming.runner import MicroBatchJob

# Returns the active rules. Jobs call it for every batch, so rule changes need no restart.
RuleSource = Callable[[], DataFrame]
# Like RuleSource, but returns every rule change (step), for jobs that route by historical rules.
StepSource = Callable[[], DataFrame]


def load_rules_from_log(
    snapshot_df: DataFrame, changelog_topic: Topic, config: ConfigTable
) -> DataFrame:
    """Return the current rules by applying the configuration table's changelog to a snapshot."""
    return get_current_rules(
        rule_steps(
            snapshot_df, read_log(snapshot_df.sparkSession, changelog_topic), config
        )
    )


def with_table_creation(
    source: RuleSource | StepSource,
    tables: TableRegistry,
    to_rules: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> RuleSource | StepSource:
    """Wrap a rule or step source so that it creates missing sink tables before returning."""
    previous: SmallSide | None = None

    def load() -> DataFrame:
        nonlocal previous
        current = SmallSide(source())
        if previous is None or not current.repeats(previous):
            tables.create_missing(to_rules(current.rows))
            previous = current
        return current.rows

    return load


class RuleManager(MicroBatchJob):
    """Stores the current rules and creates each sink table when a rule first references it.

    A sink table is created in ``tables`` and in the ``external`` store before its rule is
    published, so rows are never routed to a missing table. If creation fails, the rule stays
    unpublished. A rule whose table the external store cannot support only deactivates the previous
    rule. ``current`` is a ``RuleSource`` that jobs in other applications can also use.
    """

    name = "rules"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        config: ConfigTable,
        tables: TableRegistry | None = None,
        external: ExternalTables | None = None,
    ):
        self.config = config
        self.tables = tables
        self.external = external
        self.set_aside = open_rejected_log_rows(spark, path)
        self._steps = KeyedTable(
            spark, f"{path}/rules", STEP_SCHEMA, ["source_table"], order=STEP_ORDER
        )

    def load_snapshot(self, snapshot_df: DataFrame) -> None:
        """Bootstrap from a snapshot of the configuration table, unless the job has already run."""
        if self._steps.is_empty():
            self._steps.seed(self._admit(snapshot_to_steps(snapshot_df), "snapshot"))

    def process(self, batch_df: DataFrame, token: str) -> None:
        with cached(decode_rule_events(batch_df)) as events_df:
            malformed_df = events_df.where("malformed").withColumn(
                "reason", lit("malformed")
            )
            self.set_aside.append(malformed_df, token)
            self._steps.upsert(
                self._admit(events_to_steps(events_df, self.config), token), token
            )

    def current(self) -> DataFrame:
        """Return the active rules."""
        return get_current_rules(self._steps.dataset.read())

    def _admit(self, steps_df: DataFrame, token: str) -> DataFrame:
        """Create the required sink tables and return the rule steps ready for publishing."""
        if self.external is not None:
            self.external.create(stored_rules(steps_df), token)
            steps_df = normalize_rules(steps_df).withColumn(
                "stored", col("stored") & is_creatable()
            )
        if self.tables is not None:
            self.tables.create_missing(stored_rules(steps_df))
        return steps_df
