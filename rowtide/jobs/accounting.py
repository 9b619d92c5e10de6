"""Batch jobs that audit, quarantine and replay messages that do not reach a dimension table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from rowtide.functions.json_text import STRING_MAP
from rowtide.operators import outcomes, quarantine
from rowtide.operators.routing import select_enriched_changes
from rowtide.runtime.scratch import materialize, staged_briefly
from rowtide.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS
from rowtide.sources.datasets import Dataset, write_table
from rowtide.sources.set_aside import open_rejected_messages


class AuditError(RuntimeError):
    """Raised when the outcome counts do not sum to the input message count."""


def audit_topic(messages: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Write daily counts per outcome, and fail unless they sum to the input message count."""
    daily_counts = write_table(outcomes.count_daily_outcomes(messages, rules), path)
    (outcome_count,) = daily_counts.select(zeroifnull(F.sum("messages"))).first()
    input_count = messages.count()
    if outcome_count != input_count:
        raise AuditError(
            f"{input_count} messages were read, but the outcomes add up to {outcome_count}"
        )
    return daily_counts


def write_unmatched(messages: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Write messages that match no rule for later replay, and return a summary by table."""
    unmatched = write_table(outcomes.get_unmatched_messages(messages, rules), path)
    return outcomes.summarize_unmatched_messages(unmatched, rules)


def replay_unmatched(unmatched: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Route previously unmatched messages, storing those that still fail as rejected messages."""
    classified = outcomes.classify_messages(
        unmatched.select(*MESSAGE_COLUMNS), rules, old=STRING_MAP
    )
    is_routed = col("outcome") == outcomes.ROUTED
    with staged_briefly(classified) as staged:
        unrouted = staged.where(~is_routed).withColumnRenamed("outcome", "reason")
        open_rejected_messages(unmatched.sparkSession, path).replace(unrouted)
        return write_table(
            select_enriched_changes(staged.where(is_routed)),
            f"{path}/changes",
            ["sink_table"],
        )


def write_quarantine(messages: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Append invalid messages to the quarantine, partitioned by reason, skipping existing ones."""
    invalid = quarantine.get_quarantined_messages(messages, rules)
    dataset = Dataset(messages.sparkSession, path, invalid.schema, by=["reason"])
    dataset.append(invalid.join(dataset.read(), list(POSITION_COLUMNS), "left_anti"))
    return dataset.read()


def replay_quarantine(messages: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Write the changes recovered from malformed messages; unrecoverable ones stay quarantined."""
    malformed = materialize(quarantine.get_malformed_messages(messages))
    changes = quarantine.recover_changes(malformed, rules)
    recovered = write_table(changes, f"{path}/recovered", ["sink_table"])
    unrecoverable = malformed.join(recovered, list(POSITION_COLUMNS), "left_anti")
    open_rejected_messages(messages.sparkSession, path).replace(unrecoverable)
    return recovered
