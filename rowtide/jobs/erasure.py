"""Erase deleted members from stored topics, logs and dimensions that would otherwise retain them."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when, zeroifnull

from rowtide.functions.json_text import string_schema, with_parsed_json
from rowtide.operators import binlog
from rowtide.operators.envelopes import ID_ONLY_SCHEMA, decode_envelopes, is_change
from rowtide.operators.lineage import find_deleted_row_ids
from rowtide.operators.small_side import SmallSide
from rowtide.runtime.scratch import materialize, staged_briefly
from rowtide.sources.datasets import write_table

log = logging.getLogger(__name__)


class ErasureError(RuntimeError):
    """Raised when the retained and removed row counts do not sum to the input row count."""


@dataclass(frozen=True)
class MemberTableConfig:
    """Names of the member table and of the other tables and keys that hold member ids."""

    database: str
    table: str = "member"
    archive: str = "member_archive"
    cart_key: str = "member_id"
    dimension: str = "dim_member"


def erase_members(
    changes: DataFrame,
    events: DataFrame,
    carts: DataFrame,
    cells: DataFrame,
    config: MemberTableConfig,
    path: str,
) -> DataFrame:
    """Write copies of the change topic, log, cart topic and cells without the deleted members.

    All historical ids of a member are erased. The copies are written to the subdirectories
    ``changes``, ``events``, ``cart_messages`` and ``cells``. For each copy, ``summary`` counts the
    rows retained, removed, and retained unchecked because they are malformed. The inputs are not
    modified.

    Returns each erased ``member_id`` with ``last_id``, ``deleted_ts`` and its removed row count
    per copy.
    """
    deleted_members = SmallSide(
        find_deleted_row_ids(changes, config.database, config.table)
    )
    ids = deleted_members.frame.selectExpr("row_id AS _member")
    inputs = {
        "changes": _tag_changes(changes, config),
        "events": _tag_events(events, config),
        "cart_messages": _tag_carts(carts, config),
        "cells": _with_member_id(
            cells, cells, when(cells.sink_table == config.dimension, cells.row_key)
        ),
    }
    report = deleted_members.rows.withColumnRenamed("row_id", "member_id")
    summary_rows = []
    for name, tagged in inputs.items():
        removed_by_member, *totals = _write_retained_rows(tagged, ids, f"{path}/{name}")
        log.info(
            "%s: %d rows kept, %d removed; %d malformed ones kept unchecked",
            name,
            *totals,
        )
        summary_rows.append((name, *totals))
        report = report.join(
            removed_by_member.toDF("member_id", name), "member_id", "left"
        )
    summary_schema = "copy string, kept bigint, removed bigint, unchecked bigint"
    summary = changes.sparkSession.createDataFrame(summary_rows, summary_schema)
    write_table(summary.coalesce(1), f"{path}/summary")
    return report.fillna(0, list(inputs))


def _write_retained_rows(
    rows: DataFrame, ids: DataFrame, path: str
) -> tuple[DataFrame, int, int, int]:
    """Write the rows whose member is not in ``ids``.

    Returns the removed row count per id, followed by the retained, removed and unchecked totals.
    """
    with staged_briefly(rows) as staged:
        input_count, unchecked_count = staged.select(
            count("*"), count_if("_unchecked")
        ).first()
        # Most rows have a null member id; exclude them from the join to avoid skewing one task.
        member_rows = staged.where("_member IS NOT NULL")
        retained = staged.where("_member IS NULL").unionByName(
            member_rows.join(ids, "_member", "left_anti")
        )
        retained_count = write_table(
            retained.drop("_member", "_unchecked"), path
        ).count()
        removed_by_member = materialize(
            member_rows.groupBy("_member").count().join(ids, "_member", "left_semi")
        )
    (removed_count,) = removed_by_member.select(zeroifnull(F.sum("count"))).first()
    if retained_count + removed_count != input_count:
        raise ErasureError(
            f"{path}: {input_count} rows were read, but {retained_count} kept and {removed_count} removed"
        )
    return removed_by_member, retained_count, removed_count, unchecked_count


def _tag_changes(messages: DataFrame, config: MemberTableConfig) -> DataFrame:
    is_member_change = (
        is_change() & (col("source_db") == config.database) & _is_member_table(config)
    )
    decoded = decode_envelopes(messages, data=ID_ONLY_SCHEMA)
    return _with_member_id(
        messages, decoded, when(is_member_change, col("data.id")), "malformed"
    )


def _tag_events(events: DataFrame, config: MemberTableConfig) -> DataFrame:
    is_member_event = binlog.is_row_event(config.database) & _is_member_table(config)
    decoded = binlog.decode_events(events, before=ID_ONLY_SCHEMA, after=ID_ONLY_SCHEMA)
    return _with_member_id(
        events, decoded, when(is_member_event, binlog.row_image()["id"]), "malformed"
    )


def _tag_carts(messages: DataFrame, config: MemberTableConfig) -> DataFrame:
    decoded = with_parsed_json(
        messages, "_key", "msg_key", string_schema(config.cart_key)
    )
    return _with_member_id(
        messages, decoded, col("_key")[config.cart_key], "_key IS NULL"
    )


def _is_member_table(config: MemberTableConfig) -> Column:
    return col("source_table").isin(config.table, config.archive)


def _with_member_id(
    original: DataFrame,
    decoded: DataFrame,
    member: Column,
    unchecked_expr: str = "false",
) -> DataFrame:
    """Return the original columns plus the ``_member`` id, if parsed, and an ``_unchecked`` flag."""
    tag_columns = member.alias("_member"), expr(unchecked_expr).alias("_unchecked")
    return decoded.select(*original.columns, *tag_columns)
