"""Tests that run plans on small inputs and compare them with hand-computed results.

All test data is synthetic.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.functions.times import epoch_of
from rowtide.plans import dimensions, monitoring, topics
from rowtide.plans.shop import SCHEMAS
from tests.support.builders import (
    NOON,
    change,
    write_file_atomically,
    event,
    log,
    messages,
    rules,
    table,
)
from tests.support.results import collect_sorted_rows


def march_epoch(day, offset_seconds=0):
    return epoch_of(datetime(2025, 3, day)) + offset_seconds


def make_brand_change(change_type, ts, id_, name=None, old=None):
    return change("brand", change_type, ts, old, id=id_, name=name)


def row(id_, name):
    return [("id", str(id_)), ("name", name)]


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a plan on Arrow tables or tuples; omitted tables are empty."""

    def run_plan(plan, **tables):
        tables.setdefault("routing_rules", rules(("brand", "dim_brand", "id,name")))
        for name, schema_ddl in SCHEMAS.items():
            rows = tables.get(name, [])
            if not isinstance(rows, pa.Table):
                rows = table(rows, to_arrow_schema(StructType.fromDDL(schema_ddl)))
            write_file_atomically(tmp_path / f"{name}.parquet", rows)
        return collect_sorted_rows(plan(spark, str(tmp_path)))

    return run_plan


def test_history_has_one_version_per_state_change(result_of):
    input_messages = messages(
        make_brand_change("insert", 10, 1, "a"),
        change("brand", "update", 20, id=1, name="a", unlisted=1),
        make_brand_change("update", 30, 1, "overwritten in its own second"),
        make_brand_change("update", 30, 1, "b"),
        make_brand_change("insert", 50, 1, "b"),
        make_brand_change("delete", 40, 1, "b"),
    )
    assert result_of(dimensions.dim_history, dim_topic=input_messages) == [
        ("dim_brand", "1", 1, 10, 30, row(1, "a")),
        ("dim_brand", "1", 2, 30, 40, row(1, "b")),
        ("dim_brand", "1", 3, 50, None, row(1, "b")),
    ]


def test_net_changes_exclude_reverted_updates(result_of):
    input_messages = messages(
        *(make_brand_change("insert", march_epoch(9), id_, "a") for id_ in (1, 2, 3)),
        make_brand_change("update", march_epoch(10), 1, "b"),
        make_brand_change("delete", march_epoch(11), 2, "a"),
        make_brand_change("update", march_epoch(11), 3, "b"),
        make_brand_change("update", march_epoch(12), 3, "a"),
        make_brand_change("insert", march_epoch(14, -1), 4, "a"),
        make_brand_change("insert", march_epoch(14), 5, "a"),
    )
    assert result_of(dimensions.dim_net_changes, dim_topic=input_messages) == [
        ("dim_brand", "1", "update", row(1, "a"), row(1, "b")),
        ("dim_brand", "2", "delete", row(2, "a"), None),
        ("dim_brand", "4", "insert", None, row(4, "a")),
    ]


def test_stale_rows_are_written_then_permanently_deleted_or_rekeyed(result_of):
    input_messages = messages(
        *(make_brand_change("insert", 1, id_) for id_ in (1, 2, 3)),
        make_brand_change("delete", 2, 1),
        make_brand_change("update", 3, 9, old={"id": 2}),
        make_brand_change("delete", 2, 3),
        make_brand_change("insert", 3, 3),
        make_brand_change("delete", 2, 4),
    )
    assert result_of(dimensions.dim_stale_rows, dim_topic=input_messages) == [
        ("dim_brand", "1", "deleted", 1, 2),
        ("dim_brand", "2", "rekeyed", 1, 3),
    ]


def test_drift_classifies_cells_by_sync_status(result_of):
    input_messages = messages(
        *(make_brand_change("insert", 5, id_, "new") for id_ in (1, 2, 3))
    )
    stored = [("1", "new", 1), ("2", "old", 5), ("3", "by hand", 6), ("4", "old", 1)]
    cells = [("dim_brand", key, "name", value, ts) for key, value, ts in stored]
    assert result_of(
        dimensions.dim_store_drift, dim_topic=input_messages, dim_cells=cells
    ) == [
        ("dim_brand", "id", "missing", 3),
        *(
            ("dim_brand", "name", state, 1)
            for state in ("ahead", "behind", "equal", "unwritten")
        ),
    ]


def test_consumer_lag_counts_messages_not_offsets_since_latest_commit(result_of):
    later = NOON + timedelta(hours=1)
    input_messages = [
        (0, 1, NOON, None, "ab"),
        (0, 10, later, None, "abc"),
        (0, 99, later),
        (1, 5, NOON, None, "a"),
    ]
    commits = [
        ("g", "DIM_TOPIC", 0, 100, NOON),
        ("g", "DIM_TOPIC", 0, 7, later),
        ("g", "X", 0, 0, NOON),
    ]
    assert result_of(
        topics.consumer_lag, dim_topic=input_messages, group_offsets=commits
    ) == [
        ("g", "DIM_TOPIC", 0, 7, 2, 3, later),
        ("g", "DIM_TOPIC", 1, None, 1, 1, NOON),
    ]


def test_detects_rewind_when_later_commit_has_lower_offset(result_of):
    hourly_offsets = [(0, 5), (1, 9), (1, 2), (2, 9), (3, 4), (4, 6)]
    commits = [
        ("g", "T", 0, offset, NOON + timedelta(hours=hour))
        for hour, offset in hourly_offsets
    ]
    assert result_of(topics.consumer_rewinds, group_offsets=commits) == [
        ("g", "T", 0, NOON + timedelta(hours=3), 9, 4)
    ]


def test_replay_starts_at_first_change_since_cutoff(result_of):
    timestamps = march_epoch(14), march_epoch(16), march_epoch(15, -1), march_epoch(15)
    input_messages = messages(
        *(make_brand_change("insert", ts, 1) for ts in timestamps), first_offset=10
    )
    assert result_of(topics.replay_offsets, dim_topic=input_messages) == [(0, 11, 2)]


def test_transaction_is_complete_with_one_commit_and_no_offset_gaps(result_of):
    def make_transaction_change(xid, table_name, ts, **metadata):
        return json.dumps(
            json.loads(change(table_name, ts=ts, id=1)) | {"xid": xid, **metadata}
        )

    first_change = make_transaction_change(1, "shelf", 4, xoffset=0)
    input_messages = messages(
        *(
            make_transaction_change(1, "brand", 5, commit=True),
            first_change,
            first_change,
        ),
        *(
            make_transaction_change(2, "brand", 6, xoffset=1),
            make_transaction_change(2, "brand", 6, commit=True),
        ),
        make_transaction_change(3, "brand", 7, xoffset=0),
        make_transaction_change(4, "brand", 8, commit=True),
    )
    assert result_of(monitoring.stream_transactions, dim_topic=input_messages) == [
        (1, 2, ["brand", "shelf"], 4, True),
        (2, 2, ["brand"], 6, False),
        (3, 1, ["brand"], 7, False),
        (4, 1, ["brand"], 8, True),
    ]


def test_totals_include_only_live_cart_lines(result_of):
    def make_cart_message(member_id, product_id, value):
        return json.dumps({"member_id": member_id, "product_id": product_id}), value

    input_messages = messages(
        make_cart_message(1, 1, '{"quantity":9,"unit_price":9}'),
        make_cart_message(1, 1, '{"quantity":2,"unit_price":1.25}'),
        make_cart_message(2, 1, '{"quantity":"3"}'),
        make_cart_message(2, 1, "{"),
        make_cart_message(1, 2, '{"quantity":1,"unit_price":1}'),
        make_cart_message(1, 2, None),
    )
    assert result_of(topics.stream_upsert_totals, cart_topic=input_messages) == [
        (1, 2, 5, Decimal("2.50"))
    ]


def test_table_silence_reports_gaps_longer_than_two_hours(result_of):
    timestamps = [
        NOON + timedelta(seconds=seconds) for seconds in (0, 7200, 14_401, 21_602)
    ]
    values = [*[make_brand_change("insert", 1, 1)] * 3, "{"]
    input_messages = [
        (0, offset, ts, None, value)
        for offset, (ts, value) in enumerate(zip(timestamps, values))
    ]
    assert result_of(monitoring.stream_table_silence, dim_topic=input_messages) == [
        ("brand", timestamps[1], timestamps[2]),
        ("brand", timestamps[2], None),
    ]
