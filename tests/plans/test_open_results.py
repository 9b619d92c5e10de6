"""Tests for plans with no SQL equivalent, checked against exact values or brute-force results."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, time
from decimal import Decimal

import pytest

from rowtide.operators import traffic
from rowtide.plans import monitoring, monitoring_sql, quality_sql, routing, routing_sql
from rowtide.plans.shop import DATABASE, ShopReader
from tests.support.results import collect_sorted_rows, run_sql


@pytest.fixture(params=["odd_shop", "busy_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def query_tuples(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_approx_distinct_counts_are_within_five_percent(spark, shop):
    exact = {
        row[:3]: row[3:]
        for row in query_tuples(monitoring_sql.EXACT_DISTINCT_ROWS, shop)
    }
    estimated = collect_sorted_rows(monitoring.approx_distinct_rows(spark, shop))
    assert Counter(row[:3] for row in estimated) == Counter(exact.keys())
    for *group_key, change_count, approx_distinct in estimated:
        exact_change_count, exact_distinct = exact[tuple(group_key)]
        assert change_count == exact_change_count
        assert abs(approx_distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_approx_lag_quantiles_are_within_rank_error(spark, shop):
    exact = {row[:2]: row[2] for row in query_tuples(monitoring_sql.SORTED_LAGS, shop)}
    estimated = collect_sorted_rows(monitoring.approx_lag_quantiles(spark, shop))
    assert Counter(row[:2] for row in estimated) == Counter(exact.keys())
    for table, day, change_count, *quantiles, max_lag in estimated:
        lags = exact[table, day]
        assert (change_count, max_lag) == (len(lags), lags[-1])
        assert quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert any(
                abs(rank - probability * change_count) <= 0.001 * change_count + 1
                for rank in ranks
            )


def test_forecast_outperforms_mean_baseline_on_holdout_days(spark, busy_shop):
    hourly_counts = {
        row[:2]: row[2]
        for row in query_tuples(monitoring_sql.HOURLY_CHANGES, busy_shop)
    }
    training_hours = (monitoring.FORECAST_FROM - monitoring.LEARN_FROM).days * 24
    means = Counter()
    for (table, hour), count in hourly_counts.items():
        if monitoring.LEARN_FROM <= hour.date() < monitoring.FORECAST_FROM:
            means[table] += count / training_hours
    rows = collect_sorted_rows(monitoring.traffic_forecast(spark, busy_shop))
    assert Counter(row[0] for row in rows) == dict.fromkeys(means, 72)
    assert all(row[2] == hourly_counts.get(row[:2], 0) and row[3] >= 0 for row in rows)
    eval_rows = [
        (actual, predicted, means[table]) for table, _, actual, predicted in rows
    ]
    eval_rows = [row for row in eval_rows if row[2] >= 3]
    forecast_error = sum(abs(actual - predicted) for actual, predicted, _ in eval_rows)
    assert (
        0
        < forecast_error
        <= 0.9 * sum(abs(actual - mean) for actual, _, mean in eval_rows)
    )


def test_forecast_ignores_messages_after_training_period(spark, odd_shop):
    topic_df = ShopReader(spark, odd_shop).table("dim_topic")
    cutoff = datetime.combine(monitoring.FORECAST_FROM, time())
    period = monitoring.LEARN_FROM, monitoring.FORECAST_FROM, monitoring.FORECAST_UNTIL
    with_future, without_future = (
        collect_sorted_rows(
            traffic.forecast_hourly_traffic(messages_df, DATABASE, *period).drop(
                "actual"
            )
        )
        for messages_df in (
            topic_df,
            topic_df.where(f"msg_time < timestamp_ntz '{cutoff}'").repartition(3),
        )
    )
    assert with_future == without_future
    assert all(0 <= predicted < 1000 for *_, predicted in without_future)


def test_exported_envelopes_differ_only_in_data_and_sink_table(spark, shop):
    sql = f"""
        SELECT msg_partition, msg_offset, r.sink_table, sink_columns, decode(msg_value)
        FROM ({routing_sql.ROUTED_KEYS}) JOIN routing_rules r USING (source_table)
            JOIN dim_topic USING (msg_partition, msg_offset)"""
    expected = {}
    for partition, offset, sink_table, columns, payload in query_tuples(sql, shop):
        envelope = json.loads(payload, parse_float=Decimal)
        sink_columns = set(columns.split(",")) - {""}
        data = {
            name: value
            for name, value in envelope["data"].items()
            if name in sink_columns
        }
        expected[partition, offset, sink_table] = envelope | {
            "data": data,
            "sinkTable": sink_table,
        }
    rows = collect_sorted_rows(routing.dim_enriched_json(spark, shop))
    assert len(rows) == len(expected)
    assert {
        row[:3]: json.loads(row[3], parse_float=Decimal) for row in rows
    } == expected


def brute_force_groups(data_dir):
    writes = query_tuples(quality_sql.TRANSACTION_WRITES, data_dir)
    hour_by_xid = {}
    xids_by_hour_and_row = defaultdict(set)
    for xid, ts, *_ in sorted(writes, key=lambda write: write[1]):
        hour_by_xid.setdefault(xid, ts - ts % 3600)
    for xid, _, *source_row in writes:
        xids_by_hour_and_row[(hour_by_xid[xid], *source_row)].add(xid)
    groups = {xid: {xid} for xid in hour_by_xid}
    for xids in xids_by_hour_and_row.values():
        merged = set().union(*(groups[xid] for xid in xids))
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        ((xid, hour_by_xid[xid], min(g), len(g)) for xid, g in groups.items()), key=repr
    )
