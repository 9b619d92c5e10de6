"""Tests for physical plan shape and code paths triggered only by large or skewed inputs."""

import os

import pytest

from rowtide.operators import small_side
from rowtide.plans import monitoring, routing, rules


@pytest.mark.parametrize("plan", [routing.dim_enriched, routing.dim_route_asof])
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_routing_parses_json_once_without_shuffle(spark, capsys, plan, size):
    plan(spark, os.path.join(os.environ["TEST_DATA_DIR"], size)).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert sum(line.count("from_json(") for line in plan_lines) == 1
    assert sum("BroadcastHashJoin" in line for line in plan_lines) == 1
    assert not any(" Exchange " in line for line in plan_lines)


def test_hot_keys_plan_prunes_message_value_column(spark, sample_shop, capsys):
    monitoring.approx_hot_keys(spark, sample_shop).explain()
    assert "msg_value" not in capsys.readouterr().out


def test_small_side_over_broadcast_limit_is_still_materialized(spark, monkeypatch):
    monkeypatch.setattr(small_side, "MAX_BROADCAST_ROWS", 1)
    join_side = small_side.SmallSide(
        spark.range(2).selectExpr("id", "current_timestamp() AS read_at")
    )
    assert sorted(join_side.rows.select("*").collect()) == sorted(
        join_side.frame.select("*").collect()
    )
