"""Tests for deduplication and lookups by key, below and above the broadcast thresholds."""

import pytest

from rowtide.operators import keyed, small_side
from rowtide.operators.small_side import SmallSide
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows

SCHEMA = "key string, ts int, place int, value string"
ROWS = [
    ("a", None, 9, "first"),
    ("a", 1, 1, "tied"),
    ("a", 1, 2, None),
    (None, None, None, "only"),
]


def test_nulls_sort_first_and_are_preserved_in_keys_and_values(spark):
    df = frame(spark, SCHEMA, *ROWS)
    order_by = ["ts", "place"]
    assert collect_sorted_rows(keyed.latest(df, ["key"], order_by)) == [
        ROWS[2],
        ROWS[3],
    ]
    assert collect_sorted_rows(keyed.earliest(df, ["key"], order_by)) == [
        ROWS[0],
        ROWS[3],
    ]


def test_latest_uses_partial_aggregation_before_shuffle(spark, capsys):
    keyed.latest(frame(spark, SCHEMA, *ROWS), ["key"], ["ts"]).explain()
    assert "partial_max_by" in capsys.readouterr().out.partition("Exchange")[2]


@pytest.mark.parametrize("limit", [0, 100])
def test_semi_join_returns_each_matching_row_once(spark, monkeypatch, limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_HASHES", limit)
    keys_df = frame(spark, "key string", ("a",), ("a",), ("b",))
    assert keyed.semi_join(frame(spark, SCHEMA, *ROWS), keys_df, ["key"]).count() == 3


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_exceeding_either_limit_skips_broadcast_hint_and_keeps_all_rows(
    spark, monkeypatch, limit
):
    df = frame(spark, SCHEMA, *ROWS)
    assert SmallSide(df).values("key") == ["a"]
    monkeypatch.setattr(small_side, limit, 3)
    join_side = SmallSide(df)
    assert join_side.frame is join_side.rows
    assert collect_sorted_rows(join_side.frame) == collect_sorted_rows(df)
    assert join_side.values("key") is None
