"""Skew joins avoid shuffling the rows of hot keys."""

from rowtide.llm import joins
from tests.llm.corpus import get_physical_plan
from tests.support.metrics import count_shuffled_rows
from tests.support.results import collect_sorted_rows


def test_hot_key_rows_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(3000).selectExpr(
        "if(id < 2000, -1, id div 50) AS key", "id"
    )
    key_counts_df = session.createDataFrame(skewed_df.groupBy("key").count().toArrow())
    joined_df = joins.skew_join(skewed_df, key_counts_df, "key", "count")
    assert 1000 <= count_shuffled_rows(joined_df) < 1100
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(key_counts_df, "key")
    )


def test_input_is_scanned_once_without_hot_keys(spark):
    input_df = spark.range(100).selectExpr("id % 50 AS key", "id")
    key_weights_df = spark.range(40).selectExpr("id AS key", "id % 3 AS weight")
    joined_df = joins.skew_join(input_df, key_weights_df, "key", "weight")
    assert "Union" not in get_physical_plan(joined_df)
    assert sorted(map(tuple, joined_df.collect())) == [
        (key, key + offset, key % 3) for key in range(40) for offset in (0, 50)
    ]
