"""Epoch arithmetic handles negative values, bigint limits and daylight saving transitions."""

from datetime import date, datetime

from pyspark.sql.functions import col

from rowtide.functions import times
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows


def test_floor_and_ceil_division_handle_positive_and_negative_values(spark):
    numbers_df = frame(
        spark, "n bigint", *zip([-(2**63), -1001, -1000, -1, 0, 1, 1000, 2**63 - 1])
    )
    quotients = times.floor_div("n", 1000), times.ceil_div("n", 1000)
    for n, floor, ceiling in collect_sorted_rows(numbers_df, "n", *quotients):
        assert (floor, ceiling) == (n // 1000, -(-n // 1000))


def test_epoch_conversions_ignore_session_time_zone(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    in_dst_gap = datetime(2025, 3, 9, 2, 30, 0, 1_999)
    timestamps_df = frame(spark, "t timestamp_ntz", (before_epoch,), (in_dst_gap,))
    assert collect_sorted_rows(
        timestamps_df, times.epoch_millis("t"), times.epoch_seconds("t")
    ) == [
        (-1, -1),
        (1741487400001, 1741487400),
    ]


def test_epoch_to_date_returns_null_when_out_of_range(spark):
    upper_bound = times.MAX_EPOCH_SECONDS_EXCLUSIVE
    expected = {
        -1: None,
        0: date(1970, 1, 1),
        upper_bound - 1: date(9999, 12, 31),
        upper_bound: None,
        2**62: None,
    }
    seconds_df = frame(spark, "ts bigint", *zip(expected))
    assert (
        dict(collect_sorted_rows(seconds_df, "ts", times.epoch_to_date(col("ts"))))
        == expected
    )
