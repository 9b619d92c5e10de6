"""Monitoring plans for the CDC topic: volume, lag, skew, transactions and inactivity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import statistics, traffic
from rowtide.plans.shop import DATABASE, ShopReader, prepare_bounded_run
from rowtide.runtime.session import build_small_state_session
from rowtide.streaming.monitors import (
    InactivityMonitor,
    WindowedChangeCountMonitor,
    TransactionMonitor,
)

# Train on eleven days and forecast the following three.
LEARN_FROM = date(2025, 3, 3)
FORECAST_FROM = date(2025, 3, 14)
FORECAST_UNTIL = date(2025, 3, 17)


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per table and change type in five-minute event-time windows."""
    output_dir, options = prepare_bounded_run(spark)
    monitor = WindowedChangeCountMonitor(spark, output_dir)
    monitor.run(ShopReader(spark, data_dir).stream("dim_topic"), options)
    return monitor.counts.read()


def stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source transaction and whether all of its changes have arrived."""
    output_dir, options = prepare_bounded_run(spark)
    monitor = TransactionMonitor(spark, output_dir)
    monitor.run(ShopReader(spark, data_dir).stream("dim_topic"), options)
    return monitor.read()


def stream_table_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in which no changes arrived for a table."""
    output_dir, options = prepare_bounded_run(spark)
    monitor = InactivityMonitor(spark, output_dir, DATABASE)
    monitor.run(
        ShopReader(build_small_state_session(spark), data_dir).stream("dim_topic"),
        options,
    )
    return monitor.report.read()


def approx_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed rows per table, by day and overall."""
    return statistics.estimate_distinct_rows(
        ShopReader(spark, data_dir).table("dim_topic")
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the database-to-topic lag per table and day."""
    return statistics.estimate_lag_quantiles(
        ShopReader(spark, data_dir).table("dim_topic")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of a partition and would cause data skew."""
    return statistics.find_hot_keys(ShopReader(spark, data_dir).table("dim_topic"))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual hourly volume per table to detect spikes and stalls."""
    messages = ShopReader(spark, data_dir).table("dim_topic")
    return traffic.forecast_hourly_traffic(
        messages, DATABASE, LEARN_FROM, FORECAST_FROM, FORECAST_UNTIL
    )
