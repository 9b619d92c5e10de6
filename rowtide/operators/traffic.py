"""Change traffic metrics: windowed counts, arrival gaps, and hourly volume forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    expr,
    least,
    lit,
    median,
    pmod,
    when,
)

from rowtide.functions import times
from rowtide.functions.json_text import EMPTY_SCHEMA
from rowtide.operators.envelopes import (
    DML_TYPES,
    decode_envelopes,
    is_change,
    read_changes,
)
from rowtide.operators.rejects import REJECTED, build_rejected_column
from rowtide.schemas import MESSAGE_COLUMNS

COUNTERS = {
    "inserts": "insert",
    "updates": "update",
    "deletes": "delete",
    "bootstrap_inserts": "bootstrap-insert",
}
WINDOW_KEY = ("source_table", "window_start")
WINDOW_SCHEMA = "source_table string, window_start bigint, " + ", ".join(
    f"{name} bigint" for name in COUNTERS
)

# Change count at which a table's own daily seasonality and the pooled seasonality get equal weight.
_SEASONALITY_PRIOR = 2000


def count_changes_by_window(
    messages: DataFrame, window_seconds: int, allowed_delay: int
) -> DataFrame:
    """Count changes per table, type and event-time window, flagging late changes as rejected.

    Lateness is measured against each message's arrival time rather than a watermark, so the counts
    do not depend on micro-batch boundaries.
    """
    is_late = col("ts") < times.epoch_seconds("msg_time") - allowed_delay
    changes = read_changes(messages, data=EMPTY_SCHEMA).where("ts IS NOT NULL")
    indicators = changes.select(
        "source_table",
        times.floor_to("ts", window_seconds).alias("window_start"),
        *(
            expr(f"bigint(change_type = '{change_type}') AS {name}")
            for name, change_type in COUNTERS.items()
        ),
        build_rejected_column(when(is_late, "too_late"), MESSAGE_COLUMNS),
    )
    return add_counts(indicators, [*WINDOW_KEY, REJECTED])


def add_counts(counts: DataFrame, keys: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """Sum partial window counts, grouped by ``keys``."""
    return counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in COUNTERS))


def compute_arrival_spans(
    messages: DataFrame, database: str, max_gap_seconds: int
) -> DataFrame:
    """Return each table's first and last arrival time per bucket of ``max_gap_seconds``.

    A bucket is too short to contain a reportable gap. Messages that are not changes to
    ``database`` get a null table and still advance the latest observed time.
    """
    is_database_change = is_change() & (col("source_db") == database)
    return (
        decode_envelopes(messages, data=EMPTY_SCHEMA)
        .groupBy(
            when(is_database_change, col("source_table")).alias("source_table"),
            times.floor_to(times.epoch_seconds("msg_time"), max_gap_seconds).alias(
                "span"
            ),
        )
        .agg(
            F.min("msg_time").alias("first_time"), F.max("msg_time").alias("last_time")
        )
    )


def find_arrival_gaps(spans: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Find arrival gaps longer than ``max_gap_seconds``; an ongoing gap has a null end time."""
    latest_arrival = spans.select(F.max("last_time")).scalar()
    gaps = spans.where("source_table IS NOT NULL").selectExpr(
        "source_table",
        "last_time AS silent_from",
        "lead(first_time) OVER (PARTITION BY source_table ORDER BY span) AS silent_until",
    )
    deadline = times.add_seconds(col("silent_from"), max_gap_seconds)
    return gaps.where(coalesce("silent_until", latest_arrival) > deadline)


def forecast_hourly_traffic(
    messages: DataFrame, database: str, training_start: date, start: date, end: date
) -> DataFrame:
    """Return each table's expected and actual change counts per hour in ``[start, end)``.

    The model is trained on ``[training_start, start)``: separate daily volumes for weekdays and
    weekends, distributed over the hours by the table's daily seasonality. Spikes are clipped before
    training, and low-volume tables are smoothed towards the pooled seasonality of all tables.
    Only integers are summed, so results are deterministic.
    """
    training_epoch, start_epoch, end_epoch = map(
        times.epoch_of, (training_start, start, end)
    )
    table_window = Window.partitionBy("source_table")
    hour_of_day_window = Window.partitionBy(
        "source_table", pmod("hour", lit(times.SECONDS_PER_DAY))
    )
    day_type_window = Window.partitionBy(
        "source_table", expr("weekday(date(hour_start)) >= 5")
    )
    is_training = col("hour") < start_epoch
    actual = col("actual")
    hourly_median = median(when(is_training, actual)).over(hour_of_day_window)
    hourly_mean = coalesce(
        avg("learnt").over(day_type_window), avg("learnt").over(table_window)
    )
    fitted = (
        _count_hourly_changes(messages, database, training_epoch, end_epoch)
        .where(col("first_hour") < start_epoch)
        .withColumn(
            "learnt", when(is_training, least(actual, ceil(hourly_median * 2 + 3)))
        )
        .withColumns(
            {
                "in_hour": F.sum("learnt").over(hour_of_day_window),
                "in_all": F.sum("learnt").over(table_window),
                "volume": hourly_mean * 24,
            }
        )
    )
    pooled_share = (
        "sum(in_hour) OVER (PARTITION BY hour) / sum(in_all) OVER (PARTITION BY hour)"
    )
    smoothed_share = f"(in_hour + {_SEASONALITY_PRIOR} * {pooled_share}) / (in_all + {_SEASONALITY_PRIOR})"
    return fitted.where(~is_training).selectExpr(
        "source_table", "hour_start", "actual", f"volume * {smoothed_share} AS expected"
    )


def _count_hourly_changes(
    messages: DataFrame, database: str, start_epoch: int, end_epoch: int
) -> DataFrame:
    """Count changes per table and hour in ``[start_epoch, end_epoch)``, given in epoch seconds.

    Empty hours are zero-filled. Tables with no changes in the range are omitted.
    """
    return (
        read_changes(messages, types=DML_TYPES, database=database, data=EMPTY_SCHEMA)
        .withColumn(
            "hour",
            times.floor_to(times.epoch_seconds("msg_time"), times.SECONDS_PER_HOUR),
        )
        .where(f"hour >= {start_epoch} AND hour < {end_epoch}")
        .groupBy("source_table", "hour")
        .agg(expr("count(*) AS actual"))
        .groupBy("source_table")
        .agg(
            expr("map_from_entries(collect_list(struct(hour, actual))) AS by_hour"),
            expr("min(hour) AS first_hour"),
        )
        .selectExpr(
            "*",
            f"explode(sequence({start_epoch}L, {end_epoch - 1}L, {times.SECONDS_PER_HOUR})) AS hour",
        )
        .withColumns(
            {
                "actual": expr("zeroifnull(by_hour[hour])"),
                "hour_start": times.from_epoch_seconds(col("hour")),
            }
        )
        .drop("by_hour")
    )
