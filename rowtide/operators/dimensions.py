"""Build current rows, point-in-time snapshots and history for dimension tables.

Every function takes routed changes (see ``routing.route_changes``). Functions that track rows over
time expect the routed changes to include deletes.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    date_sub,
    explode,
    expr,
    forall,
    format_string,
    greatest,
    lead,
    lit,
    map_keys,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from rowtide.functions.names import is_safe_name
from rowtide.functions.payloads import sorted_entries
from rowtide.functions.times import SECONDS_PER_DAY, epoch_to_date, epoch_of
from rowtide.operators.envelopes import previous_key
from rowtide.operators.keyed import aggregate, latest
from rowtide.operators.timeline import Timeline, count_before, first_after, last_before
from rowtide.runtime.scratch import materialize
from rowtide.schemas import CHANGE_ORDER, DIMENSION_ROW_KEY


def get_latest_rows(routed: DataFrame) -> DataFrame:
    """Return the latest change for each dimension row, treating it as a full-row replacement."""
    keyed = routed.dropna(subset="row_key").select(
        *DIMENSION_ROW_KEY, *CHANGE_ORDER, "data"
    )
    return latest(keyed, DIMENSION_ROW_KEY, CHANGE_ORDER)


def build_upsert_statements(routed: DataFrame, schema: str) -> DataFrame:
    """Build a parameterised upsert per dimension row for an external SQL store.

    Values are always bound through ``arguments``. Identifiers cannot be bound, so changes with an
    unsafe table or column name are ignored.
    """
    identifiers = array_append(map_keys("data"), col("sink_table"))
    rows = get_latest_rows(routed.where(forall(identifiers, is_safe_name)))
    statement = format_string(
        "upsert into %s.%s(%s) values(%s)",
        lit(schema),
        "sink_table",
        array_join("data.key", ","),
        array_join(array_repeat(lit("?"), size("data")), ","),
    )
    return rows.withColumn("data", sorted_entries("data")).select(
        *DIMENSION_ROW_KEY,
        statement.alias("statement"),
        col("data.value").alias("arguments"),
    )


def find_key_collisions(routed: DataFrame) -> DataFrame:
    """Find dimension rows written by multiple databases or tables, and report the last writer."""
    origin = concat_ws(".", "source_db", "source_table")
    return aggregate(
        routed.dropna(subset=["row_key", "source_db"]),
        DIMENSION_ROW_KEY,
        sort_array(collect_set(origin)).alias("origins"),
        count("*").alias("changes"),
        max_by(origin, struct(*CHANGE_ORDER)).alias("winner"),
    ).where(size("origins") > 1)


def find_stale_rows(routed: DataFrame) -> DataFrame:
    """Find rows that an upsert-only sink retains after the source row is deleted or rekeyed.

    ``routed`` must include the decoded ``old`` payload.
    """
    operations_sql = """stack(2,
        row_key, if(change_type = 'delete', 'deleted', NULL),
        former_key, 'rekeyed') AS (row_key, reason)"""
    upserts_and_deletes = (
        routed.where("row_key IS NOT NULL")
        .withColumn("former_key", previous_key(col("key_column")))
        .selectExpr("sink_table", operations_sql, *CHANGE_ORDER)
        .where("row_key IS NOT NULL")
    )
    row_summaries = aggregate(
        upserts_and_deletes,
        DIMENSION_ROW_KEY,
        F.max(struct(*CHANGE_ORDER, "reason")).alias("newest"),
        expr("max(if(reason IS NULL, ts, NULL)) AS written_ts"),
        expr("bool_or(reason IS NULL) AS written"),
    )
    return row_summaries.where("written AND newest.reason IS NOT NULL").selectExpr(
        *DIMENSION_ROW_KEY, "newest.reason", "written_ts", "newest.ts AS retired_ts"
    )


def build_scd2_history(routed: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with a ``[valid_from, valid_to)`` interval for each row version.

    Only a row's last change in each second is used. No-op changes do not create a version.
    """
    latest_per_second = latest(
        _to_row_states(routed), [*DIMENSION_ROW_KEY, "ts"], CHANGE_ORDER
    )
    states = materialize(
        latest_per_second.select(
            *DIMENSION_ROW_KEY, "ts", sorted_entries("data").alias("data")
        )
    )
    data = col("data")
    transitions = (
        Timeline.of(states, DIMENSION_ROW_KEY, ["ts"])
        .scan(previous=last_before(struct(data)))
        .where(~data.eqNullSafe(col("previous.data")))
        .scan(
            earlier_versions=count_before(data.isNotNull()),
            valid_to=first_after(col("ts")),
        )
    )
    return transitions.rows.where(data.isNotNull()).select(
        *DIMENSION_ROW_KEY,
        (col("earlier_versions") + 1).alias("version"),
        col("ts").alias("valid_from"),
        "valid_to",
        "data",
    )


def build_daily_snapshots(
    routed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build an end-of-day snapshot for each day from ``first_day`` through ``last_day``."""
    start_ts = epoch_of(first_day)
    end_ts = epoch_of(last_day) + SECONDS_PER_DAY
    day = epoch_to_date(greatest(col("ts"), lit(start_ts)))
    dated_states = (
        _to_row_states(routed).where(col("ts") < end_ts).withColumn("day", day)
    )
    # Keeping one row per key and day bounds each window partition by the number of days.
    end_of_day_states = latest(dated_states, [*DIMENSION_ROW_KEY, "day"], CHANGE_ORDER)
    next_change_day = lead("day").over(
        Window.partitionBy(*DIMENSION_ROW_KEY).orderBy("day")
    )
    return (
        end_of_day_states.withColumn(
            "until", coalesce(date_sub(next_change_day, 1), lit(last_day))
        )
        .dropna(subset="data")
        .withColumn("data", sorted_entries("data"))
        .select(
            explode(sequence("day", "until")).alias("day"),
            *DIMENSION_ROW_KEY,
            "ts",
            "data",
        )
    )


def compute_net_changes(
    routed: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the net insert, update or delete for each row changed over ``[since, until)``."""
    sort_key = struct(*CHANGE_ORDER)
    baseline_sort_key = when(col("ts") < epoch_of(since), sort_key)
    row_states = aggregate(
        _to_row_states(routed).where(col("ts") < epoch_of(until)),
        DIMENSION_ROW_KEY,
        sorted_entries(max_by("data", baseline_sort_key)).alias("data_before"),
        sorted_entries(max_by("data", sort_key)).alias("data_after"),
    )
    action_sql = """
        CASE WHEN data_before IS NULL THEN 'insert'
             WHEN data_after IS NULL THEN 'delete'
             ELSE 'update' END AS action"""
    changed = row_states.where("data_before IS DISTINCT FROM data_after")
    return changed.selectExpr(
        *DIMENSION_ROW_KEY, action_sql, "data_before", "data_after"
    )


def _to_row_states(routed: DataFrame) -> DataFrame:
    """Return the after-image (null for a delete) of each change that has a key and a timestamp."""
    return routed.dropna(subset=["row_key", "ts"]).selectExpr(
        *DIMENSION_ROW_KEY,
        *CHANGE_ORDER,
        "if(change_type = 'delete', NULL, data) AS data",
    )
