"""DuckDB reference queries for the monitoring plans, giving exact values where a plan estimates."""

from rowtide.plans.terms_sql import (
    POSITION_COLUMNS,
    TOPIC_CTES,
    qualify_first_row,
    to_epoch_millis,
)

WINDOW_COUNTS = f"""
WITH {TOPIC_CTES}
SELECT source_table, ts - (ts % 300 + 300) % 300 AS window_start,
    count(*) FILTER (change_type = 'insert') AS inserts,
    count(*) FILTER (change_type = 'update') AS updates,
    count(*) FILTER (change_type = 'delete') AS deletes,
    count(*) FILTER (change_type = 'bootstrap-insert') AS bootstrap_inserts
FROM changes WHERE floor(epoch(msg_time)) - ts <= 3600 GROUP BY ALL
"""

TRANSACTION_STATUS = f"""
WITH {TOPIC_CTES}
SELECT xid, count(*) AS changes, list_sort(list(DISTINCT source_table)) AS source_tables,
    min(ts) AS first_ts,
    count(*) FILTER ("commit") = 1 AND range(count(*) - 1) IS NOT DISTINCT FROM
        coalesce(list_sort(list(xoffset) FILTER ("commit" IS NOT TRUE)), []) AS complete
FROM (FROM changes WHERE xid NOTNULL {qualify_first_row("msg_value", POSITION_COLUMNS)}) GROUP BY xid
"""

TABLE_ARRIVAL_GAPS = f"""
WITH {TOPIC_CTES}
SELECT source_table, msg_time AS silent_from,
    lead(msg_time) OVER (PARTITION BY source_table ORDER BY msg_time) AS silent_until
FROM (SELECT DISTINCT source_table, msg_time FROM changes WHERE source_db = 'shop_app')
QUALIFY coalesce(silent_until, (SELECT max(msg_time) FROM dim_topic)) > msg_time + INTERVAL 2 HOUR
"""

EXACT_DISTINCT_ROWS = f"""
WITH {TOPIC_CTES}
SELECT source_db, source_table, msg_time::DATE AS day, count(*) AS changes,
    count(DISTINCT row_id) AS distinct_rows
FROM changes WHERE source_db NOTNULL AND row_id NOTNULL
GROUP BY source_db, source_table, ROLLUP (day)
"""

SORTED_LAGS = f"""
WITH {TOPIC_CTES}
SELECT source_table, msg_time::DATE AS day,
    list_sort(list({to_epoch_millis("msg_time")} - 1000 * ts)) AS lags
FROM changes WHERE change_type <> 'bootstrap-insert' AND ts BETWEEN 0 AND 253402300799 GROUP BY ALL
"""

HOT_KEYS = """
SELECT msg_partition, msg_key, count(*) AS messages,
    sum(count(*)) OVER (PARTITION BY msg_partition)::BIGINT AS partition_messages
FROM dim_topic WHERE msg_key NOTNULL GROUP BY msg_partition, msg_key
QUALIFY messages * 100 >= partition_messages
"""

HOURLY_CHANGES = f"""
WITH {TOPIC_CTES}
SELECT source_table, date_trunc('hour', msg_time) AS hour_start, count(*) AS actual
FROM changes WHERE source_db = 'shop_app' AND change_type <> 'bootstrap-insert' GROUP BY ALL
"""
