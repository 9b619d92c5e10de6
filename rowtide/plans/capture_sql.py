"""DuckDB reference queries for the raw layer plans."""

from rowtide.plans.terms_sql import (
    DUMP_CTE,
    EVENT_ORDER,
    INITIAL_RULES_CTE,
    LOG_CTES,
    PRODUCT_COLUMNS,
    RULES_CTES,
    TYPED_PRODUCT_COLUMNS,
    to_bigint,
    qualify_last_row,
    get_payload_field,
    to_epoch_millis,
    routed,
)

_LIVE_LOG_ROWS = "log_rows WHERE source_db = 'shop_app' AND op IS DISTINCT FROM 'r'"

PUBLISHED_EVENTS = f"""
WITH {LOG_CTES} SELECT event_no, 'ODS_DATA_TOPIC' AS topic, envelope AS value FROM {_LIVE_LOG_ROWS}
"""

LIVE_EVENTS = f"""
WITH {LOG_CTES} SELECT event_no, source_db, source_table, op, changed_ms FROM {_LIVE_LOG_ROWS}
"""

DIMENSION_ROWS_FROM_LOG = f"""
WITH {LOG_CTES}, {RULES_CTES}
SELECT sink_table, row_key, event_no, ts, data
FROM ({routed("row_events", "final_rules")})
WHERE op IN ('c', 'u') AND row_key NOTNULL {qualify_last_row("sink_table, row_key", EVENT_ORDER)}
"""

PRODUCT_REPLICA = f"""
WITH {LOG_CTES}, {DUMP_CTE},
products AS (
    SELECT {TYPED_PRODUCT_COLUMNS}, op, changed_ms, event_no
    FROM row_events WHERE source_table = 'product'),
deciding AS (
    SELECT p.* FROM products p LEFT JOIN dump d USING (id)
    WHERE id NOTNULL AND changed_ms NOTNULL
        AND coalesce(changed_ms >= epoch_ms(date_trunc('second', read_at)), true)
    {qualify_last_row("id", EVENT_ORDER)})
SELECT id, {PRODUCT_COLUMNS}, event_no FROM deciding WHERE op <> 'd'
UNION ALL
SELECT id, {PRODUCT_COLUMNS}, NULL FROM dump ANTI JOIN deciding USING (id)
"""

ARCHIVE_INVENTORY = f"""
WITH {LOG_CTES}
SELECT source_db, source_table,
    CASE WHEN changed_ms BETWEEN 0 AND 253402300799999 THEN epoch_ms(changed_ms)::DATE END AS day,
    count(*) AS events, min(event_no) AS first_event_no, max(event_no) AS last_event_no,
    sum(strlen(envelope))::BIGINT AS envelope_bytes
FROM log_rows WHERE NOT malformed GROUP BY ALL
"""

DECODED_LOG = f"""
WITH {LOG_CTES}
SELECT event_no, malformed, op, source_db, source_table,
    {to_bigint("(e ->> '$.source.server_id')")} AS server_id, (e ->> '$.source.file') AS log_file,
    {to_bigint("(e ->> '$.source.pos')")} AS log_pos, {to_bigint("(e ->> '$.source.row')")} AS log_row,
    changed_ms, {to_bigint("(e ->> '$.ts_ms')")} AS captured_ms, before_image, after_image
FROM log_rows
"""

# A product's fields as JSON text, without the enclosing braces. The price keeps two decimal places.
PRODUCT_MEMBERS = " || ',' || ".join(
    f"""'"{name}":' || coalesce(to_json({name})::VARCHAR, 'null')"""
    for name in ["id", *PRODUCT_COLUMNS.split(", ")]
).replace("to_json(price)", "price")

SNAPSHOT_ENVELOPES = f"""
WITH {DUMP_CTE}
SELECT id, '{{"before":null,"after":{{' || {PRODUCT_MEMBERS}
    || '}},"source":{{"version":"0.9.1","connector":"mysql","name":"shop_capture","ts_ms":'
    || {to_epoch_millis("read_at")}
    || ',"snapshot":"false","db":"shop_app","sequence":null,"table":"product",'
    || '"server_id":0,"gtid":null,"file":"","pos":0,"row":0,"thread":null,"query":null}},'
    || '"op":"r","ts_ms":' || {to_epoch_millis("read_at")} || ',"transaction":null}}' AS envelope
FROM dump
"""

BRIDGED_CHANGES = f"""
WITH {LOG_CTES}
SELECT event_no, source_db, source_table, change_type, ts, data,
    CASE WHEN op = 'u' THEN list_filter(
        before_image, lambda b: b.value IS DISTINCT FROM {get_payload_field("after_image", "b.key")})
    END AS old
FROM row_events
"""

MIRRORED_ROWS = f"""
WITH {LOG_CTES}, {INITIAL_RULES_CTE}
SELECT source_table, {get_payload_field("data", "coalesce(key_column, 'id')")} AS row_id,
    event_no, changed_ms, data
FROM row_events LEFT JOIN rules USING (source_table)
WHERE row_id NOTNULL {qualify_last_row("source_table, row_id", EVENT_ORDER)} AND op <> 'd'
"""
