"""DuckDB SQL queries for the expected results of the plans between topics and tables."""

from rowtide.plans.capture_sql import PRODUCT_MEMBERS
from rowtide.plans.terms_sql import (
    ARRIVAL_ORDER,
    CART_CTES,
    CHANGE_ORDER,
    INITIAL_RULES_CTE,
    POSITION_COLUMNS,
    TOPIC_CTES,
    TYPED_PRODUCT_COLUMNS,
    asc_nulls_first,
    field,
    qualify_first_row,
    to_bigint,
    qualify_last_row,
    get_payload_field,
    to_money,
)

_COMMITTED_OFFSETS = f"""positions AS (
    FROM group_offsets {qualify_last_row("group_id, topic, msg_partition", "committed_at, next_offset")})"""

MESSAGE_TEXTS = f"""
SELECT {POSITION_COLUMNS}, try(decode(coalesce(msg_value, ''::BLOB))) AS value FROM dim_topic
"""

RELAYED_MESSAGES = f"""
SELECT {POSITION_COLUMNS}, 'RELAY_TOPIC' AS topic, value FROM ({MESSAGE_TEXTS}) WHERE value NOTNULL
"""

DEDUPLICATED_MESSAGES = f"""
WITH {TOPIC_CTES}
SELECT {POSITION_COLUMNS}, msg_time, text AS value FROM envelopes {qualify_first_row("msg_value", ARRIVAL_ORDER)}
"""

# Excludes the processing time, which differs from run to run.
CHANGELOG_TABLE = f"""
WITH {TOPIC_CTES}
SELECT {POSITION_COLUMNS}, source_db AS "database", source_table AS "table", change_type AS "type", ts, xid,
    map_from_entries(data) AS data, map_from_entries(old) AS old
FROM envelopes
"""

CART_ROWS = f"""
WITH {CART_CTES}
SELECT {POSITION_COLUMNS}, {to_bigint("(v ->> '$.member_id')")} AS member_id,
    {to_bigint("(v ->> '$.product_id')")} AS product_id, quantity, unit_price, note
FROM cart_messages WHERE has_row
"""

UNREAD_CART_ROWS = f"""
WITH {_COMMITTED_OFFSETS}
SELECT r.* FROM ({CART_ROWS}) r
WHERE NOT EXISTS (
    FROM positions p WHERE group_id = 'cart_reader' AND topic = 'CART_TOPIC'
        AND p.msg_partition = r.msg_partition AND p.next_offset > r.msg_offset)
"""

PRODUCT_MESSAGES = f"""
SELECT id, '{{' || {PRODUCT_MEMBERS}
    || ',"read_at":"' || strftime(read_at, '%Y-%m-%d %H:%M:%S.%g') || '"}}' AS value
FROM product_snapshot
"""


def _build_upsert_messages_query(table: str, columns_sql: str, value_sql: str) -> str:
    return f"""
WITH {TOPIC_CTES},
typed AS (
    SELECT {POSITION_COLUMNS}, change_type, {columns_sql}, {to_bigint(field("old", "id"))} AS former_id
    FROM changes WHERE source_db = 'shop_app' AND source_table = '{table}')
SELECT {POSITION_COLUMNS}, 1 AS seq, json_object('id', id)::VARCHAR AS out_key,
    CASE WHEN change_type <> 'delete' THEN {value_sql} END AS out_value
FROM typed WHERE id NOTNULL
UNION ALL
SELECT {POSITION_COLUMNS}, 0, json_object('id', former_id)::VARCHAR, NULL
FROM typed WHERE change_type = 'update' AND former_id <> id
"""


PRODUCT_UPSERTS = _build_upsert_messages_query(
    "product", TYPED_PRODUCT_COLUMNS, f"'{{' || {PRODUCT_MEMBERS} || '}}'"
)

MEMBER_UPSERTS = _build_upsert_messages_query(
    "member",
    f"""{to_bigint("row_id")} AS id, {field("data", "nickname")} AS nickname,
        {field("data", "tier")} AS tier, {to_bigint(field("data", "points"))} AS points""",
    "json_object('id', id, 'nickname', nickname, 'tier', tier, 'points', points)::VARCHAR",
)

LIVE_CART_LINES = f"""
WITH {CART_CTES}
SELECT member_id, product_id, quantity, unit_price, note, msg_time
FROM cart_updates {qualify_last_row("member_id, product_id", ARRIVAL_ORDER)} AND has_row
"""

CART_RETRACTIONS = f"""
WITH {CART_CTES},
paired AS (
    SELECT *, lag(has_row, 1, false) OVER w AS had_row,
        lag(struct_pack(quantity, unit_price, note)) OVER w AS previous
    FROM cart_updates WINDOW w AS (PARTITION BY member_id, product_id ORDER BY {ARRIVAL_ORDER}))
SELECT {POSITION_COLUMNS}, if(had_row, '+U', '+I') AS kind, member_id, product_id,
    quantity, unit_price, note
FROM paired WHERE has_row
UNION ALL
SELECT {POSITION_COLUMNS}, if(has_row, '-U', '-D'), member_id, product_id, previous.*
FROM paired WHERE had_row
"""

COMPACTED_CARTS = f"""
SELECT {POSITION_COLUMNS}, msg_time, msg_key, msg_value FROM cart_topic WHERE msg_key NOTNULL
{qualify_last_row("msg_partition, msg_key", "msg_offset")}
    AND (msg_value NOTNULL OR msg_time >= (SELECT max(msg_time) - INTERVAL 24 HOUR FROM cart_topic))
"""

CART_TOTALS = f"""
SELECT product_id, count(*) AS cart_lines,
    try_cast(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
    coalesce(sum(quantity::DECIMAL(20,0) * unit_price), 0)::DECIMAL(38,2) AS amount
FROM ({LIVE_CART_LINES}) GROUP BY ALL
"""

WIDE_PURCHASE_LINES = f"""
WITH {TOPIC_CTES},
live AS (
    SELECT source_table, row_id, data, {field("data", "purchase_id")} AS purchase_id
    FROM changes WHERE source_db = 'shop_app' AND row_id NOTNULL
    {qualify_last_row("source_table, row_id", CHANGE_ORDER)} AND change_type <> 'delete'),
paid AS (
    SELECT purchase_id, count(*) AS payments, sum({to_money(field("data", "amount"))}) AS total
    FROM live WHERE source_table = 'payment' GROUP BY ALL)
SELECT l.row_id AS line_id, l.purchase_id, {field("l.data", "product_id")} AS product_id,
    {to_bigint(field("l.data", "quantity"))} AS quantity,
    {to_money(field("l.data", "unit_price"))} AS unit_price,
    {field("p.data", "member_id")} AS member_id, {field("p.data", "status")} AS status,
    coalesce(payments, 0) AS payments, coalesce(total, 0)::DECIMAL(38,2) AS paid
FROM live l JOIN live p ON p.source_table = 'purchase' AND p.row_id = l.purchase_id
    LEFT JOIN paid ON paid.purchase_id = l.purchase_id
WHERE l.source_table = 'purchase_line'
"""

CONSUMER_GROUP_LAG = f"""
WITH {_COMMITTED_OFFSETS},
both_topics AS (
    SELECT 'DIM_TOPIC' AS topic, * FROM dim_topic
    UNION ALL BY NAME SELECT 'CART_TOPIC' AS topic, * FROM cart_topic),
seen AS (
    SELECT *, coalesce(msg_offset >= next_offset, true) AS is_unread
    FROM (SELECT DISTINCT group_id, topic FROM group_offsets) JOIN both_topics USING (topic)
        LEFT JOIN positions USING (group_id, topic, msg_partition))
SELECT group_id, topic, msg_partition, next_offset, count(*) FILTER (is_unread) AS unread,
    coalesce(sum(octet_length(msg_value)) FILTER (is_unread), 0)::BIGINT AS unread_bytes,
    min(msg_time) FILTER (is_unread) AS oldest_unread
FROM seen GROUP BY ALL
"""

REWOUND_COMMITS = """
SELECT group_id, topic, msg_partition, committed_at,
    lag(max(next_offset)) OVER reader AS from_offset, max(next_offset) AS to_offset
FROM group_offsets GROUP BY group_id, topic, msg_partition, committed_at
WINDOW reader AS (PARTITION BY group_id, topic, msg_partition ORDER BY committed_at)
QUALIFY to_offset < from_offset
"""

REPLAY_START_OFFSETS = f"""
WITH {TOPIC_CTES}
SELECT msg_partition, min(msg_offset) AS next_offset, count(*) AS changes
FROM changes WHERE ts >= epoch(DATE '2025-03-15')::BIGINT GROUP BY ALL
"""

# Excludes the partitions and offsets in the target topic, which are unspecified.
REKEYED_CHANGES = f"""
WITH {TOPIC_CTES}, {INITIAL_RULES_CTE},
keyed AS (
    SELECT *, {get_payload_field("data", "coalesce(key_column, 'id')")} AS row_key
    FROM changes LEFT JOIN rules USING (source_table))
SELECT {POSITION_COLUMNS},
    json_object('database', source_db, 'table', source_table, 'key', row_key)::VARCHAR AS out_key,
    row_number() OVER (PARTITION BY out_key ORDER BY {asc_nulls_first(CHANGE_ORDER)}) AS key_seq,
    text AS value
FROM keyed WHERE source_db NOTNULL AND row_key NOTNULL
"""
