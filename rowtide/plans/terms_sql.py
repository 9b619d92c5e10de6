"""Shared DuckDB CTEs and SQL expression builders for the ``*_sql`` modules.

The queries read the shop's tables as views of the same names. They are written for clarity and
share no logic with the Spark code, which is tested against them. Payloads are always represented
as sorted lists of (key, value) pairs.
"""


def to_bigint(text: str) -> str:
    """Cast a string to a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def to_money(text: str) -> str:
    """Cast a string to DECIMAL(12,2), or null if invalid."""
    number_pattern = r"'-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
    return f"if(regexp_full_match({text}, {number_pattern}), try_cast({text} AS DECIMAL(12,2)), NULL)"


def to_boolean(text: str) -> str:
    """Cast a string to a boolean, or null if invalid."""
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def to_epoch_millis(timestamp: str) -> str:
    """Truncate a timestamp to epoch milliseconds; ``epoch_ms`` would round to the nearest."""
    return f"(epoch_us({timestamp}) // 1000)"


def get_payload_field(payload: str, name_expr: str) -> str:
    """Get the string value of the payload field named by the SQL expression ``name_expr``."""
    return f"list_filter({payload}, lambda m: m.key = {name_expr})[1].value"


def field(payload: str, name: str) -> str:
    """Get the string value of a payload field by its literal name."""
    return get_payload_field(payload, f"'{name}'")


def names(payload: str) -> str:
    """List a payload's field names."""
    return f"list_transform({payload}, lambda n: n.key)"


def prune_payload(payload: str, field_names: str) -> str:
    """Keep only the payload fields listed in ``field_names``."""
    return f"list_filter({payload}, lambda p: list_contains({field_names}, p.key))"


def merge_payloads(payload: str, overrides: str) -> str:
    """Merge two payloads, with fields in ``overrides`` taking precedence."""
    is_overridden = f"coalesce(list_contains({names(overrides)}, o.key), false)"
    return f"list_sort(list_concat({overrides}, list_filter({payload}, lambda o: NOT {is_overridden})))"


def json_to_payload(document: str) -> str:
    """Convert a JSON object to a payload; any other value becomes null."""
    entries = f"""map_entries(json_transform({document}, '"MAP(VARCHAR, VARCHAR)"'))"""
    return f"CASE WHEN json_type({document}) = 'OBJECT' THEN list_sort({entries}) END"


def json_or_null(text: str) -> str:
    """Return the string if it is valid JSON, otherwise null."""
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def is_object(text: str, path: str = "$") -> str:
    """Check whether the JSON value at ``path`` is an object."""
    return f"coalesce(json_type({text}, '{path}') = 'OBJECT', false)"


def is_payload(text: str, path: str) -> str:
    """Check whether the JSON value at ``path`` is an object, null or missing."""
    return f"coalesce(json_type({text}, '{path}'), 'NULL') IN ('OBJECT', 'NULL')"


def qualify_first_row(keys: str, order: str) -> str:
    """Build a QUALIFY clause that keeps the first row per key, with nulls sorting lowest."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {asc_nulls_first(order)}) = 1"


def qualify_last_row(keys: str, order: str) -> str:
    """Build a QUALIFY clause that keeps the last row per key, with nulls sorting lowest."""
    descending = ", ".join(f"{name} DESC NULLS LAST" for name in order.split(", "))
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {descending}) = 1"


def asc_nulls_first(order: str) -> str:
    """Build an ascending, nulls-first sort order from a comma-separated column list."""
    return ", ".join(f"{name} NULLS FIRST" for name in order.split(", "))


POSITION_COLUMNS = "msg_partition, msg_offset"
ARRIVAL_ORDER = f"msg_time, {POSITION_COLUMNS}"
CHANGE_ORDER = f"ts, xid, {POSITION_COLUMNS}"
EVENT_ORDER = "changed_ms, event_no"
WRITE_TYPES = "('insert', 'update', 'bootstrap-insert')"


def decode_messages(source: str) -> str:
    """Build a query that parses the JSON column ``j`` of ``source`` as CDC envelopes."""
    return f"""
    SELECT *, e IS NULL AS malformed,
        (e ->> '$.database') AS source_db, (e ->> '$.table') AS source_table,
        (e ->> '$.type') AS change_type, {to_bigint("(e ->> '$.ts')")} AS ts,
        {to_bigint("(e ->> '$.xid')")} AS xid, {to_bigint("(e ->> '$.xoffset')")} AS xoffset,
        {to_boolean("(e ->> '$.commit')")} AS "commit", (e ->> '$.data.id') AS row_id,
        {json_to_payload("json_extract(e, '$.data')")} AS data, {json_to_payload("json_extract(e, '$.old')")} AS old
    FROM (
        SELECT *, CASE WHEN {is_object("j")} AND {is_payload("j", "$.data")}
            AND {is_payload("j", "$.old")} THEN j END AS e
        FROM {source})"""


def _decode_log(table: str) -> str:
    return f"""
    SELECT *, e IS NULL AS malformed, (e ->> '$.op') AS op,
        (e ->> '$.source.db') AS source_db, (e ->> '$.source.table') AS source_table,
        {to_bigint("(e ->> '$.source.ts_ms')")} AS changed_ms,
        {json_to_payload("json_extract(e, '$.before')")} AS before_image,
        {json_to_payload("json_extract(e, '$.after')")} AS after_image
    FROM (
        SELECT *, CASE WHEN {is_object("j", "$.source")} AND {is_payload("j", "$.before")}
            AND {is_payload("j", "$.after")} THEN j END AS e
        FROM (SELECT DISTINCT *, {json_or_null("envelope")} AS j FROM {table}))"""


def _select_row_events(events: str) -> str:
    return f"""
    SELECT *, changed_ms // 1000 - (changed_ms % 1000 < 0)::INT AS ts,
        CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
            WHEN 'r' THEN 'bootstrap-insert' END AS change_type,
        if(op = 'd', before_image, after_image) AS data
    FROM {events}
    WHERE source_db = 'shop_app' AND source_table NOTNULL AND change_type NOTNULL
        AND data NOTNULL"""


def _normalize_rules(rules: str) -> str:
    return f"""
    SELECT *, coalesce(nullif(sink_pk, ''), 'id') AS key_column,
        list_filter(parts, lambda x, i: x <> '' AND list_position(parts, x) = i) AS listed,
        coalesce(sink_table <> '' AND replace(sink_columns, ',', '') <> '', false) AS usable
    FROM (SELECT *, string_split(sink_columns, ',') AS parts FROM {rules})"""


def routed(changes: str, rules: str) -> str:
    """Build a query for routed changes, including deletes; ``whole`` is the unpruned payload."""
    return f"""
    SELECT *, {get_payload_field("data", "key_column")} AS row_key
    FROM (
        SELECT c.* REPLACE ({prune_payload("c.data", "r.listed")} AS data), c.data AS whole,
            r.sink_table, r.key_column, r.listed
        FROM {changes} c JOIN {rules} r USING (source_table) WHERE r.usable)"""


# Defines ``messages``, ``envelopes`` and ``changes``.
TOPIC_CTES = f"""
texts AS (
    SELECT *, {json_or_null("text")} AS j
    FROM (SELECT *, try(decode(msg_value)) AS text FROM dim_topic)),
messages AS ({decode_messages("texts")}),
envelopes AS (FROM messages WHERE NOT malformed),
changes AS (
    FROM envelopes WHERE (change_type IN {WRITE_TYPES} OR change_type = 'delete')
        AND source_table NOTNULL AND data NOTNULL)"""

# Defines ``log_rows`` and ``row_events``.
LOG_CTES = f"""
log_rows AS ({_decode_log("binlog_events")}),
row_events AS ({_select_row_events("log_rows")})"""

# Defines ``rules``, the initial snapshot of the routing rules.
INITIAL_RULES_CTE = f"rules AS ({_normalize_rules('routing_rules')})"

# Extends INITIAL_RULES_CTE with ``rule_versions`` and ``final_rules``.
RULES_CTES = f"""{INITIAL_RULES_CTE},
rule_log AS ({_decode_log("rule_changes")}),
rule_events AS (
    FROM ({_select_row_events("rule_log")})
    WHERE source_table = 'table_process' AND {field("data", "source_table")} NOTNULL),
rule_steps AS (
    SELECT *, true AS stores FROM routing_rules
    UNION ALL BY NAME
    SELECT {field("before_image", "source_table")} AS source_table, changed_ms, event_no,
        false AS stores
    FROM rule_events
    UNION ALL BY NAME
    SELECT {field("data", "source_table")} AS source_table,
        {field("data", "sink_table")} AS sink_table,
        {field("data", "sink_columns")} AS sink_columns, {field("data", "sink_pk")} AS sink_pk,
        {field("data", "sink_extend")} AS sink_extend, changed_ms, event_no, true AS stores
    FROM rule_events WHERE op <> 'd'),
rule_periods AS (
    SELECT *, changed_ms AS from_ms, lead(changed_ms) OVER w AS to_ms,
        lead(event_no) OVER w IS NULL AS is_current
    FROM rule_steps
    WINDOW w AS (PARTITION BY source_table ORDER BY {asc_nulls_first(EVENT_ORDER)}, stores)
    QUALIFY stores),
rule_versions AS ({_normalize_rules("rule_periods")}),
final_rules AS (FROM rule_versions WHERE is_current)"""

# Adds ``routed`` (changes routed by the initial rules) and ``keyed`` (those with a row key).
ROUTED_CTES = f"""{TOPIC_CTES}, {INITIAL_RULES_CTE},
routed AS ({routed("changes", "rules")}),
keyed AS (FROM routed WHERE row_key NOTNULL)"""

# Defines ``cart_messages`` and ``cart_updates`` (valid messages only).
CART_CTES = f"""
cart_messages AS (
    SELECT *, {is_object("v")} AS has_row,
        {to_bigint("(k ->> '$.member_id')")} AS member_id,
        {to_bigint("(k ->> '$.product_id')")} AS product_id,
        {to_bigint("(v ->> '$.quantity')")} AS quantity,
        {to_money("(v ->> '$.unit_price')")} AS unit_price, (v ->> '$.note') AS note
    FROM (
        SELECT *, {json_or_null("try(decode(msg_key))")} AS k, {json_or_null("try(decode(msg_value))")} AS v
        FROM cart_topic)),
cart_updates AS (
    FROM cart_messages
    WHERE member_id NOTNULL AND product_id NOTNULL AND (has_row OR msg_value IS NULL))"""

# Defines ``dump``, the latest snapshot row for each product.
DUMP_CTE = f"dump AS (FROM product_snapshot {qualify_last_row('id', 'read_at')})"

PRODUCT_COLUMNS = "title, brand_id, category_id, price, stock, on_sale, description"

# Typed product columns extracted from the ``data`` payload.
TYPED_PRODUCT_COLUMNS = f"""
    {to_bigint(field("data", "id"))} AS id, {field("data", "title")} AS title,
    {to_bigint(field("data", "brand_id"))} AS brand_id,
    {to_bigint(field("data", "category_id"))} AS category_id,
    {to_money(field("data", "price"))} AS price, {to_bigint(field("data", "stock"))} AS stock,
    {to_boolean(field("data", "on_sale"))} AS on_sale, {field("data", "description")} AS description"""
