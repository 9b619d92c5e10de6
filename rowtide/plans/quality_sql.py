"""DuckDB reference queries for the CDC topic's data quality plans."""

from rowtide.plans.terms_sql import (
    ARRIVAL_ORDER,
    CART_CTES,
    CHANGE_ORDER,
    DUMP_CTE,
    LOG_CTES,
    POSITION_COLUMNS,
    PRODUCT_COLUMNS,
    TOPIC_CTES,
    TYPED_PRODUCT_COLUMNS,
    asc_nulls_first,
    field,
    qualify_first_row,
    qualify_last_row,
    get_payload_field,
    names,
    merge_payloads,
)

_TABLE_KEY = "source_db, source_table"
_SOURCE_ROW_KEY = f"{_TABLE_KEY}, row_id"
_PREVIOUS_ID = f"""CASE WHEN change_type = 'update' AND {field("old", "id")} <> row_id
    THEN {field("old", "id")} END"""
_ROW_CHANGES = f"""{TOPIC_CTES},
of_rows AS (
    SELECT *, {_PREVIOUS_ID} AS former_id FROM changes WHERE source_db NOTNULL AND row_id NOTNULL)"""

CHANGED_COLUMNS = f"""
WITH {TOPIC_CTES}
SELECT {POSITION_COLUMNS}, pair.key AS column_name, {_SOURCE_ROW_KEY}, ts, xid, pair.value AS old_value,
    {get_payload_field("data", "pair.key")} AS new_value
FROM (SELECT *, unnest(old) AS pair FROM changes WHERE change_type = 'update')
WHERE old_value IS DISTINCT FROM new_value
"""

ROLLBACK_STEPS = f"""
WITH {_ROW_CHANGES},
recent AS (
    SELECT *, CASE change_type WHEN 'delete' THEN data
        WHEN 'update' THEN {merge_payloads("data", "old")} END AS was
    FROM of_rows WHERE source_db = 'shop_app' AND change_type <> 'bootstrap-insert'
        AND ts >= epoch(DATE '2025-03-15')::BIGINT),
steps AS (
    SELECT source_table, row_id, {CHANGE_ORDER}, if(former_id IS NULL, was, NULL) AS was,
        if(change_type = 'delete', NULL, data) AS became
    FROM recent
    UNION ALL
    SELECT source_table, former_id, {CHANGE_ORDER}, was, NULL FROM recent WHERE former_id NOTNULL)
SELECT source_table, row_id,
    CASE WHEN a.was IS NULL THEN 'delete' WHEN b.became IS NULL THEN 'insert'
        ELSE 'update' END AS action,
    a.was AS data
FROM (FROM steps {qualify_first_row("source_table, row_id", CHANGE_ORDER)}) a
    JOIN (FROM steps {qualify_last_row("source_table, row_id", CHANGE_ORDER)}) b USING (source_table, row_id)
WHERE a.was IS DISTINCT FROM b.became
"""

OBSERVED_SCHEMAS = f"""
WITH {TOPIC_CTES},
taken AS (
    SELECT source_table, ts, e, count(*) OVER (PARTITION BY source_table) AS table_changes
    FROM changes WHERE source_db = 'shop_app')
SELECT source_table, m.key AS column_name,
    CASE WHEN m.type = 'VARCHAR' THEN 'string'
        WHEN m.type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(m.type)
        ELSE 'number' END AS json_type,
    count(*) AS changes, table_changes, min(ts) AS first_ts, max(ts) AS last_ts
FROM taken, json_each(e, '$.data') m GROUP BY ALL
"""

CONTINUITY_VIOLATIONS = f"""
WITH {_ROW_CHANGES},
originals AS (FROM of_rows WHERE ts NOTNULL {qualify_first_row("msg_value", CHANGE_ORDER)}),
paired AS (
    SELECT *, lag(change_type) OVER w AS previous_type, lag(data) OVER w AS previous,
        {merge_payloads("data", "old")} AS former
    FROM originals WINDOW w AS (PARTITION BY {_SOURCE_ROW_KEY} ORDER BY {asc_nulls_first(CHANGE_ORDER)})),
compared AS (
    SELECT *, list_filter(former, lambda f: list_contains({names("previous")}, f.key)
        AND f.value IS DISTINCT FROM {get_payload_field("previous", "f.key")}) AS unequal
    FROM paired WHERE previous_type NOTNULL AND change_type <> 'bootstrap-insert'
        AND (change_type = 'update' AND list_contains({names("old")}, 'id')) IS NOT TRUE)
SELECT {POSITION_COLUMNS}, {_SOURCE_ROW_KEY},
    CASE WHEN change_type = 'insert' THEN if(previous_type = 'delete', NULL, 'missing_delete')
        WHEN previous_type = 'delete' THEN 'missing_insert'
        WHEN len(unequal) > 0 THEN 'missing_update' END AS problem,
    if(problem = 'missing_update', {names("unequal")}, []) AS differing
FROM compared WHERE problem NOTNULL
"""

OUT_OF_ORDER_CHANGES = f"""
WITH {_ROW_CHANGES}
SELECT {POSITION_COLUMNS}, {_SOURCE_ROW_KEY}, ts,
    max(ts) OVER (PARTITION BY {_SOURCE_ROW_KEY} ORDER BY {ARRIVAL_ORDER}) AS newest_ts
FROM of_rows QUALIFY ts < newest_ts
"""

MULTI_PARTITION_ROWS = f"""
WITH {_ROW_CHANGES}
SELECT {_SOURCE_ROW_KEY}, count(DISTINCT msg_partition) AS partitions, count(*) AS changes
FROM of_rows GROUP BY ALL HAVING count(DISTINCT msg_partition) > 1
"""

TABLE_LOADS = f"""
WITH {TOPIC_CTES},
marks AS (FROM envelopes WHERE source_db NOTNULL AND source_table NOTNULL AND ts NOTNULL),
runs AS (
    SELECT *, lead(started_ts) OVER (PARTITION BY {_TABLE_KEY} ORDER BY started_ts) AS next_ts
    FROM (
        SELECT DISTINCT {_TABLE_KEY}, ts AS started_ts FROM marks
        WHERE change_type = 'bootstrap-start'))
SELECT {_TABLE_KEY}, started_ts, min(ts) FILTER (change_type = 'bootstrap-complete') AS completed_ts,
    count(*) FILTER (change_type = 'bootstrap-insert') AS messages,
    count(DISTINCT row_id) FILTER (change_type = 'bootstrap-insert') AS distinct_ids
FROM runs JOIN marks USING ({_TABLE_KEY})
WHERE ts >= started_ts AND coalesce(ts < next_ts, true) GROUP BY ALL
"""

_MISMATCHED_COLUMNS = ", ".join(
    f"if(d.{name} IS DISTINCT FROM l.{name}, '{name}', NULL)"
    for name in PRODUCT_COLUMNS.split(", ")
)

DUMP_DISCREPANCIES = f"""
WITH {TOPIC_CTES}, {DUMP_CTE},
products AS (
    SELECT {TYPED_PRODUCT_COLUMNS}, change_type, {CHANGE_ORDER}
    FROM changes WHERE source_db = 'shop_app' AND source_table = 'product'),
in_topic AS (
    SELECT p.* FROM products p LEFT JOIN dump USING (id)
    WHERE id NOTNULL AND ts <= epoch(coalesce(read_at, (SELECT min(read_at) FROM product_snapshot)))
    {qualify_last_row("id", CHANGE_ORDER)} AND change_type <> 'delete')
FROM (
    SELECT coalesce(d.id, l.id) AS id,
        CASE WHEN l.id IS NULL THEN 'not_logged' WHEN d.id IS NULL THEN 'not_dumped'
            ELSE 'different' END AS finding,
        if(finding = 'different', list_sort(list_distinct([{_MISMATCHED_COLUMNS}])), []) AS differing
    FROM dump d FULL JOIN in_topic l ON d.id = l.id)
WHERE finding <> 'different' OR len(differing) > 0
"""

UNRECONCILED_CHANGES = f"""
WITH {_ROW_CHANGES}, {LOG_CTES},
live AS (FROM of_rows WHERE source_db = 'shop_app' AND change_type <> 'bootstrap-insert'),
topic_marks AS (
    SELECT source_table, row_id, ts, if(former_id IS NULL, change_type, 'insert') AS change_type
    FROM live
    UNION SELECT source_table, former_id, ts, 'delete' FROM live),
log_marks AS (
    SELECT source_table, {field("data", "id")}, ts, change_type FROM row_events WHERE op <> 'r')
FROM (
    SELECT *, 'topic' AS found_in FROM (FROM topic_marks EXCEPT FROM log_marks)
    UNION ALL SELECT *, 'binlog' FROM (FROM log_marks EXCEPT FROM topic_marks))
WHERE row_id NOTNULL AND ts >= epoch(DATE '2025-03-13') AND ts < epoch(DATE '2025-03-17')
"""

CATEGORY_PATHS = f"""
WITH RECURSIVE {_ROW_CHANGES},
live AS (
    SELECT row_id, {field("data", "parent_id")} AS parent
    FROM of_rows WHERE source_db = 'shop_app' AND source_table = 'category'
    {qualify_last_row("row_id", CHANGE_ORDER)} AND change_type <> 'delete'),
walk AS (
    SELECT row_id AS category_id, parent, [row_id] AS trail FROM live
    UNION ALL
    SELECT category_id, up.parent, list_prepend(up.row_id, trail)
    FROM walk JOIN live up ON up.row_id = walk.parent WHERE NOT list_contains(trail, up.row_id))
SELECT category_id,
    CASE WHEN parent IS NULL THEN 'rooted' WHEN list_contains(trail, parent) THEN 'loop'
        ELSE 'orphan' END AS status,
    if(parent IS NULL, trail[1], NULL) AS root_id,
    if(parent IS NULL, len(trail) - 1, NULL)::INT AS depth, if(parent IS NULL, trail, NULL) AS path
FROM walk {qualify_last_row("category_id", "len(trail)")}
"""

FINAL_IDS = f"""
WITH RECURSIVE {_ROW_CHANGES},
moves AS (FROM of_rows WHERE former_id NOTNULL {qualify_first_row("msg_value", CHANGE_ORDER)}),
retired AS (
    FROM (
        SELECT {_SOURCE_ROW_KEY}, former_id, {CHANGE_ORDER}, unnest([former_id, row_id]) AS id
        FROM moves)
    {qualify_last_row(f"{_TABLE_KEY}, id", CHANGE_ORDER)} AND id = former_id),
walk AS (
    SELECT {_TABLE_KEY}, former_id, row_id AS id, 1 AS hops FROM retired
    UNION ALL
    SELECT {_TABLE_KEY}, walk.former_id, retired.row_id, hops + 1
    FROM walk JOIN retired USING ({_TABLE_KEY}, id))
SELECT {_TABLE_KEY}, former_id, id AS final_id, hops FROM walk {qualify_last_row(f"{_TABLE_KEY}, former_id", "hops")}
"""

# Input for replay groups; the tests merge these writes into groups one at a time.
TRANSACTION_WRITES = f"""
WITH {_ROW_CHANGES} SELECT xid, ts, {_SOURCE_ROW_KEY} FROM of_rows WHERE xid NOTNULL AND ts NOTNULL
"""

ERASED_MEMBERS = f"""
WITH RECURSIVE {TOPIC_CTES}, {LOG_CTES}, {CART_CTES},
own AS (
    SELECT *, if(change_type = 'update', {field("old", "id")}, NULL) AS former_id
    FROM changes WHERE source_db = 'shop_app' AND source_table = 'member' AND row_id NOTNULL),
links AS (
    SELECT DISTINCT unnest([row_id, former_id]) AS a, unnest([former_id, row_id]) AS b FROM own),
aliases(member_id, row_id) AS (
    SELECT a, a FROM links WHERE a NOTNULL
    UNION SELECT member_id, b FROM aliases JOIN links ON row_id = a),
ends AS (FROM aliases JOIN own USING (row_id) {qualify_last_row("member_id", CHANGE_ORDER)}),
traces AS (
    SELECT 'changes' AS copy, row_id AS member_id FROM changes
    WHERE source_db = 'shop_app' AND source_table IN ('member', 'member_archive')
    UNION ALL SELECT 'events', {field("data", "id")}
    FROM row_events JOIN binlog_events USING (event_no)
    WHERE source_table IN ('member', 'member_archive')
    UNION ALL SELECT 'carts', k ->> '$.member_id' FROM cart_messages
    UNION ALL SELECT 'cells', row_key FROM dim_cells WHERE sink_table = 'dim_member')
SELECT member_id, row_id AS last_id, ts AS deleted_ts,
    count(*) FILTER (copy = 'changes') AS changes, count(*) FILTER (copy = 'events') AS events,
    count(*) FILTER (copy = 'carts') AS cart_messages, count(*) FILTER (copy = 'cells') AS cells
FROM ends LEFT JOIN traces USING (member_id) WHERE change_type = 'delete' GROUP BY ALL
"""
