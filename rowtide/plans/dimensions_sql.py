"""DuckDB reference queries for the dimension plans."""

from rowtide.plans.terms_sql import (
    ARRIVAL_ORDER,
    CHANGE_ORDER,
    DUMP_CTE,
    INITIAL_RULES_CTE,
    POSITION_COLUMNS,
    ROUTED_CTES,
    RULES_CTES,
    TOPIC_CTES,
    asc_nulls_first,
    to_boolean,
    field,
    qualify_first_row,
    to_bigint,
    qualify_last_row,
    get_payload_field,
    to_money,
    names,
    routed,
)

_ROW_KEY = "sink_table, row_key"
_LATEST = f"latest AS (FROM keyed WHERE change_type <> 'delete' {qualify_last_row(_ROW_KEY, CHANGE_ORDER)})"
_STATES = f"""states AS (
    SELECT {_ROW_KEY}, {CHANGE_ORDER}, if(change_type = 'delete', NULL, data) AS data
    FROM keyed WHERE ts NOTNULL)"""
_TOMBSTONES = f"""retirements AS (
    SELECT {_ROW_KEY}, 'deleted' AS reason, {CHANGE_ORDER} FROM keyed WHERE change_type = 'delete'
    UNION ALL
    SELECT sink_table, {get_payload_field("old", "key_column")} AS former, 'rekeyed', {CHANGE_ORDER}
    FROM keyed WHERE change_type = 'update' AND former <> row_key)"""
_PRODUCTS_AND_LINES = f"""
products AS (FROM keyed WHERE sink_table = 'dim_product' AND change_type <> 'delete'),
lines AS (
    SELECT *, {field("data", "product_id")} AS product_id FROM changes
    WHERE source_db = 'shop_app' AND source_table = 'purchase_line' AND change_type = 'insert')"""


def _union_stored_and_new_cells(changes_sql: str) -> str:
    return f"""
    FROM dim_cells
    UNION ALL BY NAME
    SELECT {_ROW_KEY}, pair.key AS column_name, pair.value AS cell_value, {CHANGE_ORDER}
    FROM (SELECT *, unnest(data) AS pair FROM ({changes_sql}))
    WHERE change_type <> 'delete' AND row_key NOTNULL"""


SYNCED_CELLS = f"""
WITH {TOPIC_CTES}, {RULES_CTES}
SELECT {_ROW_KEY}, column_name, cell_value, ts
FROM ({_union_stored_and_new_cells(routed("changes", "final_rules"))})
{qualify_last_row(f"{_ROW_KEY}, column_name", CHANGE_ORDER)}
"""

LATEST_ROWS = f"WITH {ROUTED_CTES}, {_LATEST} SELECT {_ROW_KEY}, source_table, ts, xid, data FROM latest"

MERGED_CELLS = f"""
WITH {ROUTED_CTES}, {_TOMBSTONES},
writes AS ({_union_stored_and_new_cells("FROM keyed")}),
erasures AS (FROM retirements JOIN (SELECT DISTINCT {_ROW_KEY}, column_name FROM writes) USING ({_ROW_KEY}))
SELECT {_ROW_KEY}, column_name, cell_value, ts
FROM (FROM writes UNION ALL BY NAME FROM erasures) WHERE ts NOTNULL
{qualify_last_row(f"{_ROW_KEY}, column_name", CHANGE_ORDER)} AND reason IS NULL
"""

REFRESH_ACTIONS = f"""
WITH {DUMP_CTE}, {INITIAL_RULES_CTE},
loaded AS (
    SELECT id, 'product' AS source_table, list_sort(map_entries(MAP {{
        'id': id::VARCHAR, 'title': title, 'brand_id': brand_id::VARCHAR,
        'category_id': category_id::VARCHAR, 'price': rtrim(rtrim(price::VARCHAR, '0'), '.'),
        'stock': stock::VARCHAR, 'on_sale': on_sale::VARCHAR, 'description': description}})) AS data
    FROM dump),
dumped AS (FROM ({routed("loaded", "rules")}) WHERE row_key NOTNULL {qualify_last_row("row_key", "id")}),
in_store AS (
    SELECT row_key, list({{key: column_name, value: cell_value}}) AS cells
    FROM dim_cells JOIN rules USING (sink_table) WHERE usable AND source_table = 'product'
    GROUP BY ALL)
SELECT row_key,
    CASE WHEN cells IS NULL THEN 'insert' WHEN data IS NULL THEN 'delete'
        WHEN list_filter(data, lambda d: d.value IS DISTINCT FROM {get_payload_field("cells", "d.key")}) = []
        THEN 'keep' ELSE 'update' END AS action,
    data
FROM dumped FULL JOIN in_store USING (row_key)
"""

MIGRATED_ROWS = f"""
WITH {RULES_CTES},
wanted AS (
    SELECT sink_table, list_sort(list_distinct(flatten(list(listed)))) AS wanted_names
    FROM final_rules WHERE usable GROUP BY ALL),
in_store AS (
    SELECT {_ROW_KEY}, list({{key: column_name, value: cell_value}}) AS cells FROM dim_cells
    GROUP BY ALL)
SELECT {_ROW_KEY},
    list_transform(wanted_names, lambda c: {{key: c, value: {get_payload_field("cells", "c")}}}) AS data,
    (len(wanted_names) - common)::INT AS added, (len(cells) - common)::INT AS dropped
FROM (
    SELECT *, len(list_intersect(wanted_names, {names("cells")})) AS common
    FROM in_store JOIN wanted USING (sink_table))
"""

CELL_DRIFT = f"""
WITH {TOPIC_CTES}, {RULES_CTES},
writes AS (
    FROM ({_union_stored_and_new_cells(routed("changes", "final_rules"))}) WHERE msg_offset NOTNULL
    {qualify_last_row(f"{_ROW_KEY}, column_name", CHANGE_ORDER)})
SELECT sink_table, column_name,
    CASE WHEN c.ts IS NULL THEN 'missing' WHEN msg_offset IS NULL THEN 'unwritten'
        WHEN c.cell_value IS NOT DISTINCT FROM w.cell_value THEN 'equal'
        WHEN c.ts <= w.ts THEN 'behind' ELSE 'ahead' END AS state,
    count(*) AS cells
FROM dim_cells c FULL JOIN writes w USING ({_ROW_KEY}, column_name) GROUP BY ALL
"""

UPSERT_STATEMENTS = f"""
WITH {ROUTED_CTES}
SELECT {_ROW_KEY},
    'upsert into DIM_STORE.' || sink_table || '(' || array_to_string({names("data")}, ',')
        || ') values(?' || repeat(',?', len(data) - 1) || ')' AS statement,
    list_transform(data, lambda d: d.value) AS arguments
FROM keyed
WHERE change_type <> 'delete' AND list_bool_and(list_transform(
    list_append({names("data")}, sink_table),
    lambda s: regexp_full_match(s, '[A-Za-z][A-Za-z0-9_]*')))
{qualify_last_row(_ROW_KEY, CHANGE_ORDER)}
"""

STALE_ROWS = f"""
WITH {ROUTED_CTES}, {_LATEST}, {_TOMBSTONES},
last_marks AS (
    FROM (SELECT {_ROW_KEY}, {CHANGE_ORDER} FROM latest UNION ALL BY NAME FROM retirements)
    {qualify_last_row(_ROW_KEY, CHANGE_ORDER)})
SELECT {_ROW_KEY}, reason, latest.ts AS written_ts, last_marks.ts AS retired_ts
FROM last_marks JOIN latest USING ({_ROW_KEY}) WHERE reason NOTNULL
"""

ROW_VERSIONS = f"""
WITH {ROUTED_CTES}, {_STATES},
seconds AS (FROM states {qualify_last_row(f"{_ROW_KEY}, ts", CHANGE_ORDER)}),
turns AS (
    FROM seconds QUALIFY data IS DISTINCT FROM lag(data) OVER (PARTITION BY {_ROW_KEY} ORDER BY ts))
SELECT {_ROW_KEY}, count(data) OVER w AS version, ts AS valid_from, lead(ts) OVER w AS valid_to, data
FROM turns WINDOW w AS (PARTITION BY {_ROW_KEY} ORDER BY ts) QUALIFY data NOTNULL
"""

DAILY_SNAPSHOT_ROWS = f"""
WITH {ROUTED_CTES}, {_STATES},
period AS (SELECT DATE '2025-03-03' + n::INT AS day FROM range(14) t(n))
SELECT day, {_ROW_KEY}, ts, data FROM period JOIN states ON ts < epoch(day + 1)::BIGINT
{qualify_last_row(f"day, {_ROW_KEY}", CHANGE_ORDER)} AND data NOTNULL
"""


def _states_before(day: str) -> str:
    return f"FROM states WHERE ts < epoch(DATE '{day}')::BIGINT {qualify_last_row(_ROW_KEY, CHANGE_ORDER)}"


NET_CHANGES = f"""
WITH {ROUTED_CTES}, {_STATES}
SELECT {_ROW_KEY},
    CASE WHEN a.data IS NULL THEN 'insert' WHEN b.data IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    a.data AS data_before, b.data AS data_after
FROM ({_states_before("2025-03-10")}) a FULL JOIN ({_states_before("2025-03-14")}) b USING ({_ROW_KEY})
WHERE a.data IS DISTINCT FROM b.data
"""

KEY_COLLISIONS = f"""
WITH {ROUTED_CTES}
SELECT {_ROW_KEY}, list_sort(list(DISTINCT origin)) AS origins, count(*) AS changes,
    last(origin ORDER BY {asc_nulls_first(CHANGE_ORDER)}) AS winner
FROM (SELECT *, source_db || '.' || source_table AS origin FROM keyed)
WHERE change_type <> 'delete' AND origin NOTNULL GROUP BY ALL HAVING count(DISTINCT origin) > 1
"""

WIDE_PRODUCTS = f"""
WITH {ROUTED_CTES}, {_LATEST},
products AS (
    SELECT row_key AS product_id, {field("data", "title")} AS title,
        {to_money(field("data", "price"))} AS price, {to_boolean(field("data", "on_sale"))} AS on_sale,
        {field("data", "brand_id")} AS brand_id, {field("data", "category_id")} AS category_id
    FROM latest WHERE sink_table = 'dim_product')
SELECT product_id, title, price, on_sale, brand_id, {field("b.data", "name")} AS brand_name,
    category_id, {field("c.data", "name")} AS category_name,
    brand_id IS DISTINCT FROM b.row_key OR category_id IS DISTINCT FROM c.row_key AS broken
FROM products LEFT JOIN latest b ON b.sink_table = 'dim_brand' AND b.row_key = brand_id
    LEFT JOIN latest c ON c.sink_table = 'dim_category' AND c.row_key = category_id
"""

LINES_WITH_PRODUCT_AS_OF = f"""
WITH {ROUTED_CTES}, {_PRODUCTS_AND_LINES},
facts AS (FROM lines WHERE row_id NOTNULL AND ts NOTNULL {qualify_first_row("row_id", CHANGE_ORDER)}),
seconds AS (FROM products WHERE ts NOTNULL {qualify_last_row("row_key, ts", CHANGE_ORDER)})
SELECT f.row_id AS line_id, product_id, f.ts, {to_bigint(field("f.data", "quantity"))} AS quantity,
    p.ts AS product_ts, {field("p.data", "title")} AS title,
    {field("p.data", "brand_id")} AS brand_id,
    {to_money(field("p.data", "price"))} AS price
FROM facts f ASOF LEFT JOIN seconds p ON p.row_key = f.product_id AND p.ts <= f.ts
"""

LINES_WITH_LIVE_PRODUCT = f"""
WITH {ROUTED_CTES}, {_PRODUCTS_AND_LINES},
arrivals AS (
    SELECT {POSITION_COLUMNS}, row_number() OVER (ORDER BY {ARRIVAL_ORDER}) AS place FROM dim_topic),
facts AS (FROM lines JOIN arrivals USING ({POSITION_COLUMNS})),
candidates AS (FROM products JOIN arrivals USING ({POSITION_COLUMNS})),
matched AS (
    SELECT f.msg_partition, f.msg_offset, f.row_id AS line_id, product_id,
        CASE WHEN a.place NOTNULL THEN 'ready'
            WHEN b.msg_time <= f.msg_time + INTERVAL 1 HOUR THEN 'waited'
            ELSE 'missing' END AS status,
        CASE status WHEN 'ready' THEN a.data WHEN 'waited' THEN b.data END AS used
    FROM facts f ASOF LEFT JOIN candidates a ON a.row_key = product_id AND a.place < f.place
        ASOF LEFT JOIN candidates b ON b.row_key = product_id AND b.place > f.place)
SELECT * EXCLUDE (used), {field("used", "title")} AS title, {field("used", "brand_id")} AS brand_id
FROM matched
"""

EFFECTIVE_CHANGES = f"""
WITH {ROUTED_CTES},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY {asc_nulls_first(CHANGE_ORDER)}) AS place
    FROM keyed WHERE change_type <> 'delete'),
held AS (FROM ranked QUALIFY place = max(place) OVER (PARTITION BY {_ROW_KEY} ORDER BY {ARRIVAL_ORDER}))
SELECT {POSITION_COLUMNS}, {_ROW_KEY}, if(lag(data) OVER w IS NULL, 'insert', 'update') AS action, ts, data
FROM held WINDOW w AS (PARTITION BY {_ROW_KEY} ORDER BY place)
QUALIFY data IS DISTINCT FROM lag(data) OVER w
"""
