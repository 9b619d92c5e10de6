"""DuckDB reference queries for the routing rule plans."""

from rowtide.plans.terms_sql import (
    CHANGE_ORDER,
    EVENT_ORDER,
    INITIAL_RULES_CTE,
    POSITION_COLUMNS,
    ROUTED_CTES,
    RULES_CTES,
    TOPIC_CTES,
    asc_nulls_first,
    qualify_first_row,
    qualify_last_row,
    get_payload_field,
    prune_payload,
    routed,
)

# Matches change ``c`` to the usable rule version ``v`` in effect at its event time.
AS_OF_JOIN_CONDITION = """v.source_table = c.source_table AND v.usable
    AND coalesce(v.from_ms <= c.ts::HUGEINT * 1000, true)
    AND (v.is_current OR v.to_ms > c.ts::HUGEINT * 1000)"""

CREATED_COLUMNS = f"""
WITH {RULES_CTES},
created AS (
    FROM rule_versions WHERE usable AND list_contains(listed, key_column)
    {qualify_first_row("sink_table", f"{EVENT_ORDER}, source_table")})
SELECT sink_table, column_name, list_position(listed, column_name) AS ordinal,
    'string' AS data_type, column_name = key_column AS is_key,
    coalesce(sink_extend, '') AS sink_extend
FROM (SELECT *, unnest(listed) AS column_name FROM created)
"""

LAST_STORED_RULES = f"""
WITH {RULES_CTES}
SELECT source_table, sink_table, sink_columns, key_column AS sink_pk,
    coalesce(sink_extend, '') AS sink_extend, is_current AS active, event_no
FROM rule_versions {qualify_last_row("source_table", EVENT_ORDER)}
"""

RULE_VERSIONS = f"""
WITH {RULES_CTES}
SELECT source_table,
    row_number() OVER (PARTITION BY source_table ORDER BY {asc_nulls_first(EVENT_ORDER)})::INT AS version,
    sink_table, sink_columns, sink_pk, sink_extend, from_ms, to_ms, is_current
FROM rule_versions
"""

RULE_VALIDATION_ERRORS = f"""
WITH {TOPIC_CTES}, {INITIAL_RULES_CTE}, sound AS (FROM rules WHERE usable),
named AS (SELECT source_table, unnest(parts) AS name FROM sound)
SELECT source_table, 'unusable' AS problem FROM rules WHERE NOT usable
UNION SELECT source_table, 'key_not_listed' FROM sound WHERE NOT list_contains(listed, key_column)
UNION SELECT source_table, 'bad_name'
    FROM (FROM named WHERE name <> '' UNION SELECT source_table, sink_table FROM sound)
    WHERE NOT regexp_full_match(name, '[A-Za-z][A-Za-z0-9_]*')
UNION SELECT source_table, 'empty_name' FROM sound
    WHERE regexp_matches(',' || sink_columns, ',,[^,]')
UNION SELECT source_table, 'repeated_name' FROM named WHERE name <> ''
    GROUP BY source_table, name HAVING count(*) > 1
UNION SELECT source_table, 'shared_sink' FROM sound
    QUALIFY count(*) OVER (PARTITION BY sink_table) > 1
UNION SELECT source_table, 'no_traffic' FROM sound ANTI JOIN changes USING (source_table)
"""

_SAFE_IDENTIFIER_PATTERN = "[A-Za-z][A-Za-z0-9_]*"
_CREATE_TABLE_EXPR = """'create table if not exists DIM_STORE.' || sink_table || '('
    || array_to_string(
        list_transform(listed, lambda c: c || ' varchar' || if(c = key_column, ' primary key', '')),
        ',')
    || ')' || coalesce(' ' || nullif(sink_extend, ''), '')"""

CREATE_STATEMENTS = f"""
WITH {INITIAL_RULES_CTE} SELECT source_table, {_CREATE_TABLE_EXPR} AS ddl FROM rules WHERE usable
"""

COLUMN_COVERAGE = f"""
WITH {ROUTED_CTES}, taken AS (FROM routed WHERE change_type <> 'delete'),
arrived AS (
    SELECT source_table, pair.key AS column_name, count(*) AS present, count(pair.value) AS filled
    FROM (SELECT source_table, unnest(whole) AS pair FROM taken) GROUP BY ALL),
wanted AS (
    SELECT source_table, unnest(listed) AS column_name, true AS is_listed FROM rules WHERE usable),
totals AS (SELECT source_table, count(*) AS total FROM taken GROUP BY ALL)
SELECT source_table, column_name, coalesce(is_listed, false) AS listed,
    coalesce(total, 0) AS changes, coalesce(present, 0) AS present, coalesce(filled, 0) AS filled
FROM arrived FULL JOIN wanted USING (source_table, column_name)
    LEFT JOIN totals USING (source_table)
"""

RULE_CHANGE_IMPACT = f"""
WITH {TOPIC_CTES}, {RULES_CTES}
SELECT c.source_table,
    CASE WHEN a.sink_table IS NULL THEN if(b.sink_table IS NULL, 'unrouted', 'gained')
        WHEN b.sink_table IS NULL THEN 'lost'
        WHEN a.sink_table <> b.sink_table THEN 'moved'
        WHEN a.row_key IS DISTINCT FROM b.row_key THEN 'rekeyed'
        WHEN a.data IS DISTINCT FROM b.data THEN 'reshaped' ELSE 'same' END AS effect,
    a.sink_table AS old_sink, b.sink_table AS new_sink, count(*) AS changes
FROM changes c LEFT JOIN ({routed("changes", "rules")}) a USING ({POSITION_COLUMNS})
    LEFT JOIN ({routed("changes", "final_rules")}) b USING ({POSITION_COLUMNS})
WHERE c.change_type <> 'delete' GROUP BY ALL
"""

ROWS_TO_BACKFILL = f"""
WITH {TOPIC_CTES}, {RULES_CTES},
last_changes AS (
    FROM ({routed("changes", "final_rules")})
    WHERE change_type <> 'delete' AND ts NOTNULL AND row_key NOTNULL
    {qualify_last_row("sink_table, row_key", CHANGE_ORDER)}),
compared AS (
    SELECT c.*, v.sink_table AS sink_then, v.key_column AS key_then,
        {prune_payload("whole", "v.listed")} AS data_then
    FROM last_changes c LEFT JOIN rule_versions v ON {AS_OF_JOIN_CONDITION})
SELECT sink_table, row_key,
    CASE WHEN sink_then IS NULL THEN 'no_rule'
        WHEN sink_then <> sink_table OR {get_payload_field("data_then", "key_then")} IS DISTINCT FROM row_key
            THEN 'other_row'
        WHEN data_then IS DISTINCT FROM data THEN 'other_columns' END AS reason,
    ts, data
FROM compared WHERE reason NOTNULL
"""

EXTERNAL_STATEMENTS = f"""
WITH {RULES_CTES},
judged AS (
    SELECT *, if(usable AND list_contains(listed, key_column)
        AND regexp_full_match(sink_table, '{_SAFE_IDENTIFIER_PATTERN}')
        AND regexp_full_match(sink_columns || ',', '(( *{_SAFE_IDENTIFIER_PATTERN} *)?,)*'), {_CREATE_TABLE_EXPR}, NULL) AS ddl
    FROM rule_versions)
SELECT source_table, event_no, sink_table,
    CASE WHEN ddl IS NULL THEN 'refused'
        WHEN row_number() OVER (PARTITION BY sink_table, ddl IS NULL
            ORDER BY {asc_nulls_first(EVENT_ORDER)}, source_table) = 1 THEN 'first'
        ELSE 'later' END AS outcome,
    ddl
FROM judged
"""
