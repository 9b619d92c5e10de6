"""DuckDB reference queries for the routing plans."""

from string import ascii_lowercase, ascii_uppercase

from rowtide.plans.rules_sql import AS_OF_JOIN_CONDITION
from rowtide.plans.terms_sql import (
    INITIAL_RULES_CTE,
    POSITION_COLUMNS,
    ROUTED_CTES,
    RULES_CTES,
    TOPIC_CTES,
    WRITE_TYPES,
    decode_messages,
    json_or_null,
    json_to_payload,
    is_object,
    prune_payload,
    routed,
)

_HEADER = f"{POSITION_COLUMNS}, source_db, source_table, change_type, ts, xid"

ROUTED_BY_FINAL_RULES = f"""
WITH {TOPIC_CTES}, {RULES_CTES}
SELECT {_HEADER}, sink_table, data, old
FROM ({routed("changes", "final_rules")}) WHERE change_type <> 'delete'
"""

ENVELOPE_HEADERS = (
    f"""WITH {TOPIC_CTES} SELECT {_HEADER}, "commit", xoffset FROM envelopes"""
)

WRITE_HEADERS = f"WITH {TOPIC_CTES} SELECT {_HEADER} FROM envelopes WHERE change_type IN {WRITE_TYPES}"

ROUTED_KEYS = f"""
WITH {ROUTED_CTES} SELECT {_HEADER}, sink_table, row_key FROM routed WHERE change_type <> 'delete'
"""

PROJECTED_COLUMNS = f"""
WITH {ROUTED_CTES}
SELECT {POSITION_COLUMNS}, sink_table, pair.key AS column_name, pair.value AS value
FROM (SELECT *, unnest(data) AS pair FROM routed WHERE change_type <> 'delete')
"""

ROUTED_BY_INITIAL_RULES = f"""
WITH {ROUTED_CTES} SELECT {_HEADER}, sink_table, data, old FROM routed WHERE change_type <> 'delete'
"""

ROUTED_AS_OF = f"""
WITH {TOPIC_CTES}, {RULES_CTES}
SELECT {POSITION_COLUMNS}, c.source_table, ts, sink_table, v.event_no AS rule_event_no,
    {prune_payload("data", "listed")} AS data
FROM changes c JOIN rule_versions v ON {AS_OF_JOIN_CONDITION}
WHERE change_type <> 'delete' AND ts NOTNULL
"""

_OUTCOMES = f"""{TOPIC_CTES}, {INITIAL_RULES_CTE},
outcomes AS (
    SELECT m.*,
        CASE WHEN malformed THEN 'malformed'
            WHEN change_type = 'delete' THEN 'delete'
            WHEN coalesce(change_type NOT IN {WRITE_TYPES}, true) THEN 'other_type'
            WHEN usable IS NOT TRUE THEN 'unmatched'
            WHEN data IS NULL THEN 'no_data' ELSE 'routed' END AS outcome
    FROM messages m LEFT JOIN rules USING (source_table))"""


def _normalize_name(name: str) -> str:
    return f"translate(trim({name}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


UNMATCHED_TRAFFIC = f"""
WITH {_OUTCOMES}
SELECT *, (
    SELECT min(r.source_table) FROM rules r
    WHERE {_normalize_name("r.source_table")} = {_normalize_name("t.source_table")}) AS near_rule
FROM (
    SELECT source_db, source_table, count(*) AS messages, min(msg_time) AS first_seen,
        max(msg_time) AS last_seen
    FROM outcomes WHERE outcome = 'unmatched' GROUP BY ALL) t
"""

ROUTED_ON_REPLAY = f"""
WITH {TOPIC_CTES}, {RULES_CTES},
unmatched AS (FROM changes ANTI JOIN (FROM rules WHERE usable) USING (source_table))
SELECT {_HEADER}, sink_table, data, old
FROM ({routed("unmatched", "final_rules")}) WHERE change_type <> 'delete'
"""

QUARANTINED_MESSAGES = rf"""
WITH {_OUTCOMES},
keyless AS (
    SELECT {POSITION_COLUMNS}, true AS no_key FROM ({routed("changes", "rules")}) WHERE row_key IS NULL)
SELECT {POSITION_COLUMNS}, msg_time,
    CASE WHEN msg_value IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN NOT {is_object("j")} THEN 'not_object'
        WHEN malformed THEN 'bad_payload'
        WHEN outcome = 'no_data' THEN 'no_data'
        WHEN outcome = 'routed' AND no_key THEN 'no_key' END AS reason,
    msg_value
FROM outcomes LEFT JOIN keyless USING ({POSITION_COLUMNS}) WHERE reason NOTNULL
"""

DAILY_OUTCOMES = f"""
WITH {_OUTCOMES}
SELECT msg_time::DATE AS day, outcome, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM outcomes GROUP BY ALL
"""

RECOVERED_CHANGES = f"""
WITH {TOPIC_CTES}, {INITIAL_RULES_CTE},
broken AS (SELECT {POSITION_COLUMNS}, j AS sent FROM messages WHERE malformed),
candidates AS (
    SELECT {POSITION_COLUMNS}, (generate_subscripts(items, 1) - 1)::INT AS element, 'array' AS repair,
        unnest(items)::VARCHAR AS j, NULL AS inner_data
    FROM (SELECT *, json_extract(sent, '$[*]') AS items FROM broken WHERE json_type(sent) = 'ARRAY')
    UNION ALL
    SELECT {POSITION_COLUMNS}, 0, 'string', {json_or_null("(sent ->> '$')")}, NULL
    FROM broken WHERE json_type(sent) = 'VARCHAR'
    UNION ALL
    SELECT {POSITION_COLUMNS}, 0, 'data_string', json_merge_patch(sent, '{{"data":null}}')::VARCHAR,
        {json_or_null("(sent ->> '$.data')")}
    FROM broken WHERE json_type(sent, '$.data') = 'VARCHAR'),
repaired AS (
    SELECT * REPLACE (coalesce(data, {json_to_payload("inner_data")}) AS data)
    FROM ({decode_messages("candidates")}))
SELECT {POSITION_COLUMNS}, element, repair, sink_table, change_type, ts, data
FROM ({routed("repaired", "rules")}) WHERE change_type IN {WRITE_TYPES} AND data NOTNULL
"""
