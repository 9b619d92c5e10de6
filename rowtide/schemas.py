"""Schemas, keys and sort orders of the library's inputs."""

# A topic: one row per message.
POSITION_SCHEMA = "msg_partition bigint, msg_offset bigint"
ARRIVAL_SCHEMA = f"{POSITION_SCHEMA}, msg_time timestamp_ntz"
MESSAGE_SCHEMA = f"{ARRIVAL_SCHEMA}, msg_key binary, msg_value binary"
POSITION_COLUMNS = ("msg_partition", "msg_offset")
MESSAGE_COLUMNS = (*POSITION_COLUMNS, "msg_time", "msg_key", "msg_value")

# A database's change log: one Debezium-style envelope per row, numbered by log position.
LOG_SCHEMA = "event_no bigint, envelope string"
LOG_COLUMNS = ("event_no", "envelope")

# The configuration table: which source tables are dimensions, and which columns are stored.
RULE_COLUMNS = ("source_table", "sink_table", "sink_columns", "sink_pk", "sink_extend")
RULE_SCHEMA = ", ".join(f"{name} string" for name in RULE_COLUMNS)

# The dimension store: one row per stored cell, with its last write time in epoch seconds.
CELL_SCHEMA = "sink_table string, row_key string, column_name string, cell_value string, ts bigint"
DIMENSION_ROW_KEY = ("sink_table", "row_key")
CELL_KEY = (*DIMENSION_ROW_KEY, "column_name")
CELL_COLUMNS = (*CELL_KEY, "cell_value", "ts")

# Offsets committed by consumer groups.
OFFSET_SCHEMA = (
    "group_id string, topic string, msg_partition bigint, next_offset bigint, "
    "committed_at timestamp_ntz"
)

SOURCE_ROW_KEY = ("source_db", "source_table", "row_id")

# Total orders, nulls first: broker arrival order, database change order in a topic (timestamps
# have second precision, so the other columns break ties), and database change order in its log.
ARRIVAL_ORDER = ("msg_time", *POSITION_COLUMNS)
CHANGE_ORDER = ("ts", "xid", *POSITION_COLUMNS)
EVENT_ORDER = ("changed_ms", "event_no")
CHANGE_ORDER_SCHEMA = f"ts bigint, xid bigint, {POSITION_SCHEMA}"
