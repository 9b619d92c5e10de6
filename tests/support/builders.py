"""Builders for small test inputs. All names and values are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.schemas import RULE_COLUMNS

NOON = datetime(2025, 3, 5, 12)

_TIMESTAMP_TYPE = pa.timestamp("us")
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "msg_partition": pa.int64(),
        "msg_offset": pa.int64(),
        "msg_time": _TIMESTAMP_TYPE,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    }
)
LOG_ARROW_SCHEMA = pa.schema({"event_no": pa.int64(), "envelope": pa.string()})
RULE_ARROW_SCHEMA = pa.schema(dict.fromkeys(RULE_COLUMNS, pa.string()))


def table(rows, schema):
    """Build an Arrow table from tuples, filling missing trailing fields with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, schema_ddl, *rows):
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(table(rows, to_arrow_schema(schema)), schema)


def change(table_name="brand", kind="insert", ts=1, old=None, **data):
    """Build the JSON envelope for a row change in the ``shop_app`` database."""
    envelope = {
        "database": "shop_app",
        "table": table_name,
        "type": kind,
        "ts": ts,
        "data": data,
    }
    return json.dumps(envelope | ({"old": old} if old else {}), separators=(",", ":"))


def event(table_name, op, ts_ms=1, before=None, after=None, database="shop_app"):
    """Build the JSON envelope for a binlog event."""
    source = {"db": database, "table": table_name, "ts_ms": ts_ms}
    return json.dumps({"before": before, "after": after, "source": source, "op": op})


def rule_event(op, ts_ms, before=None, after=None):
    """Build a binlog event for the config table from before and after rule tuples."""
    images = (rule and dict(zip(RULE_COLUMNS, rule)) for rule in (before, after))
    return event("table_process", op, ts_ms, *images)


def messages(*payloads, first_offset=0):
    """Build single-partition messages, one second apart, from values or (key, value) pairs."""
    rows = []
    for offset, payload in enumerate(payloads, first_offset):
        key, value = payload if isinstance(payload, tuple) else (None, payload)
        rows.append((0, offset, NOON + timedelta(seconds=offset), key, value))
    return table(rows, MESSAGE_ARROW_SCHEMA)


def log(*envelopes, first_number=1):
    """Build an Arrow table of sequentially numbered binlog events."""
    return table(enumerate(envelopes, first_number), LOG_ARROW_SCHEMA)


def rules(*rows):
    """Build rules from (source table, sink table, columns, key, options) tuples.

    Trailing fields may be omitted.
    """
    return table(rows, RULE_ARROW_SCHEMA)


def write_file_atomically(directory, arrow_table):
    """Atomically write an Arrow table to a new Parquet file and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(directory.iterdir())):03d}.parquet"
    pq.write_table(arrow_table, directory / f".{filename}")
    (directory / f".{filename}").rename(directory / filename)
    return str(directory)
