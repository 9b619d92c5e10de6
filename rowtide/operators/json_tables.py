"""Read and write topics as tables: plain-text messages, or one JSON row per message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, struct, when
from pyspark.sql.types import StructType

from rowtide.functions.json_text import (
    to_compact_json,
    string_schema,
    decode_utf8,
    with_parsed_json,
)
from rowtide.functions.values import parse_columns
from rowtide.operators.rejects import build_rejected_column
from rowtide.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS


def message_text() -> Column:
    """Decode the message value to a string: empty for a null value, null for invalid UTF-8."""
    return decode_utf8(coalesce("msg_value", lit(b"")))


def encode_row(columns: Sequence[Column | str]) -> Column:
    """Serialize columns as a compact JSON object, including null fields."""
    return to_compact_json(struct(*columns))


def decode_rows(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse message values into typed rows, skipping tombstones and rejecting other non-objects."""
    non_tombstones = messages.where("msg_value IS NOT NULL")
    parsed = with_parsed_json(
        non_tombstones, "_value", "msg_value", string_schema(*schema.names)
    )
    rejected_col = build_rejected_column(
        when(isnull("_value"), "unreadable"), MESSAGE_COLUMNS
    )
    return parsed.select(
        *POSITION_COLUMNS, *parse_columns("_value", schema), rejected_col
    )
