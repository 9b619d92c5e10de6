"""Label unusable messages with a quarantine reason, and recover incorrectly serialized ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnull,
    posexplode,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from rowtide.functions.json_text import (
    EMPTY_SCHEMA,
    is_json_object,
    set_variant_fields,
    get_variant_fields,
    decode_utf8,
)
from rowtide.functions.payloads import sorted_entries
from rowtide.operators.envelopes import decode_envelopes
from rowtide.operators.outcomes import ROUTED, classify_messages
from rowtide.operators.routing import route_changes
from rowtide.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS


def get_quarantined_messages(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the raw messages that the dimension job cannot process, each with its ``reason``."""
    is_missing_key = f"outcome = '{ROUTED}' AND row_key IS NULL"
    quarantined = classify_messages(messages, rules).where(
        f"outcome IN ('malformed', 'no_data') OR {is_missing_key}"
    )
    reason = (
        when(col("malformed"), _malformed_reason())
        .when(isnull("data"), "no_data")
        .otherwise("no_key")
    )
    return quarantined.select(*MESSAGE_COLUMNS, reason.alias("reason"))


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that are not valid envelopes, each with its ``reason``."""
    malformed = decode_envelopes(messages, data=EMPTY_SCHEMA).where("malformed")
    return malformed.select(*MESSAGE_COLUMNS, _malformed_reason().alias("reason"))


def recover_changes(malformed: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply one repair to each malformed message and route the recovered changes.

    The "array" repair explodes an array of envelopes, "string" decodes a double-encoded envelope,
    and "data_string" decodes an envelope in which only ``data`` is double-encoded.
    """
    repair_sql = """
        CASE left(to_json(sent), 1) WHEN '[' THEN 'array' WHEN '"' THEN 'string'
        ELSE 'data_string' END"""
    elements = transform(
        try_variant_get("sent", "$", "array<variant>"), lambda v: to_json(v)
    )
    decoded_data = try_parse_json(try_variant_get("sent", "$.data", "string"))
    candidates = (
        when(expr("repair = 'array'"), elements)
        .when(expr("repair = 'string'"), expr("array(string(sent))"))
        .otherwise(
            array(
                to_json(
                    set_variant_fields(get_variant_fields("sent"), data=decoded_data)
                )
            )
        )
    )
    repaired = (
        malformed.withColumn("sent", try_parse_json(decode_utf8(col("msg_value"))))
        .withColumn("repair", expr(repair_sql))
        .select(
            *POSITION_COLUMNS,
            "repair",
            posexplode(candidates).alias("element", "msg_value"),
        )
    )
    return route_changes(repaired, rules).select(
        *POSITION_COLUMNS,
        "element",
        "repair",
        "sink_table",
        "change_type",
        "ts",
        sorted_entries("data").alias("data"),
    )


def _malformed_reason() -> Column:
    """Return the reason code for a message already known to be malformed."""
    text = decode_utf8(col("msg_value"))
    return (
        when(isnull("msg_value") | text.rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(isnull(text), "bad_utf8")
        .when(is_json_object(text), "bad_payload")
        .otherwise("not_object")
    )
