"""Tests that JSON parsing preserves the text of values and serialization includes nulls."""

import pytest
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from rowtide.functions.json_text import (
    STRING_MAP,
    to_compact_json,
    string_schema,
    with_parsed_json,
)
from tests.support.builders import frame

JSON_TEXT_CASES = {
    "12345678.25": "12345678.25",
    "0.00001": "0.00001",
    "0.12345678901234567891": "0.12345678901234567891",
    "-1.5": "-1.5",
    "9007199254740993": "9007199254740993",
    "1" * 45: "1" * 45,
    "[0.00001 , 12345678.5]": "[0.00001,12345678.5]",
    "true": "true",
    "null": None,
    '"1.0E7"': "1.0E7",
    r'"\u00e9\ud83d\ude00"': "é😀",
    '{ "a" : [ 1, "😀" ] }': '{"a":[1,"😀"]}',
    r'["\ud83d\ude00", "\/"]': '["😀","/"]',
}


@pytest.mark.parametrize(
    "reading", [STRING_MAP, string_schema("x")], ids=["whole", "one member"]
)
def test_parsing_preserves_field_text(spark, reading):
    rows = [
        (raw_value, '{"data":{"x":' + raw_value + "}}") for raw_value in JSON_TEXT_CASES
    ]
    df = frame(spark, "sent string, text string", *rows)
    parsed_df = with_parsed_json(
        df, "parsed", "text", StructType().add("data", reading)
    )
    assert dict(parsed_df.select("sent", "parsed.data.x").collect()) == JSON_TEXT_CASES


def test_parsed_field_is_independent_of_sibling_fields(spark):
    rows = [
        (f'{{"x":{{"b":1,"a":2.50}},"y":{sibling}}}',)
        for sibling in ("1", "0.00001", '"😀"')
    ]
    parsed_df = with_parsed_json(
        frame(spark, "text string", *rows), "parsed", "text", string_schema("x", "y")
    )
    assert parsed_df.select("parsed.x").distinct().count() == 1


def test_compact_json_includes_nulls_and_uses_minimal_escaping(spark):
    df = frame(spark, "a string, b bigint", ('é😀/"\n', None))
    assert (
        df.select(to_compact_json(struct("a", "b"))).first()[0]
        == r'{"a":"é😀/\"\n","b":null}'
    )
