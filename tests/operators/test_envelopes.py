"""Tests for envelope validation and change type parsing. Malformed messages are synthetic."""

import pytest

from rowtide.functions.json_text import EMPTY_SCHEMA, STRING_MAP
from rowtide.operators.envelopes import ID_ONLY_SCHEMA, decode_envelopes
from rowtide.operators.quarantine import get_malformed_messages
from tests.support.builders import messages

DEFECT_CASES = {
    None: "empty",
    "": "empty",
    " \t\r\n": "empty",
    b'{"type":"\xff"}': "bad_utf8",
    "hello": "not_object",
    "123": "not_object",
    "null": "not_object",
    "[]": "not_object",
    '[{"type":"insert"}]': "not_object",
    '{"type":"insert","data":{"id":1}': "not_object",
    '{"type":"insert","data":{"id":NaN}}': "not_object",
    '{"data":"x"': "not_object",
    '{"data":"x"}': "bad_payload",
    '{"data":""}': "bad_payload",
    '{"data":{},"old":[]}': "bad_payload",
    '{"data":"{\\"a\\":0.00001}"}': "bad_payload",
}
CHANGE_TYPE_CASES = {
    "{}": None,
    '{"TYPE":"insert"}': None,
    '{"type":7,"data":null}': "7",
    '{"type":"insert","ts":"abc","_corrupt_record":"x"}': "insert",
    "{'type':'insert'}": "insert",
    '{type:"insert",data:{price:0.0001}}': "insert",
    '{"type":"insert","type":"delete"}': "delete",
}


@pytest.mark.parametrize(
    "reading", [STRING_MAP, ID_ONLY_SCHEMA, EMPTY_SCHEMA], ids=["whole", "id", "unread"]
)
def test_malformed_flag_is_independent_of_payload_schema(spark, reading):
    messages_df = spark.createDataFrame(messages(*DEFECT_CASES, *CHANGE_TYPE_CASES))
    decoded = (
        decode_envelopes(messages_df, data=reading, old=reading)
        .sort("msg_offset")
        .collect()
    )
    assert [row.malformed for row in decoded] == [True] * len(DEFECT_CASES) + [
        False
    ] * len(CHANGE_TYPE_CASES)
    assert [row.change_type for row in decoded] == [None] * len(DEFECT_CASES) + list(
        CHANGE_TYPE_CASES.values()
    )


def test_reports_reason_for_each_malformed_message(spark):
    malformed_df = get_malformed_messages(
        spark.createDataFrame(messages(*DEFECT_CASES))
    ).sort("msg_offset")
    assert [row.reason for row in malformed_df.collect()] == list(DEFECT_CASES.values())
