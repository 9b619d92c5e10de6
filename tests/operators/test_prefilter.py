"""Tests that prefilters drop clear non-matches and keep matches regardless of JSON formatting."""

from functools import partial

import pytest

from rowtide.operators import prefilter
from tests.support.builders import change, messages
from tests.support.results import collect_sorted_rows

EPOCH_SECONDS = 1741996800
CASES = {
    "kinds": (
        partial(prefilter.of_kinds, types=["insert"], tables=["a.b", "(["]),
        [
            change("a.b", id=1),
            '{"database":"d","table":"a\\u002eb","type":"insert","data":{}}',
            '{"database":"d","table":"a.b","type":"\\u0069nsert","data":{}}',
            '{"data":{"table":"other"},"type":"insert","table":"a.b"}',
            '{ "database": "d", "table": "a.b", "type": "insert", "data": {} }',
        ],
        [change("axb", id=1), change("a.b.c", id=1), change("a.b", "delete", id=1)],
    ),
    "other tables": (
        partial(prefilter.not_of_tables, tables=["brand"]),
        [change("brands"), change("Brand"), change(""), change(None), "{}"],
        [change("brand")],
    ),
    "no tables": (
        partial(prefilter.not_of_tables, tables=[]),
        [change(""), change("a")],
        [],
    ),
    "time": (
        partial(prefilter.made_since, ts=EPOCH_SECONDS),
        [
            change(ts=ts)
            for ts in (EPOCH_SECONDS, str(EPOCH_SECONDS), 10**10, 10**10 - 1, 2**63 - 1)
        ],
        [change(ts=EPOCH_SECONDS - 1)],
    ),
    "replaced member": (
        partial(prefilter.replacing, member="id"),
        [
            change(old={"id": 1, "name": "old"}),
            '{"old":\n{"id":1},"data":{}}',
            '{"\\u006fld":{"id":1}}',
        ],
        [change(id=1), change(id=1, old={"name": "x"})],
    ),
}


@pytest.mark.parametrize(("skip", "wanted", "unwanted"), CASES.values(), ids=CASES)
def test_drops_only_non_matching_messages(spark, skip, wanted, unwanted):
    filtered_df = skip(spark.createDataFrame(messages(*wanted, *unwanted)))
    assert collect_sorted_rows(filtered_df, "msg_offset") == list(
        zip(range(len(wanted)))
    )
