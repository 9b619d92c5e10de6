"""Tests for routing, column pruning and outcome classification on small handwritten inputs."""

import json

from rowtide.functions.json_text import STRING_MAP
from rowtide.operators.outcomes import classify_messages
from rowtide.operators.routing import (
    build_enriched_envelopes,
    route_changes_as_of,
    route_changes,
)
from rowtide.operators.rules import ConfigTable, rule_steps, build_rule_versions
from tests.support.builders import change, log, messages, rule_event, rules
from tests.support.results import collect_sorted_rows

BRAND_RULE = ("brand", "dim_brand", "id,name, origin,absent,,")


def test_prunes_data_by_untrimmed_column_list_and_preserves_old_values(spark):
    message = change(
        kind="update", old={"logo": "a"}, id=7, name=None, origin="x", logo="b"
    )
    routed_df = route_changes(
        *map(spark.createDataFrame, (messages(message), rules(BRAND_RULE))),
        old=STRING_MAP,
    )
    assert collect_sorted_rows(routed_df, "sink_table", "row_key", "data", "old") == [
        ("dim_brand", "7", {"id": "7", "name": None}, {"logo": "a"})
    ]


def test_row_key_is_null_when_rule_omits_key_column(spark):
    inputs = messages(change(id=7, name="n")), rules(("brand", "dim_brand", "name"))
    assert collect_sorted_rows(
        route_changes(*map(spark.createDataFrame, inputs)), "row_key"
    ) == [(None,)]


def test_routes_nothing_without_rules(spark):
    inputs = messages(change(id=7)), rules()
    assert route_changes(*map(spark.createDataFrame, inputs)).isEmpty()


def test_assigns_first_matching_outcome_to_each_message(spark):
    outcomes = {
        "cut {": "malformed",
        change("unknown", "delete", id=1): "delete",
        change("unknown", "bootstrap-start"): "other_type",
        "{}": "other_type",
        change("Brand", id=1): "unmatched",
        change("shelf", id=1): "unmatched",
        '{"type":"insert"}': "unmatched",
        '{"table":"brand","type":"update"}': "no_data",
        change(kind="bootstrap-insert"): "routed",
    }
    inputs = messages(*outcomes), rules(BRAND_RULE, ("shelf", "dim_shelf", ","))
    classified_df = classify_messages(*map(spark.createDataFrame, inputs)).sort(
        "msg_offset"
    )
    assert [row.outcome for row in classified_df.collect()] == list(outcomes.values())


def test_rule_change_takes_effect_from_first_full_second(spark):
    updated_rule = ("brand", "dim_label", "id")
    rule_log = log(
        rule_event("u", 10_000, BRAND_RULE, updated_rule),
        rule_event("d", 20_001, updated_rule),
    )
    snapshot_df, changes_df = map(spark.createDataFrame, (rules(BRAND_RULE), rule_log))
    versions_df = build_rule_versions(
        rule_steps(snapshot_df, changes_df, ConfigTable("shop_app"))
    )
    input_messages = messages(*(change(ts=ts, id=1) for ts in (9, 10, 20, 21, None)))
    routed_df = route_changes_as_of(spark.createDataFrame(input_messages), versions_df)
    expected = {9: "dim_brand", 10: "dim_label", 20: "dim_label"}
    assert dict(collect_sorted_rows(routed_df, "ts", "sink_table")) == expected


def test_exports_non_standard_json_as_valid_json(spark):
    inputs = messages("{table:'brand',type:'insert',data:{id:1,logo:2}}"), rules(
        BRAND_RULE
    )
    enriched_df = build_enriched_envelopes(*map(spark.createDataFrame, inputs))
    assert json.loads(enriched_df.first().value) == {
        "table": "brand",
        "type": "insert",
        "sinkTable": "dim_brand",
        "data": {"id": "1"},
    }
