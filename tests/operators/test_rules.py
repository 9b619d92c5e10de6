"""Tests for applying rule change events and deriving DDL and sink layouts from the rules."""

from rowtide.operators.rules import (
    ConfigTable,
    build_create_statement,
    get_current_rules,
    rule_steps,
    build_sink_layouts,
    get_usable_rules,
)
from tests.support.builders import event, log, rule_event, rules
from tests.support.results import collect_sorted_rows

BRANDS = ("brand", "dim_brand", "id")
SHELVES = ("shelf", "dim_shelf", "id")


def test_rule_changes_apply_in_event_time_order_and_renames_drop_old_names(spark):
    rule_changes = log(
        rule_event("c", 30, after=("shelf", "dim_rack", "id")),
        rule_event("d", 20, before=SHELVES),
        rule_event("u", 10, BRANDS, ("label", "dim_brand", "id")),
        event("another_table", "d", 40, before={"source_table": "label"}),
        event(
            "table_process",
            "d",
            40,
            before={"source_table": "label"},
            database="another",
        ),
        "not an event",
    )
    input_dfs = map(spark.createDataFrame, (rules(BRANDS, SHELVES), rule_changes))
    current_rules_df = get_current_rules(
        rule_steps(*input_dfs, ConfigTable("shop_app"))
    )
    assert collect_sorted_rows(
        current_rules_df, "source_table", "sink_table", "event_no"
    ) == [
        ("label", "dim_brand", 3),
        ("shelf", "dim_rack", 1),
    ]


def test_create_statement_includes_primary_key_and_table_options(spark):
    rule_rows = rules(
        ("a", "dim_a", "name,id,name,", "", "X = 2"), ("b", "dim_b", "id", "code", "")
    )
    assert collect_sorted_rows(
        get_usable_rules(spark.createDataFrame(rule_rows)), build_create_statement("S")
    ) == [
        (
            "create table if not exists S.dim_a(name varchar,id varchar primary key) X = 2",
        ),
        ("create table if not exists S.dim_b(id varchar)",),
    ]


def test_shared_sink_merges_columns_from_all_rules(spark):
    rule_rows = rules(
        ("b", "dim", "code,id", "code"), ("a", "dim", "id,name"), ("c", "dim", None)
    )
    layouts_df = build_sink_layouts(spark.createDataFrame(rule_rows))
    assert collect_sorted_rows(layouts_df) == [
        ("dim", ["id", "name", "code"], "id", "")
    ]
