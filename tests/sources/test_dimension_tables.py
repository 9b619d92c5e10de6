"""Tests that sink tables are created once, use string columns and never replace unowned tables."""

import pytest

from rowtide.operators.rules import build_sink_layouts
from rowtide.sources import dimension_tables
from rowtide.sources.dimension_tables import DimensionTables
from tests.support.builders import frame, rules
from tests.support.results import collect_sorted_rows


def test_first_rule_defines_schema_and_later_rules_do_not_alter_it(spark, tmp_path):
    tables = DimensionTables(spark, str(tmp_path), "first_rule")
    defining_rule = ("a", "dim", "code,Code, x", "code", "it's")
    initial_rules = rules(("b", "dim", "id"), defining_rule, ("c", "no", "x"))
    for rule_rows in (initial_rules, initial_rules, rules(("a", "dim", "id,more"))):
        tables.create_missing(spark.createDataFrame(rule_rows))
    expected_dtypes = [("code", "string"), ("Code_", "string"), (" x", "string")]
    assert (
        tables.read("dim").dtypes
        == spark.table("first_rule.dim").dtypes
        == expected_dtypes
    )
    assert tables.read("dim").isEmpty()
    properties = dict(
        collect_sorted_rows(spark.sql("SHOW TBLPROPERTIES first_rule.dim"))
    )
    assert (properties["key_column"], properties["sink_extend"]) == ("code", "it's")
    assert collect_sorted_rows(tables.refused.read(), "source_table") == [("c",)]
    with pytest.raises(KeyError):
        tables.read("no")


def test_does_not_modify_unowned_catalog_table(spark, tmp_path):
    spark.sql("CREATE DATABASE shared")
    spark.range(3).write.saveAsTable("shared.dim")
    tables = DimensionTables(spark, str(tmp_path), "shared")
    with pytest.raises(ValueError, match="is not part of"):
        tables.create_missing(spark.createDataFrame(rules(("a", "dim", "id"))))
    assert spark.table("shared.dim").count() == 3


@pytest.mark.parametrize("width", [dimension_tables.COLUMNS_PER_WRITE, 1])
def test_multi_table_write_preserves_each_schema(spark, tmp_path, monkeypatch, width):
    monkeypatch.setattr(dimension_tables, "COLUMNS_PER_WRITE", width)
    columns_by_table = {
        "a": "id,name",
        "b": "id,Name,name",
        "B": "id,_sink_table,x.`y",
        "empty": "id",
    }
    layouts_df = build_sink_layouts(
        spark.createDataFrame(rules(*((t, t, c) for t, c in columns_by_table.items())))
    )
    data_by_table = {
        "a": {"id": "1"},
        "b": {"Name": "N", "name": None},
        "B": {"_sink_table": "s", "x.`y": "z"},
    }
    schema = "sink_table string, n int, data map<string,string>"
    input_df = frame(
        spark, schema, *((table, 7, data) for table, data in data_by_table.items())
    )
    tables = DimensionTables(spark, str(tmp_path))
    assert collect_sorted_rows(
        tables.replace(layouts_df, input_df)
    ) == collect_sorted_rows(input_df)
    assert {
        table: collect_sorted_rows(tables.read(table)) for table in columns_by_table
    } == {
        "a": [("1", None)],
        "b": [(None, "N", None)],
        "B": [(None, "s", "z")],
        "empty": [],
    }
