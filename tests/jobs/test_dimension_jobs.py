"""Tests for the outputs of the dimension batch jobs, including reruns."""

import json
from datetime import date, datetime
from functools import partial

from rowtide.functions.times import SECONDS_PER_DAY
from rowtide.jobs import dimensions
from rowtide.schemas import CELL_SCHEMA
from rowtide.sources.cell_store import CellStore
from rowtide.sources.set_aside import open_rejected_messages
from tests.support.builders import change, frame, messages, rules
from tests.support.results import collect_sorted_rows
from tests.support.stores import read_committed_calls, make_recording_store

RULES = rules(("brand", "dim_brand", "id,name"), ("shelf", "dim_shelf", "id"))


def make_input_dfs(spark, *values):
    return spark.createDataFrame(messages(*values)), spark.createDataFrame(RULES)


def test_rebuild_overwrites_tables_and_rejects_keyless_changes(spark, tmp_path):
    rebuild = partial(
        dimensions.rebuild_dimensions, path=str(tmp_path), database="rebuilt"
    )
    rebuild(*make_input_dfs(spark, change(id=1, name="gone"), change("shelf", id=1)))
    rebuild(
        *make_input_dfs(
            spark,
            change(ts=2, id=2),
            change(id=2, name="older"),
            change(name="keyless"),
        )
    )
    assert collect_sorted_rows(spark.table("rebuilt.dim_brand")) == [("2", None)]
    assert spark.table("rebuilt.dim_shelf").isEmpty()
    rejected_df = open_rejected_messages(spark, str(tmp_path)).read()
    assert collect_sorted_rows(rejected_df, "msg_offset", "reason") == [(2, "no_key")]


def test_rebuild_writes_each_row_once_and_all_tables_in_one_pass(spark, tmp_path):
    table_names = [f"table{i}" for i in range(20)]
    rules_df = spark.createDataFrame(
        rules(*((name, f"dim_{name}", f"id,{name}") for name in table_names))
    )
    messages_df = spark.createDataFrame(
        messages(*(change(name, id=1) for name in table_names))
    )
    spark.sparkContext.setJobGroup(tmp_path.name, "")
    dimensions.rebuild_dimensions(messages_df, rules_df, str(tmp_path))
    assert len(
        spark.sparkContext.statusTracker().getJobIdsForGroup(tmp_path.name)
    ) < len(table_names)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "definitions",
        "set_aside",
        "tables",
    ]
    (commit_dir,) = tmp_path.glob("tables/*/commit=*")
    assert spark.read.parquet(str(commit_dir)).count() == len(table_names)


def test_merge_preserves_newer_cells_and_is_idempotent(spark, tmp_path):
    store = CellStore(spark, str(tmp_path))
    cells = [("dim_brand", "1", "id", "1", 5), ("dim_brand", "1", "name", "by hand", 9)]
    store.seed(frame(spark, CELL_SCHEMA, *cells))
    key_update_inputs = make_input_dfs(
        spark, change(kind="update", ts=5, old={"id": 1}, id=2)
    )
    for _ in range(2):
        merged_df = dimensions.merge_into_store(*key_update_inputs, store)
        assert collect_sorted_rows(merged_df) == [
            cells[1],
            ("dim_brand", "2", "id", "2", 5),
        ]


def test_refresh_modifies_only_target_table(spark, tmp_path):
    store = CellStore(spark, str(tmp_path))
    brand_cells = [("1", "name", "old"), ("1", "unlisted", "stays"), ("2", "id", "2")]
    cells = [("dim_brand", *cell, 1) for cell in brand_cells] + [
        ("dim_shelf", "2", "id", "2", 1)
    ]
    store.seed(frame(spark, CELL_SCHEMA, *cells))
    shelf_files = store.cells.read(["by_sink_table=dim_shelf"]).inputFiles()
    read_at = datetime(1970, 1, 1, 0, 1)
    snapshot_df = frame(
        spark, "id bigint, name string, read_at timestamp_ntz", (1, "new", read_at)
    )
    dimensions.refresh_table(snapshot_df, "brand", spark.createDataFrame(RULES), store)
    assert collect_sorted_rows(store.read()) == [
        ("dim_brand", "1", "id", "1", 60),
        ("dim_brand", "1", "name", "new", 60),
        ("dim_brand", "1", "unlisted", "stays", 1),
        ("dim_shelf", "2", "id", "2", 1),
    ]
    assert store.cells.read(["by_sink_table=dim_shelf"]).inputFiles() == shelf_files


def test_daily_snapshot_rerun_overwrites_only_requested_day(spark, tmp_path):
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)
    insert = change(id=1)
    delete = change(kind="delete", ts=SECONDS_PER_DAY, id=1)
    write = partial(dimensions.write_daily_snapshots, path=str(tmp_path))
    assert collect_sorted_rows(
        write(*make_input_dfs(spark, insert), first_day, second_day), "day"
    ) == [(first_day,), (second_day,)]
    assert collect_sorted_rows(
        write(*make_input_dfs(spark, insert, delete), second_day, second_day), "day"
    ) == [(first_day,)]


def test_envelopes_are_exported_as_json_lines_by_sink(spark, tmp_path):
    payloads = change(id=1, name="two\nlines"), change("shelf", id=2)
    dimensions.export_envelopes(*make_input_dfs(spark, *payloads), str(tmp_path))
    (brand_file,) = tmp_path.glob("lines/*/*/by_sink_table=dim_brand/part-*")
    (line,) = brand_file.read_text().splitlines()
    assert json.loads(line) == json.loads(payloads[0]) | {"sinkTable": "dim_brand"}


def test_external_sync_creates_tables_and_uses_parameterized_upserts(spark, tmp_path):
    journal_path = tmp_path / "journal"
    # Synthetic SQL injection attempt.
    payloads = change(id=1, name="'); drop table x"), change(id=2, name=None)
    store = make_recording_store(journal_path)
    dimensions.sync_external(
        *make_input_dfs(spark, *payloads), "S", str(tmp_path / "upserts"), store
    )
    assert read_committed_calls(journal_path) == [
        ["create table if not exists S.dim_brand(id varchar primary key,name varchar)"],
        ["create table if not exists S.dim_shelf(id varchar primary key)"],
        ["upsert into S.dim_brand(id,name) values(?,?)", "1", "'); drop table x"],
        ["upsert into S.dim_brand(id,name) values(?,?)", "2", None],
    ]


def test_shared_external_table_uses_first_rule_with_valid_primary_key(spark, tmp_path):
    shared_sink_rules = rules(
        ("a", "s", "name", "code"),
        ("aa", "s", "un safe", "un safe"),
        ("b", "s", "id,name"),
    )
    inputs = map(
        spark.createDataFrame, (messages(change("b", id=1)), shared_sink_rules)
    )
    store = make_recording_store(tmp_path / "journal")
    dimensions.sync_external(*inputs, "S", str(tmp_path / "upserts"), store)
    assert read_committed_calls(tmp_path / "journal") == [
        ["create table if not exists S.s(name varchar,id varchar primary key)"],
        ["upsert into S.s(id) values(?)", "1"],
    ]
