"""End-to-end tests that run every CLI command using only its command-line arguments."""

import shlex
from concurrent.futures import ThreadPoolExecutor

import pytest

from rowtide.cli import batches, main, streams
from rowtide.cli.options import Command
from rowtide.plans import (
    capture_sql,
    dimensions_sql,
    monitoring_sql,
    quality_sql,
    routing_sql,
    rules_sql,
    terms_sql,
    topics_sql,
)
from rowtide.sources.cell_store import CellStore
from rowtide.sources.datasets import Dataset
from tests.support.builders import change, write_file_atomically, messages, rules
from tests.support.results import assert_matches_sql

TOPIC_ARGS = "--topic {shop}/dim_topic.parquet"
CART_TOPIC_ARGS = "--topic {shop}/cart_topic.parquet"
CARTS_ARGS = "--carts {shop}/cart_topic.parquet"
LOG_ARGS = "--source {shop}/binlog_events.parquet"
DUMP_ARGS = "--dump {shop}/product_snapshot.parquet --table product"
CELLS_ARGS = "--cells {shop}/dim_cells.parquet"
RULES_ARGS = "--rules {shop}/routing_rules.parquet"
RULE_CHANGES_ARGS = (
    "--rule-changes {shop}/rule_changes.parquet --config-table shop_app.table_process"
)
LINE_COLUMNS_ARGS = "--columns 'member_id bigint, product_id bigint, quantity bigint'"
KEYED_LINE_ARGS = f"{LINE_COLUMNS_ARGS} --keys member_id product_id"
MEMBER_ARGS = "--columns 'id bigint, tier string' --keys id"
DATABASE_ARGS = "--database shop_app"
STATE_OUTPUT_ARGS = "--output {work}/state"
RUN_ARGS = "--checkpoint {work}/checkpoint --drain"

COMMANDS = {
    "capture": f"{LOG_ARGS} {DATABASE_ARGS} {RUN_ARGS} --console --topic",
    "archive": f"{LOG_ARGS} {RUN_ARGS} --output",
    "replicate": f"{LOG_ARGS} {DUMP_ARGS} {DATABASE_ARGS} {RUN_ARGS} --output",
    "follow-rules": f"{RULES_ARGS} {RULE_CHANGES_ARGS} {RUN_ARGS} --external --output",
    "route": f"{TOPIC_ARGS} {RULES_ARGS} {RULE_CHANGES_ARGS} {RUN_ARGS} --group one --output",
    "sync": f"{TOPIC_ARGS} {RULES_ARGS} {RULE_CHANGES_ARGS} {CELLS_ARGS} {RUN_ARGS} --store",
    "serve": f"{TOPIC_ARGS} {RULES_ARGS} {RUN_ARGS} --catalog-database by_command --store",
    "read-events": f"{TOPIC_ARGS} {RUN_ARGS} --output",
    "sync-log": f"{LOG_ARGS} {DATABASE_ARGS} {RULES_ARGS} {RULE_CHANGES_ARGS} {RUN_ARGS} {STATE_OUTPUT_ARGS} --topic {{work}}/raw --tables",
    "relay": f"{TOPIC_ARGS} {RUN_ARGS} --read-option maxFilesPerTrigger=1 --target",
    "sql": f"{TOPIC_ARGS} {RUN_ARGS} --query 'SELECT data.id FROM topic_db' --output",
    "read-table": f"{CART_TOPIC_ARGS} {LINE_COLUMNS_ARGS} {RUN_ARGS} --group one --output",
    "publish-upserts": f"{TOPIC_ARGS} {DATABASE_ARGS} {RUN_ARGS} --table member {MEMBER_ARGS} --target",
    "retractions": f"{CART_TOPIC_ARGS} {KEYED_LINE_ARGS} {RUN_ARGS} --output",
    "dedup": f"{TOPIC_ARGS} {RUN_ARGS} --output",
    "change-feed": f"{TOPIC_ARGS} {RULES_ARGS} {RUN_ARGS} --output",
    "monitor": f"{TOPIC_ARGS} {DATABASE_ARGS} {RUN_ARGS} --output",
    "enrich-lines": f"{TOPIC_ARGS} {RULES_ARGS} {RUN_ARGS} --output",
    "join-purchases": f"{TOPIC_ARGS} {DATABASE_ARGS} {RUN_ARGS} {STATE_OUTPUT_ARGS} --target",
    "cart-totals": f"{CART_TOPIC_ARGS} {RUN_ARGS} --output",
    "rebuild": f"{TOPIC_ARGS} {RULES_ARGS} --output",
    "merge": f"{TOPIC_ARGS} {RULES_ARGS} {CELLS_ARGS} --store",
    "refresh": f"{DUMP_ARGS} {RULES_ARGS} --store",
    "publish-store": f"{RULES_ARGS} {RULE_CHANGES_ARGS} {CELLS_ARGS} --store {{work}}/store --output",
    "history": f"{TOPIC_ARGS} {RULES_ARGS} --output",
    "snapshots": f"{TOPIC_ARGS} {RULES_ARGS} --first-day 2025-03-04 --last-day 2025-03-05 --output",
    "export": f"{TOPIC_ARGS} {RULES_ARGS} --output",
    "sync-external": f"{TOPIC_ARGS} {RULES_ARGS} --output",
    "audit": f"{TOPIC_ARGS} {RULES_ARGS} --output",
    "quarantine": f"{TOPIC_ARGS} {RULES_ARGS} --output",
    "recover": f"{TOPIC_ARGS} {RULES_ARGS} --output",
    "mirror": f"{LOG_ARGS} {DATABASE_ARGS} {RULES_ARGS} --output",
    "bridge": f"{LOG_ARGS} {DATABASE_ARGS} --target",
    "publish-dump": f"{DUMP_ARGS} {DATABASE_ARGS} --output",
    "publish-table": "--rows {shop}/product_snapshot.parquet --target",
    "materialize": f"{CART_TOPIC_ARGS} {KEYED_LINE_ARGS} --output",
    "compact": f"{CART_TOPIC_ARGS} --output",
    "rekey": f"{TOPIC_ARGS} {RULES_ARGS} --partitions 3 --target",
    "erase-members": f"{TOPIC_ARGS} {LOG_ARGS} {CELLS_ARGS} {DATABASE_ARGS} {CARTS_ARGS} --output",
    "report": "--plan dim_ddl --data {shop} --output",
}

OFFSET_SCHEMA = "msg_partition bigint, msg_offset bigint"
ROW_KEY_SCHEMA = "sink_table string, row_key string"
PRODUCT_FILTER = "WHERE sink_table = 'dim_product'"

# Maps each command to (output subdirectory, schema of columns to compare, SQL for expected rows).
EXPECTED_OUTPUTS = {
    "capture": (
        "lane=live",
        "msg_offset bigint",
        f"SELECT event_no AS msg_offset FROM binlog_events SEMI JOIN ({capture_sql.LIVE_EVENTS}) "
        "USING (event_no)",
    ),
    "archive": (
        "",
        "event_no bigint, envelope string",
        "SELECT DISTINCT * FROM binlog_events",
    ),
    "replicate": (
        "set_aside/*/*/by_reason=malformed",
        "event_no bigint",
        f"WITH {terms_sql.LOG_CTES} FROM binlog_events JOIN log_rows USING (event_no) WHERE malformed",
    ),
    "follow-rules": (
        "statements",
        "source_table string, ddl string",
        rules_sql.EXTERNAL_STATEMENTS,
    ),
    "route": (
        "changes/*/*/by_outcome=routed",
        f"{OFFSET_SCHEMA}, sink_table string",
        routing_sql.ROUTED_BY_FINAL_RULES,
    ),
    "sync": (
        "cells/*/*-full-*",
        f"{ROW_KEY_SCHEMA}, cell_value string",
        "FROM dim_cells",
    ),
    "serve": (
        "definitions",
        "sink_table string",
        f"WITH {terms_sql.INITIAL_RULES_CTE} SELECT DISTINCT sink_table FROM rules "
        "WHERE usable AND list_contains(listed, key_column)",
    ),
    "read-events": (
        "events",
        "event_no bigint",
        "SELECT msg_partition << 48 | msg_offset AS event_no FROM dim_topic",
    ),
    "sync-log": (
        "tables/*/*/*=dim_product",
        "id string",
        f"SELECT row_key AS id FROM ({capture_sql.DIMENSION_ROWS_FROM_LOG}) {PRODUCT_FILTER}",
    ),
    "relay": ("lane=live", OFFSET_SCHEMA, topics_sql.RELAYED_MESSAGES),
    "sql": (
        "rows",
        "id string",
        f"WITH {terms_sql.TOPIC_CTES} SELECT row_id AS id FROM envelopes",
    ),
    "read-table": ("rows", f"{OFFSET_SCHEMA}, quantity bigint", topics_sql.CART_ROWS),
    "publish-upserts": (
        "lane=live",
        f"{OFFSET_SCHEMA}, seq int",
        topics_sql.MEMBER_UPSERTS,
    ),
    "retractions": (
        "rows",
        f"{OFFSET_SCHEMA}, kind string, quantity bigint",
        topics_sql.CART_RETRACTIONS,
    ),
    "dedup": (
        "messages",
        f"{OFFSET_SCHEMA}, value string",
        topics_sql.DEDUPLICATED_MESSAGES,
    ),
    "change-feed": (
        "feed",
        f"{OFFSET_SCHEMA}, action string",
        dimensions_sql.EFFECTIVE_CHANGES,
    ),
    "monitor": (
        "transactions/status",
        "xid bigint, complete boolean",
        monitoring_sql.TRANSACTION_STATUS,
    ),
    "enrich-lines": (
        "{facts,waiting}/*/*",
        OFFSET_SCHEMA,
        dimensions_sql.LINES_WITH_LIVE_PRODUCT,
    ),
    "join-purchases": (
        "lane=live",
        "msg_key binary",
        "SELECT encode(json_object('line_id', line_id)) AS msg_key "
        f"FROM ({topics_sql.WIDE_PURCHASE_LINES})",
    ),
    "cart-totals": (
        "totals",
        "product_id bigint, amount decimal(38,2)",
        topics_sql.CART_TOTALS,
    ),
    "rebuild": (
        "tables/*/*/*=dim_product",
        "id string",
        f"SELECT row_key AS id FROM ({dimensions_sql.LATEST_ROWS}) {PRODUCT_FILTER}",
    ),
    "merge": (
        "cells",
        f"{ROW_KEY_SCHEMA}, cell_value string",
        dimensions_sql.MERGED_CELLS,
    ),
    "refresh": (
        "cells",
        "row_key string, cell_value string",
        f"SELECT row_key, unnest(data).value AS cell_value FROM ({dimensions_sql.REFRESH_ACTIONS})",
    ),
    "publish-store": (
        "tables",
        "_sink_table string",
        f"SELECT sink_table AS _sink_table FROM ({dimensions_sql.MIGRATED_ROWS})",
    ),
    "history": (
        "",
        f"{ROW_KEY_SCHEMA}, valid_from bigint, valid_to bigint",
        dimensions_sql.ROW_VERSIONS,
    ),
    "snapshots": (
        "",
        f"day date, {ROW_KEY_SCHEMA}",
        f"FROM ({dimensions_sql.DAILY_SNAPSHOT_ROWS}) WHERE day BETWEEN '2025-03-04' AND '2025-03-05'",
    ),
    "export": (
        "index",
        f"{OFFSET_SCHEMA}, sink_table string",
        routing_sql.ROUTED_BY_INITIAL_RULES,
    ),
    "sync-external": (
        "",
        "statement string, arguments array<string>",
        dimensions_sql.UPSERT_STATEMENTS,
    ),
    "audit": (
        "",
        "day date, outcome string, messages bigint",
        routing_sql.DAILY_OUTCOMES,
    ),
    "quarantine": (
        "",
        f"{OFFSET_SCHEMA}, reason string",
        routing_sql.QUARANTINED_MESSAGES,
    ),
    "recover": (
        "recovered",
        f"{OFFSET_SCHEMA}, sink_table string",
        routing_sql.RECOVERED_CHANGES,
    ),
    "mirror": ("rows", "source_table string, row_id string", capture_sql.MIRRORED_ROWS),
    "bridge": (
        "lane=live",
        "msg_offset bigint",
        f"SELECT event_no AS msg_offset FROM ({capture_sql.BRIDGED_CHANGES})",
    ),
    "publish-dump": (
        "",
        "after struct<id:bigint>, op string",
        "SELECT DISTINCT {'id': id} AS after, 'r' AS op FROM product_snapshot",
    ),
    "publish-table": (
        "lane=live",
        "msg_value binary",
        f"SELECT encode(value) AS msg_value FROM ({topics_sql.PRODUCT_MESSAGES})",
    ),
    "materialize": (
        "rows",
        "member_id bigint, quantity bigint",
        topics_sql.LIVE_CART_LINES,
    ),
    "compact": ("", OFFSET_SCHEMA, topics_sql.COMPACTED_CARTS),
    "rekey": ("lane=live", OFFSET_SCHEMA, topics_sql.REKEYED_CHANGES),
    "erase-members": (
        "cells",
        ROW_KEY_SCHEMA,
        f"FROM dim_cells ANTI JOIN ({quality_sql.ERASED_MEMBERS}) "
        "ON sink_table = 'dim_member' AND row_key = member_id",
    ),
    "report": ("", "source_table string, ddl string", rules_sql.CREATE_STATEMENTS),
}
JSON_OUTPUT_COMMANDS = ("archive", "follow-rules", "publish-dump")


@pytest.fixture(scope="module")
def outputs(spark, sample_shop, tmp_path_factory):
    """Run all commands concurrently and yield futures of their output paths, keyed by command.

    The output path is passed as the value of each command's last option.
    """

    def run_command(name, work_dir):
        args = [
            arg.format(shop=sample_shop, work=work_dir)
            for arg in shlex.split(COMMANDS[name])
        ]
        main([name, *args, str(work_dir / "result")])
        return work_dir / "result"

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_command, name, tmp_path_factory.mktemp(name))
        for name in COMMANDS
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", COMMANDS)
def test_command_writes_expected_rows(spark, outputs, sample_shop, name):
    subdir, schema_ddl, sql = EXPECTED_OUTPUTS[name]
    path = outputs[name].result() / subdir
    if any(path.glob("page=*")):
        file_format = "json" if name in JSON_OUTPUT_COMMANDS else "parquet"
        output_df = Dataset(
            spark, str(path), schema_ddl, file_format=file_format
        ).read()
    else:
        output_df = spark.read.schema(schema_ddl).parquet(
            str(path), recursiveFileLookup=True
        )
    assert not output_df.isEmpty()
    assert_matches_sql(
        output_df, f"SELECT {', '.join(output_df.columns)} FROM ({sql})", sample_shop
    )


def test_sync_output_is_readable_by_new_cell_store(spark, outputs, sample_shop):
    store = CellStore(spark, str(outputs["sync"].result()))
    assert_matches_sql(store.read(), dimensions_sql.SYNCED_CELLS, sample_shop)


def test_reroute_applies_new_rules_to_unrouted_messages(outputs, tmp_path):
    new_rules_dir = write_file_atomically(
        tmp_path / "rules", rules(("purchase", "dim_purchase", "id"))
    )
    routed_dir = outputs["route"].result()
    output_dir = tmp_path / "output"
    main(
        [
            "reroute",
            "--routed",
            str(routed_dir),
            "--rules",
            new_rules_dir,
            "--output",
            str(output_dir),
        ]
    )
    assert any(output_dir.glob("changes/*/*/by_sink_table=dim_purchase/part-*"))


def test_route_accepts_static_rules_table(spark, tmp_path):
    topic_dir = write_file_atomically(tmp_path / "topic", messages(change(id=1)))
    rules_dir = write_file_atomically(
        tmp_path / "rules", rules(("brand", "dim_brand", "id"))
    )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("output", "target", "checkpoint")
    ]
    main(
        [
            "route",
            "--topic",
            topic_dir,
            "--rules",
            rules_dir,
            "--drain",
            "--gather",
            *path_args,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "target")).count() == 1


def test_all_commands_are_covered():
    module_attrs = {**vars(streams), **vars(batches)}
    command_names = {
        name for name, value in module_attrs.items() if isinstance(value, Command)
    }
    assert {name.replace("_", "-") for name in command_names} == {*COMMANDS, "reroute"}


def test_missing_rules_options_fail_fast(capsys):
    with pytest.raises(SystemExit):
        main(["sync", "--topic", "t", "--store", "s", "--checkpoint", "c"])
    assert "--rules, --rule-changes or both" in capsys.readouterr().err
