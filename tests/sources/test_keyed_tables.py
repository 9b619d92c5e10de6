"""Tests that keyed tables isolate the latest batch from prior state and scale with batch size."""

import random

import pytest

from rowtide.sources import datasets, key_ranges, keyed_tables
from rowtide.sources.keyed_tables import KeyedTable
from tests.support.builders import frame
from tests.support.metrics import count_scanned_rows, count_shuffled_rows
from tests.support.results import collect_sorted_rows

SCHEMA = "block int, id int, version int"
LARGE_TABLE_SIZE = 1_000_000


def test_replayed_batch_reads_same_prior_state_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "COMPACT_AFTER", 1)
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], order=["version"], by=["block"]
    )
    table.seed(frame(spark, SCHEMA, (0, 1, 0), (9, 99, 0)))
    for version in (1, 2, 3, 4, 5, 5):
        table.upsert(
            frame(spark, SCHEMA, (0, 1, version), (0, 1, -1)), f"batch{version}"
        )
    with table.transition("batch5") as (before_df, after_df):
        assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
            [(0, 1, 4)],
            [(0, 1, 5)],
        )
    assert collect_sorted_rows(table.read()) == [(0, 1, 5), (9, 99, 0)]
    assert len(list(tmp_path.glob("*/commit=*"))) == 5


def test_lookup_prunes_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], by=["block"])
    table.seed(frame(spark, SCHEMA, (0, 1, 0), (9, 99, 0)))
    matched_df = table.lookup(frame(spark, "block int, id int", (9, 99)))
    assert collect_sorted_rows(matched_df) == [(9, 99, 0)]
    assert ["by_block=9" in path for path in matched_df.inputFiles()] == [True]


def make_large_table(spark, folder, key_expr):
    seed_df = spark.range(LARGE_TABLE_SIZE, numPartitions=2).selectExpr(
        f"{key_expr} AS id", "0 AS version"
    )
    table = KeyedTable(
        spark, str(folder), seed_df.schema, ["id"], order=["version"], ranged_by="id"
    )
    table.seed(seed_df)
    return table


@pytest.mark.parametrize(
    "key", ["id", "id + 9007199254740993", "string(id)", "'code-' || id"]
)
def test_small_lookup_scans_small_fraction_of_large_table(spark, tmp_path, key):
    table = make_large_table(spark, tmp_path, key)
    matched_df = table.lookup(
        frame(spark, "id bigint", (5,), (LARGE_TABLE_SIZE - 1,)).selectExpr(
            f"{key} AS id"
        )
    )
    assert count_scanned_rows(matched_df, tmp_path.name) < 0.13 * LARGE_TABLE_SIZE
    assert matched_df.count() == 2


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "COMPACT_AFTER", 2)
    table = make_large_table(spark, tmp_path, "id")
    seed_files = set(table.dataset.read().inputFiles())
    for version in range(1, 10):
        table.upsert(
            frame(spark, "id bigint, version int", (version % 3, version)),
            f"b.{version}",
        )
    assert seed_files < set(table.dataset.read().inputFiles())
    assert max(map(len, table.dataset.parts().values())) <= 4
    totals_df = table.read().selectExpr("count(*)", "sum(version)")
    assert count_shuffled_rows(totals_df) < 100
    assert collect_sorted_rows(totals_df) == [(LARGE_TABLE_SIZE, 7 + 8 + 9)]


def test_lookup_finds_all_sparse_keys_when_ranges_are_merged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MAX_CELLS", 256)
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 5)
    keys = [
        *map(str, range(0, 90_000, 100)),
        "-1",
        " 7",
        "x",
        "",
        str(2**63 - 1),
        str(2**63),
    ]
    keys_df = frame(spark, "id string", *zip(keys))
    table = KeyedTable(spark, str(tmp_path), keys_df.schema, ["id"], ranged_by="id")
    table.seed(keys_df)
    assert collect_sorted_rows(table.lookup(keys_df)) == collect_sorted_rows(keys_df)


def test_tombstones_are_purged_only_when_no_older_versions_remain(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "COMPACT_AFTER", 2)
    monkeypatch.setattr(datasets, "PAGE_COMMITS", 4)
    schema, rng, expected = "id int, version int, text string", random.Random(4), {}
    for version, batch_size in enumerate([3000, *[20] * 8, 3000, 3000, 3000, 3000, 0]):
        if version % 5 == 0:
            options = {
                "order": ["version"],
                "ranged_by": "id",
                "expired": "text IS NULL",
            }
            table = KeyedTable(spark, str(tmp_path), schema, ["id"], **options)
        batch = {
            key: rng.choice([None, str(rng.random())])
            for key in rng.sample(range(3000), batch_size)
        }
        table.upsert(
            frame(
                spark, schema, *((key, version, text) for key, text in batch.items())
            ),
            f"b.{version}",
        )
        expected = {key: text for key, text in (expected | batch).items() if text}
        assert (
            dict(collect_sorted_rows(table.read().dropna(), "id", "text")) == expected
        )
    assert table.dataset.read().count() == len(expected)
