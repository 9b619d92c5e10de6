"""Tests that dataset writes are atomic and idempotent, and never delete another writer's files."""

import pytest
from pyspark.errors import SparkRuntimeException

from rowtide.runtime.files import HadoopFolder
from rowtide.sources import datasets
from rowtide.sources.datasets import ADD, AppendOnlyDataset, Commit, Dataset
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows

SCHEMA = "name string, n int"


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path), SCHEMA, by=["name"])


def test_new_dataset_is_empty(dataset):
    assert dataset.read().dtypes == [("name", "string"), ("n", "int")]
    assert dataset.read().isEmpty()


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        Dataset(spark, str(tmp_path / "run[1]"), SCHEMA)


def test_append_is_idempotent_per_token(spark, dataset):
    written = [
        dataset.append(frame(spark, SCHEMA, ("a", 1)), token)
        for token in ("11", "1", "11")
    ]
    assert written == [True, True, False]
    assert dataset.read().count() == 2
    assert dataset.read(without="11").count() == 1


def test_supports_arbitrary_string_partition_values(spark, dataset):
    rows = [(name, 1) for name in ("", " ", "../a", "007", "A", "a", None)]
    dataset.replace(frame(spark, SCHEMA, *rows))
    assert collect_sorted_rows(dataset.read()) == sorted(rows, key=repr)
    assert dataset.parts_of(dataset.read()) == set(dataset.parts())
    assert len(dataset.parts()) == len(rows)


def test_failed_write_preserves_existing_rows(spark, dataset):
    dataset.replace(frame(spark, SCHEMA, ("a", 1)))
    failing_df = spark.range(2).selectExpr(
        "'b' AS name", "if(id = 0, 2, raise_error('full')) AS n"
    )
    with pytest.raises(SparkRuntimeException, match="full"):
        dataset.replace(failing_df, "retried")
    assert collect_sorted_rows(dataset.read()) == [("a", 1)]
    dataset.replace(frame(spark, SCHEMA, ("b", 2)), "retried")
    assert collect_sorted_rows(dataset.read()) == [("b", 2)]


def test_partition_overwrite_preserves_other_partitions(spark, dataset):
    dataset.replace(frame(spark, SCHEMA, ("a", 1), ("b", 1), ("c", 1)))
    dataset.replace_parts(frame(spark, SCHEMA, ("a", 2)), also=["by_name=c"])
    assert collect_sorted_rows(dataset.read()) == [("a", 2), ("b", 1)]


def test_compaction_rewrites_only_partitions_with_appends(spark, dataset):
    dataset.replace(frame(spark, SCHEMA, ("a", 1), ("b", 1)))
    original_files = dataset.read(parts=["by_name=b"]).inputFiles()
    dataset.append(frame(spark, SCHEMA, ("a", 1), ("a", 2)))
    dataset.compact(lambda df: df.distinct())
    assert collect_sorted_rows(dataset.read()) == [("a", 1), ("a", 2), ("b", 1)]
    assert len(dataset.read(parts=["by_name=a"]).inputFiles()) == 1
    assert dataset.read(parts=["by_name=b"]).inputFiles() == original_files


def test_writer_deletes_only_its_own_superseded_commits(spark, tmp_path):
    Dataset(spark, str(tmp_path), SCHEMA).replace(
        frame(spark, SCHEMA, ("a", 0)), "earlier"
    )
    dataset = Dataset(spark, str(tmp_path), SCHEMA)
    for token in ("freed", "previous", "current"):
        dataset.replace(frame(spark, SCHEMA, (token, 1)), token)
    remaining_tokens = sorted(
        path.name.rpartition("-")[2] for path in tmp_path.glob("*/commit=*")
    )
    assert remaining_tokens == ["current", "earlier", "previous"]
    assert [name.rpartition("-")[2] for name in dataset.superseded()] == [
        "earlier",
        "previous",
    ]


def test_append_lists_only_latest_commits(spark, tmp_path, monkeypatch):
    for batch_id in range(1, 1000):
        folder = tmp_path / Commit(batch_id, ADD, f"run.{batch_id}").folder
        folder.mkdir(parents=True)
        (folder / "_SUCCESS").touch()
    listed_commits = set()
    original_find = HadoopFolder.find

    def spy_find(folder, pattern):
        listed_commits.update(
            Commit.of(path)
            for path in original_find(folder, pattern)
            if "commit=" in path
        )
        return original_find(folder, pattern)

    monkeypatch.setattr(HadoopFolder, "find", spy_find)
    monkeypatch.setattr(datasets, "FOLD_AFTER", 2)
    output = AppendOnlyDataset(spark, str(tmp_path), SCHEMA)
    batch_df = frame(spark, SCHEMA, ("a", 1))
    written = [
        output.append(batch_df, f"run.{batch_id}")
        for batch_id in (999, 1000, 1000, 1001, 1002, 5)
    ]
    assert written == [False, True, False, True, True, False]
    assert len(listed_commits) <= 2 * datasets.PAGE_COMMITS


def test_streaming_appends_compact_and_clean_up_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(datasets, "FOLD_AFTER", 3)
    monkeypatch.setattr(datasets, "PAGE_COMMITS", 4)
    AppendOnlyDataset(spark, str(tmp_path), SCHEMA, by=["name"]).append(
        frame(spark, SCHEMA, ("a", 0)), "r.0"
    )
    output = AppendOnlyDataset(spark, str(tmp_path), SCHEMA, by=["name"])
    for batch_id in (*range(1, 11), 10, 2):
        output.append(frame(spark, SCHEMA, ("a", batch_id)), f"r.{batch_id}")
    assert sorted(collect_sorted_rows(output.read())) == [
        ("a", batch_id) for batch_id in range(11)
    ]
    assert len(output.read().inputFiles()) == 5
    assert [name.rpartition("-")[2] for name in output.superseded()] == [
        "r.7",
        "r.8",
        "r.9",
    ]
