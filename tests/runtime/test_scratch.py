"""Tests for materializing intermediate results in the cluster's shared checkpoint directory."""

from pathlib import Path

import pytest

from rowtide.runtime.scratch import (
    CHECKPOINT_DIR_SETTING,
    create_scratch_folder,
    materialize,
    materialize_with_cleanup,
    staged_briefly,
)


def test_materialized_rows_are_read_from_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_cleanup_deletes_only_intermediate_scratch_folders(spark):
    folders = [create_scratch_folder(spark)]

    def compute():
        folders.extend(
            [create_scratch_folder(spark), create_scratch_folder(spark, lasting=True)]
        )
        return materialize(spark.range(5)).where("id < 2")

    assert materialize_with_cleanup(spark, compute).count() == 2
    assert [Path(folder).exists() for folder in folders] == [True, False, True]


def test_temporary_staging_is_cleaned_up_even_on_failure(spark):
    scratch_root = Path(create_scratch_folder(spark)).parent
    initial_paths = set(scratch_root.iterdir())
    with staged_briefly(spark.range(5)) as staged_df:
        assert staged_df.count() == 5 and set(scratch_root.iterdir()) > initial_paths
    with pytest.raises(OSError, match="target is full"), staged_briefly(spark.range(5)):
        raise OSError("the target is full")
    assert set(scratch_root.iterdir()) == initial_paths
