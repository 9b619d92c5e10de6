"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rowtide.runtime.files import HadoopFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# The parent of any scratch folders created during the active ``materialize_with_cleanup`` call.
_enclosing_scratch_folder: ContextVar[str | None] = ContextVar(
    "enclosing_scratch_folder", default=None
)


def create_scratch_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create a temporary folder under the cluster's shared checkpoint directory.

    It is deleted on application exit or, unless ``lasting`` is set, when an enclosing
    ``materialize_with_cleanup`` call completes.
    """
    parent = (
        None if lasting else _enclosing_scratch_folder.get()
    ) or _get_checkpoint_dir(spark)
    return HadoopFolder(spark, parent).make_temporary(f"rowtide-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    This truncates the lineage, and downstream plans get column pruning and accurate size estimates.
    """
    return _materialize_to_folder(create_scratch_folder(rows.sparkSession), rows)


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for reuse across several outputs, and delete the scratch table on exit.

    Use this for large data, such as a stored topic's messages. ``cached`` would keep each partition
    as one uncompressed block, whereas a table stays compressed and is split by size when read.
    """
    scratch_folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _materialize_to_folder(scratch_folder, rows)
    finally:
        HadoopFolder(rows.sparkSession, scratch_folder).remove("")


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate scratch folders."""
    scratch_folder = create_scratch_folder(spark)
    reset_token = _enclosing_scratch_folder.set(scratch_folder)
    try:
        rows = compute()
    finally:
        _enclosing_scratch_folder.reset(reset_token)
    result = materialize(rows)
    HadoopFolder(spark, scratch_folder).remove("")
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several outputs, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_folder(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()
