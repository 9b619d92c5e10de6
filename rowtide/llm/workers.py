"""Utilities for Python workers: package distribution, size-bounded batching and file I/O."""

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.runtime.files import HadoopFolder
from rowtide.runtime.scratch import create_scratch_folder

# Text is processed in slices of this size, as vectorized code needs tens of bytes per input byte.
SLICE_BYTES = 2**19
# Batch size for converting rows to and from Python objects. Large rows result in smaller batches.
BATCH_ROWS, BATCH_BYTES = 512, 2 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors and limit the Arrow batch size.

    Several copies of each batch are held off-heap, so with long texts Spark's default size costs an
    executor hundreds of megabytes. A size already configured on the session is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, BATCH_BYTES)
    package = Path(__file__).parents[1]
    context = spark.sparkContext
    with _prepare_lock:
        if context in _prepared_contexts or not package.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in package.rglob("*.py"):
                archive.write(source, source.relative_to(package.parent))
        shared_folder = HadoopFolder(spark, create_scratch_folder(spark, lasting=True))
        context.addPyFile(
            shared_folder.put(f"{package.name}-sources.zip", zip_buffer.getvalue())
        )
        _prepared_contexts.add(context)


def map_batches(rows: DataFrame, func, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a function that takes a partition's batches and yields tuples."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row_batch in _batch_rows(func(batches)):
            yield pa.record_batch(
                [list(column) for column in zip(*row_batch)], schema=arrow_schema
            )
        release_free_memory()

    return rows.mapInArrow(process_partition, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows from Arrow batches, converting only ``BATCH_ROWS`` to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(start, BATCH_ROWS).columns)
            )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each with one text plus at most ``SLICE_BYTES``."""
    if len(texts):
        end_offsets = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
            yield slice(start, stop)


def create_file(folder_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file under ``folder_uri`` and return its name and output stream.

    Names are unique across task attempts. A task returns its file names as rows and Spark commits
    the rows of only one attempt, so orphaned files from a lost executor are never read.
    """
    fs, path = FileSystem.from_uri(folder_uri)
    fs.create_dir(path)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped."""
    fs, path = FileSystem.from_uri(uri)
    if isinstance(fs, LocalFileSystem):
        return pa.memory_map(path)
    return fs.open_input_file(path)


def release_free_memory() -> None:
    """Return freed memory to the OS: the worker stays alive while later JVM stages need it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(
            memoryview(v).nbytes for v in row if isinstance(v, (bytes, np.ndarray))
        )
        if len(batch) == BATCH_ROWS or size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
