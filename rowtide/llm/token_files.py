"""Store a tokenized corpus as Arrow files of fixed-length sequences for zero-copy random access.

Token IDs are concatenated in ascending ``doc_id`` order and split into sequences. Each shard is an
Arrow IPC file (a stream of record batches indexed by a footer) with these columns:

- ``input_ids``: fixed-size list of uint16 token IDs, or uint32 for a large vocabulary;
- ``attention_mask``: fixed-size list of booleans, false for padding in a shard's last sequence;
- ``doc_ids``, ``doc_ends``: documents that end in the sequence and their exclusive end offsets.

All batches except a file's last have the same row count, so a sequence's location can be computed
from its index. The ``manifest`` Parquet table lists the committed shards in order.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from rowtide.llm.text import text_key
from rowtide.llm.tokens import ID_TYPE, Vocabulary, prepare_for_encoding
from rowtide.llm.workers import create_file, map_batches, open_file, iter_rows
from rowtide.runtime.files import HadoopFolder

BATCH_SEQUENCES = 256

_MANIFEST_SCHEMA = "shard int, file string, n_sequences long, n_tokens long"


class TokenFiles:
    """A directory of token shards on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._manifest = f"{path}/manifest"
        self._shards = HadoopFolder(spark, f"{path}/shards").uri()

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        *,
        end_id: int,
        sequence_length: int = 2048,
        shards: int | None = None,
    ) -> None:
        """Tokenize ``documents`` (``doc_id``, ``text``) into a directory with no existing manifest.

        Each shard holds a range of document IDs and is written in batches by a single task.
        ``shards`` sets the shard count, which defaults to Spark's shuffle settings. ``end_id`` is
        both the end-of-document token and the padding token.

        Null or empty text is encoded as the single token ``end_id``, and long texts span multiple
        sequences. Every row is written, with null IDs first and ties on ``doc_id`` broken by text
        hash. Empty input produces an empty manifest.
        """
        if sequence_length < 1:
            raise ValueError("sequence_length must be positive")
        vocabulary = Vocabulary(self._spark, tokenizer_file)
        shard_dir = self._shards

        def write_shard(batches):
            id_type = (
                np.uint16 if max(vocabulary.size() - 1, end_id) < 2**16 else np.uint32
            )
            encoded_docs = vocabulary.encode(batches, end_id)
            output_batches = _sequence_batches(
                encoded_docs, sequence_length, id_type, end_id
            )
            if (first_batch := next(output_batches, None)) is None:
                return
            file_name, stream = create_file(shard_dir, ".arrow")
            num_sequences = num_tokens = 0
            with stream, pa.ipc.new_file(stream, first_batch.schema) as writer:
                for batch in chain([first_batch], output_batches):
                    writer.write_batch(batch)
                    num_sequences += batch.num_rows
                    num_tokens += batch["attention_mask"].values.true_count
            yield TaskContext.get().partitionId(), file_name, num_sequences, num_tokens

        sort_keys = ("doc_id", text_key())
        repartition_args = sort_keys if shards is None else (shards, *sort_keys)
        texts = prepare_for_encoding(documents).repartitionByRange(*repartition_args)
        manifest = map_batches(
            texts.sortWithinPartitions(*sort_keys), write_shard, _MANIFEST_SCHEMA
        )
        manifest.write.parquet(self._manifest)

    def manifest(self) -> DataFrame:
        """Return ``uri``, ``n_sequences``, ``n_tokens`` and token offset ``start`` by ``shard``."""
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        return (
            self._spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(self._manifest)
            .select(
                "shard",
                concat(lit(f"{self._shards}/"), "file").alias("uri"),
                "n_sequences",
                "n_tokens",
                start.alias("start"),
            )
        )

    def documents(self) -> DataFrame:
        """Read each document: ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids``."""

        def read_shards(batches):
            for uri, start in iter_rows(batches):
                with TokenShard(uri) as shard:
                    for doc_id, ids in shard.documents():
                        yield doc_id, start, len(ids), ids.astype(ID_TYPE).tobytes()
                        start += len(ids)

        shards = self.manifest().select("uri", "start")
        partitioned_shards = shards.repartition(max(1, shards.count()))
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(partitioned_shards, read_shards, schema)


class TokenShard:
    """Random-access shard reader for training loops: ``ids, mask = shard[index]``.

    The token IDs are a NumPy view and the mask is an Arrow view of the memory-mapped file.
    """

    def __init__(self, uri: str):
        self._file = open_file(uri)
        self._reader = pa.ipc.open_file(self._file)
        self._batch_rows = self._reader.get_batch(0).num_rows
        last_index = self._reader.num_record_batches - 1
        self._length = (
            last_index * self._batch_rows + self._reader.get_batch(last_index).num_rows
        )

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row = divmod(range(self._length)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each document's ID and token IDs in storage order."""
        pending_chunks: list[np.ndarray] = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            ids = batch["input_ids"].values.to_numpy()
            doc_ends = batch["doc_ends"]
            row_starts = (
                doc_ends.value_parent_indices().to_numpy()
                * batch["input_ids"].type.list_size
            )
            start = 0
            for doc_id, end in zip(
                batch["doc_ids"].flatten().to_pylist(),
                row_starts + doc_ends.flatten().to_numpy(),
            ):
                yield doc_id, np.concatenate([*pending_chunks, ids[start:end]])
                pending_chunks, start = [], end
            pending_chunks.append(ids[start:])


def _sequence_batches(
    documents: Iterable[tuple[int | None, bytes]],
    sequence_length: int,
    id_type: type,
    pad_id: int,
) -> Iterator[pa.RecordBatch]:
    """Concatenate documents and split them into batches of up to ``BATCH_SEQUENCES`` sequences."""
    tokens_per_batch = BATCH_SEQUENCES * sequence_length
    buffer, doc_boundaries = bytearray(), deque()
    tokens_read = tokens_written = 0

    def flush_batch(num_tokens: int) -> pa.RecordBatch:
        num_rows = -(-num_tokens // sequence_length)
        ids = np.full(num_rows * sequence_length, pad_id, id_type)
        ids[:num_tokens] = np.frombuffer(
            buffer[: num_tokens * ID_TYPE.itemsize], ID_TYPE
        )
        del buffer[: num_tokens * ID_TYPE.itemsize]
        doc_ids = [[] for _ in range(num_rows)]
        doc_ends = [[] for _ in range(num_rows)]
        while doc_boundaries and doc_boundaries[0][1] <= tokens_written + num_tokens:
            doc_id, end = doc_boundaries.popleft()
            row, last_offset = divmod(end - tokens_written - 1, sequence_length)
            doc_ids[row].append(doc_id)
            doc_ends[row].append(last_offset + 1)
        mask = pa.array(np.arange(len(ids)) < num_tokens)
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(
                    pa.array(ids), sequence_length
                ),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    mask, sequence_length
                ),
                "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
                "doc_ends": pa.array(doc_ends, pa.list_(pa.int32())),
            }
        )

    for doc_id, ids in documents:
        buffer.extend(ids)
        tokens_read += len(ids) // ID_TYPE.itemsize
        doc_boundaries.append((doc_id, tokens_read))
        while tokens_read - tokens_written >= tokens_per_batch:
            yield flush_batch(tokens_per_batch)
            tokens_written += tokens_per_batch
    if tokens_read > tokens_written:
        yield flush_batch(tokens_read - tokens_written)
