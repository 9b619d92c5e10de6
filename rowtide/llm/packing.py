"""Pack documents into training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the sequence length, giving full-length chunks and a
remainder. Chunks are assigned, longest first, to the sequence with the least remaining capacity
that fits them (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
"""

from collections import defaultdict
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from rowtide.llm.tokens import ID_TYPE, Vocabulary, prepare_for_encoding
from rowtide.llm.workers import map_batches, iter_rows

_CHUNK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    window: int = 2048,
    pool_documents: int = 5000,
) -> DataFrame:
    """Tokenize and chunk ``documents`` (``doc_id``, ``text``), and assign chunks to sequences.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``ids``, ``doc_tokens`` (including the trailing ``end_id``), ``sequence_id`` and
    ``offset``. A sequence's chunks are contiguous from offset 0 and total at most ``window``
    tokens.

    Chunks are hash-partitioned into pools of about ``pool_documents`` documents, and each pool is
    packed independently, so the result does not depend on the input partitioning. Sequence IDs are
    unique but not consecutive.

    Null or empty text is encoded as the single token ``end_id``. Every row is packed, including
    duplicates and rows with a null ``doc_id``. Ties in chunk length are broken by ``doc_id`` and
    ``start``. Empty input produces no chunks.
    """
    if window < 1 or pool_documents < 1:
        raise ValueError("window and pool_documents must be positive")
    texts = prepare_for_encoding(documents)
    vocabulary = Vocabulary(documents.sparkSession, tokenizer_file)
    num_pools = max(1, ceil(texts.count() / pool_documents))

    def chunk_documents(batches):
        for doc_id, ids in vocabulary.encode(batches, end_id):
            doc_tokens = len(ids) // ID_TYPE.itemsize
            for start in range(0, doc_tokens, window):
                chunk = ids[
                    start * ID_TYPE.itemsize : (start + window) * ID_TYPE.itemsize
                ]
                yield doc_id, start, min(window, doc_tokens - start), chunk, doc_tokens

    def pack_chunks(batches):
        for pool, chunks in groupby(iter_rows(batches), itemgetter(-1)):
            packer = BestFitPacker(window)
            for doc_id, start, length, ids, doc_tokens, _ in chunks:
                bin_index, offset = packer.place(length)
                yield doc_id, start, length, ids, doc_tokens, bin_index * num_pools + pool, offset

    sorted_chunks = (
        map_batches(texts, chunk_documents, _CHUNK_SCHEMA)
        .withColumn("pool", pmod(xxhash64("doc_id", "start", "ids"), lit(num_pools)))
        .repartition("pool")
        .sortWithinPartitions("pool", desc("length"), "doc_id", "start", "ids")
    )
    return map_batches(
        sorted_chunks, pack_chunks, f"{_CHUNK_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Return each sequence's ``ids``, padded to ``window``, with ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class BestFitPacker:
    """Best-fit bin packer backed by a segment tree indexed by remaining capacity.

    Leaf ``r`` stores ``r`` if some bin has exactly that much free space, and 0 otherwise. Each
    internal node stores the maximum of its subtree. The best fit is the leftmost leaf that is
    large enough.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Allocate a chunk, opening a new bin if needed, and return its bin index and offset."""
        if self._most_room[1] < length:
            bin_index = self._opened
            free_space = self._capacity
            self._opened += 1
        else:
            free_space = self._tightest(length)
            bin_index = self._by_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._by_room[free_space - length].append(bin_index)
            self._refresh(free_space - length)
        return bin_index, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        value = free_space if self._by_room[free_space] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2
