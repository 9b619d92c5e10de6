"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

A document's token ids are passed between operators as a single binary value of little-endian
unsigned 32-bit integers, so Spark does not have to process each id individually.
"""

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowtide.llm.word_cache import WordCache
from rowtide.llm.workers import text_slices

ID_TYPE = np.dtype("<u4")

# Maximum number of words whose token ids are cached per worker.
CACHE_WORDS = 750_000
_WORDS_PER_CALL = 512
# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def prepare_for_encoding(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for ``Vocabulary.encode``; invalid UTF-8 becomes U+FFFD."""
    return documents.select("doc_id", make_valid_utf8("text").alias("text"))


class Vocabulary:
    """A tokenizer file that is read once and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def size(self) -> int:
        """Return the vocabulary size."""
        return _get_encoder(self._definition.value).tokenizer.get_vocab_size()

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[int | None, bytes]]:
        """Yield each row's ``doc_id`` and token ids ending in ``end_id``. Null text is empty."""
        encoder = _get_encoder(self._definition.value)
        end_token = np.array([end_id], ID_TYPE).tobytes()
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                encoded = encoder.encode(batch["text"][row_slice])
                for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), encoded):
                    yield doc_id, ids + end_token


class _CachingEncoder:
    """Encoder that matches the tokenizer's output exactly but caches the ids of each word.

    Byte-level BPE never merges a visible character with following whitespace, or a letter with a
    following non-letter, so text can be split there. Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(self.tokenizer)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode() for token in added_tokens]
        # A byte-level vocabulary represents each byte as one character.
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._cache = WordCache(CACHE_WORDS)

    def encode(self, texts: pa.Array) -> list[bytes]:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"".join(raw_texts)
        if not self._by_word or not data:
            decoded_texts = [text.decode() for text in raw_texts]
            encodings = self.tokenizer.encode_batch_fast(
                decoded_texts, add_special_tokens=False
            )
            return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
        text_offsets = np.cumsum([0, *map(len, raw_texts)])
        word_offsets = _find_word_boundaries(data, text_offsets, self._special)
        words = _split_buffer(data, word_offsets).dictionary_encode()
        _, id_offsets, ids = (
            self._look_up(words.dictionary).take(words.indices).buffers()
        )
        ends = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return [ids[start:stop].to_pybytes() for start, stop in pairwise(ends.tolist())]

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        hit_indices, cached_ids = self._cache.find(unique_words)
        indices = np.full(len(unique_words), -1)
        indices[hit_indices] = np.arange(len(hit_indices))
        misses = unique_words.filter(indices < 0)
        indices[indices < 0] = len(hit_indices) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([cached_ids, *map(self._tokenize, batches)])
        self._cache.add(misses, ids[len(hit_indices) :])
        return ids.take(indices)

    def _tokenize(self, batch: pa.Array) -> pa.Array:
        """Tokenize words in one call, then split the ids per word using token byte lengths."""
        words = batch.to_numpy(zero_copy_only=False)
        (encoding,) = self.tokenizer.encode_batch_fast(
            [list(map(bytes.decode, words))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, ID_TYPE)
        word_ends = np.cumsum([0, *map(len, words)])
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        return _split_buffer(ids.tobytes(), ends * ids.itemsize)


def _split_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(token.content.isascii() for token in added_tokens)
    )


def _find_word_boundaries(
    text: bytes, text_offsets: np.ndarray, special_tokens: list[bytes]
) -> np.ndarray:
    """Return ``text_offsets`` plus the guaranteed token boundaries outside ``special_tokens``."""
    data = np.frombuffer(text, np.uint8)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    current = data[2:]
    prev = data[1:-1]
    prev2 = data[:-2]
    maybe_multibyte_space = reduce(
        np.logical_or, (prev2 == byte for byte in _MULTIBYTE_SPACE_BYTES)
    )
    maybe_space = (prev <= 0x20) | ((prev >= 0x80) & maybe_multibyte_space)
    is_space_start = ((current == ord(" ")) | (current == ord("\n"))) & ~maybe_space
    is_word_end = is_letter[1:-1] & ~is_letter[2:] & (current < 0x80)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_space_start | is_word_end
    for token in filter(text.__contains__, special_tokens):
        for match in re.finditer(b"(?=%s)" % re.escape(token), text):
            is_boundary[match.start() + 1 : match.start() + len(token)] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
