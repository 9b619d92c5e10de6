"""Character n-gram extraction and an interpolated Kneser-Ney model backed by sorted hash arrays.

Text is normalized to lowercase letters and marks, with any run of other characters collapsed to one
space. Each character is encoded as a 16-bit symbol, so an n-gram of ``ORDER`` symbols packs into
one 64-bit integer.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from rowtide.llm.workers import SLICE_BYTES, text_slices

ORDER = 4
SYMBOL_BITS = 16

_SPACE = ord(" ")
# Letters outside the Basic Multilingual Plane share the code points reserved for surrogates.
_SURROGATE_CODE_POINTS = range(0xD800, 0xE000)
# Must be odd, so that multiplicative hashing of 64-bit n-grams is collision-free.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_ngram_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-grams of ``texts`` in bounded batches of (ascending row indices, n-grams)."""
    padding = " " * (ORDER - 1)
    for row_slice in text_slices(texts):
        raw_texts = texts[row_slice].cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded = [f"{padding}{text.decode(errors='replace')} " for text in raw_texts]
        symbols = _build_symbol_table()[
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        ]
        lengths = np.fromiter(map(len, padded), np.int64)
        row_starts = np.cumsum(lengths) - lengths
        is_letter = symbols != _SPACE
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[row_starts[:, None] + np.arange(len(padding))] = True
        row_indices = np.repeat(
            np.arange(row_slice.start, row_slice.stop, dtype=np.int32), lengths
        )[keep_mask]
        symbols = symbols[keep_mask]
        for offset in range(0, len(symbols) - len(padding), 2 * SLICE_BYTES):
            chunk = symbols[offset : offset + 2 * SLICE_BYTES + len(padding)]
            # Overlapping 8-byte reads: the first symbol of an n-gram is in its lowest bits.
            ngrams = np.ndarray(
                len(chunk) - len(padding), "<u8", chunk, strides=chunk.strides
            )
            # Leading padding is only context, never a prediction target.
            is_target = (chunk[ORDER - 1 :] != _SPACE) | (
                chunk[ORDER - 2 : -1] != _SPACE
            )
            if is_target.any():
                yield row_indices[offset + len(padding) : offset + len(chunk)][
                    is_target
                ], ngrams[is_target]


class KneserNey:
    """An interpolated Kneser-Ney model for one language, built from highest-order n-gram counts.

    Each order has two lookup tables sorted by hash: the discounted probability of each observed
    n-gram, and the backoff weight of each context. Lower orders use continuation counts, where an
    n-gram counts once per distinct preceding symbol. Unigrams back off to the uniform distribution
    over all symbols.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._orders = []
        for order in range(ORDER, 0, -1):
            contexts, context_indices = np.unique(
                _ngram_context(ngrams, order), return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
            discounted_probs = _NgramLookup(
                ngrams, (counts - discount) / totals[context_indices], missing=0
            )
            backoff = _NgramLookup(
                contexts, discount * np.bincount(context_indices) / totals, missing=1
            )
            self._orders.insert(0, (discounted_probs, backoff))
            ngrams, counts = np.unique(
                ngrams >> np.uint64(SYMBOL_BITS), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (discounted_probs, backoff) in enumerate(self._orders, 1):
            suffixes = ngrams >> np.uint64(SYMBOL_BITS * (ORDER - order))
            probability = (
                discounted_probs[suffixes]
                + backoff[_ngram_context(suffixes, order)] * probability
            )
        return probability


def cross_entropies(
    models: list[KneserNey], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's symbol count and its cross-entropy per model, in bits per symbol."""
    symbol_counts = np.zeros(len(texts), np.int64)
    total_bits = np.zeros((len(texts), len(models)))
    for row_indices, ngrams in iter_ngram_batches(texts):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        row_starts = np.flatnonzero(np.diff(row_indices, prepend=np.int32(-1)))
        symbol_counts[row_indices[row_starts]] += np.diff(
            row_starts, append=len(row_indices)
        )
        for model_index, model in enumerate(models):
            neg_log_probs = -np.log2(model.probabilities(unique_ngrams))
            total_bits[row_indices[row_starts], model_index] += np.add.reduceat(
                neg_log_probs[codes], row_starts
            )
    return symbol_counts, total_bits / np.maximum(symbol_counts, 1)[:, None]


class _NgramLookup:
    """A lookup table from n-grams to values, using binary search over sorted hashes."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray, missing: float):
        hashes = ngrams * _HASH_MULTIPLIER
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], missing).astype(np.float32)

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = ngrams * _HASH_MULTIPLIER
        indices = np.searchsorted(self._hashes, hashes)
        return self._values[np.where(self._hashes[indices] == hashes, indices, -1)]


def _ngram_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (SYMBOL_BITS * (order - 1)) - 1)


@cache
def _build_symbol_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _SPACE, "<u2")
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lower
                if lower < 2**16
                else _SURROGATE_CODE_POINTS[lower % len(_SURROGATE_CODE_POINTS)]
            )
    return table
