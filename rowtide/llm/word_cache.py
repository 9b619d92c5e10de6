"""Cache token ids per word in fixed-size buffers that are filled in place."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes reserved per word for its text and token ids. Longer words reduce the effective capacity.
_SPELLING_BYTES, _ID_BYTES = 16, 24


class WordCache:
    """Cache of up to ``capacity`` words and their token ids, passed as ``large_binary`` arrays."""

    def __init__(self, capacity: int):
        self._words = _BinaryBuffer(capacity, _SPELLING_BYTES)
        self._ids = _BinaryBuffer(capacity, _ID_BYTES)
        self._length = 0

    def find(self, unique_words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of cache hits in ``unique_words`` and their ids in the same order."""
        # Hash the requested words and probe with the cached ones, as the former are far fewer.
        indices = pc.index_in(
            self._words.first(self._length), unique_words.cast(pa.binary())
        )
        ids = self._ids.first(self._length).filter(indices.is_valid())
        return indices.drop_null().to_numpy(), ids.cast(pa.large_binary())

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Add uncached words if they fit, evicting the newer half of the cache if necessary.

        Frequent words tend to appear early, so the older half is the one worth keeping.
        """
        for num_retained in (self._length, self._length // 2):
            if self._words.fits(num_retained, words) and self._ids.fits(
                num_retained, ids
            ):
                self._words.put(num_retained, words)
                self._ids.put(num_retained, ids)
                self._length = num_retained + len(words)
                return


class _BinaryBuffer:
    """Byte strings stored contiguously in Arrow's binary layout."""

    def __init__(self, capacity: int, bytes_per_value: int):
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._data = np.empty(capacity * bytes_per_value, np.uint8)

    def first(self, length: int) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), length, buffers)

    def fits(self, index: int, values: pa.Array) -> bool:
        end = int(self._offsets[index]) + values.total_values_length
        return index + len(values) < len(self._offsets) and end <= len(self._data)

    def put(self, index: int, values: pa.Array) -> None:
        _, offsets, data = values.buffers()
        src_offsets = np.frombuffer(offsets, np.int64)[values.offset :][
            : len(values) + 1
        ]
        dst_offsets = src_offsets - src_offsets[0] + self._offsets[index]
        self._offsets[index : index + len(dst_offsets)] = dst_offsets
        self._data[dst_offsets[0] : dst_offsets[-1]] = np.frombuffer(data, np.uint8)[
            src_offsets[0] : src_offsets[-1]
        ]
