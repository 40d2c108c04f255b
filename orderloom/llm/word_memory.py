"""A bounded cache of values computed per word, with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import get_utf8_buffers

# Longer words rarely repeat, so they are not cached.
_MAX_WORD_BYTES = 48

# Capacity reserved per value. Only the bytes actually written consume memory.
_BYTES_PER_VALUE = 48

_SLOTS_PER_WORD = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordCache:
    """A cache of the binary entries that ``compute_entries`` returns for up to ``max_words`` words.

    Words are located by hash and verified byte for byte, so a collision only causes an entry to
    be recomputed. When the cache is full, the most recently added half is evicted, because the
    frequent words of a corpus appear early.
    """

    def __init__(self, compute_entries: Callable[[pa.Array], pa.Array], max_words: int):
        self._learn = compute_entries
        self._places = np.zeros(_SLOTS_PER_WORD * max_words, np.int32)
        self._words = _BinaryBuffer(max_words)
        self._entries = _BinaryBuffer(max_words)
        self._count = 0

    def entries(self, words: pa.Array) -> pa.Array:
        """Return the entry for each of the distinct ``words``, computing only the cache misses."""
        word_bytes = words.cast(pa.large_binary())
        slots = _hashes(word_bytes) % len(self._places)
        candidate_indices = self._places[slots]
        indices = pa.array(candidate_indices, mask=candidate_indices >= self._count)
        is_miss = pc.not_equal(self._words.take(indices), word_bytes).fill_null(True)
        new_entries = self._learn(words.filter(is_miss))
        entries = pc.replace_with_mask(
            self._entries.take(indices), is_miss, new_entries
        )
        self._remember(
            word_bytes.filter(is_miss), new_entries, slots[np.asarray(is_miss)]
        )
        return entries

    def _remember(self, words: pa.Array, entries: pa.Array, slots: np.ndarray) -> None:
        is_short = pc.binary_length(words).to_numpy() <= _MAX_WORD_BYTES
        words = words.filter(is_short)
        entries = entries.filter(is_short)
        count = min(
            self._words.put(self._count, words), self._entries.put(self._count, entries)
        )
        self._places[slots[is_short][:count]] = self._count + np.arange(count)
        self._count += count
        if count < len(words):
            self._count //= 2


class _BinaryBuffer:
    """A fixed-capacity buffer that stores binary values contiguously."""

    def __init__(self, max_values: int):
        self._data = np.empty(_BYTES_PER_VALUE * max_values, np.uint8)
        self._bounds = np.zeros(max_values + 1, np.int64)
        self._count = 0

    def put(self, place: int, values: pa.Array) -> int:
        """Truncate at index ``place``, append as many values as fit, and return that number."""
        data, offsets = get_utf8_buffers(values)
        start = self._bounds[place]
        ends = (start + offsets)[: len(self._bounds) - place]
        ends = ends[ends <= len(self._data)]
        self._bounds[place : place + len(ends)] = ends
        self._data[start : ends[-1]] = data[: ends[-1] - start]
        self._count = place + len(ends) - 1
        return len(ends) - 1

    def take(self, indices: pa.Array) -> pa.Array:
        """Return a copy of the values at ``indices``."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self._count, buffers).take(
            indices
        )


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by its length and its first, middle and last eight bytes."""
    data, offsets = get_utf8_buffers(words)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=(1,)
    )
    lengths = np.diff(offsets)
    tail_offsets = np.maximum(lengths - 8, 0)
    masks = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)[
        lengths - tail_offsets
    ]
    hashes = lengths.astype(np.uint64)
    for chunk_offset in (0, tail_offsets // 2, tail_offsets):
        hashes = (
            hashes + (uint64_view[offsets[:-1] + chunk_offset] & masks)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return (hashes >> np.uint64(1)).view(np.int64)
