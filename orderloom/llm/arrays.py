"""Numpy and Arrow helpers for the work inside tasks.

Values that belong to several texts lie in one flat array. Its *bounds* have one entry more than
there are texts, and the values of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive parts with these sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the part that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each part; 0 for an empty one."""
    totals = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.diff(bounds) > 0
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=totals.dtype)
    return totals


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, and their bounds. The bytes are not copied."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The memory of each part as one binary value. It is not copied."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Each part as one list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value that equal values share, and the value behind each number."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


class EncodedWords(NamedTuple):
    """The words of some texts, as ``numbers`` into a ``vocabulary``."""

    numbers: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    numbers, vocabulary = factorize(parts.values)
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[numbers]
    return EncodedWords(
        numbers[is_word],
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
        vocabulary,
    )


def release_memory() -> None:
    """Hand freed memory back to the system, which a worker between tasks would otherwise keep."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive runs of texts with at most ``max_bytes`` each; a longer text stands alone."""
    _, bounds = get_utf8_buffers(texts)
    first = 0
    while first < len(texts):
        end = max(
            first + 1, np.searchsorted(bounds, bounds[first] + max_bytes, "right") - 1
        )
        yield slice(first, end)
        first = end
