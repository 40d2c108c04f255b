"""Content-defined chunking of texts into phrases, so identical passages get the same boundaries.

A position is a *trigger* if the hash of the preceding eight bytes is below a threshold, and a
*cut point* if no other trigger closely precedes it. A phrase spans two consecutive cut points and
includes the bytes that determined the first one. A window that contains a complete phrase
therefore contains that phrase wherever the window occurs.

A *window* is a span of ``width`` bytes and is assigned to the first complete phrase it contains.
"""

import numpy as np
import pyarrow as pa
import xxhash

from orderloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    get_utf8_buffers,
)

# start: start offset of the phrase and of its last window. first: start offset of its first window.
# reach: maximum end offset of a window that does not contain the entire next phrase.
# need, stop: count and end offset of the shortest run of phrases from here that spans a window.
# rank: hash of the phrase. Null for rows representing windows that contain no complete phrase.
SCHEMA = "doc_id long, rank long, first int, start int, reach int, need int, stop int"

# Sentinel ``need`` for when a text's remaining phrases are too short to span a window.
UNREACHABLE_LENGTH = 2**30

_NGRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TRIGGERS_PER_WINDOW = 20
_WINDOWS_PER_ROW = 256


def extract_phrases(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return ``SCHEMA`` rows for a batch of documents, with phrase rows first and in text order."""
    data, offsets = get_utf8_buffers(batch["text"])
    doc_index, starts, ends = _find_phrase_spans(
        data, offsets, max(2, width // _TRIGGERS_PER_WINDOW)
    )
    doc_starts = offsets[doc_index]
    doc_ends = offsets[doc_index + 1]
    content = data.tobytes()
    phrase_bytes = map(content.__getitem__, map(slice, starts.tolist(), ends.tolist()))

    is_first = np.diff(doc_index, prepend=-1) > 0
    is_last = np.diff(doc_index, append=len(batch)) > 0
    after_prev_start = np.where(is_first, doc_starts, np.roll(starts, 1) + 1)
    stop_index = np.searchsorted(ends, starts + width)
    stops = np.append(ends, len(data) + 1)[stop_index]
    phrases = {
        "doc_id": batch["doc_id"].take(doc_index),
        "rank": np.fromiter(
            map(xxhash.xxh3_64_intdigest, phrase_bytes), np.uint64
        ).view(np.int64),
        "first": np.maximum(after_prev_start, ends - width) - doc_starts,
        "start": starts - doc_starts,
        "reach": np.where(is_last, doc_ends, np.roll(ends, -1) - 1) - doc_starts,
        "need": np.where(
            stops <= doc_ends,
            stop_index - np.arange(len(doc_index)) + 1,
            UNREACHABLE_LENGTH,
        ),
        "stop": np.minimum(stops, doc_ends) - doc_starts,
    }

    # Windows with no complete phrase end before the next phrase ends or start after the last one starts.
    after_last_start = offsets[:-1].copy()
    after_last_start[doc_index[is_last]] = starts[is_last] + 1
    range_doc_index = np.concatenate([doc_index, np.arange(len(batch))])
    first_windows = (
        np.concatenate([after_prev_start, after_last_start]) - offsets[range_doc_index]
    )
    before_next_phrase = np.minimum(starts, ends - width - 1)
    last_windows = (
        np.concatenate([before_next_phrase, offsets[1:] - width])
        - offsets[range_doc_index]
    )
    unassigned_windows = _split_window_ranges(
        batch["doc_id"].take(range_doc_index), first_windows, last_windows
    )
    combined = pa.concat_tables(
        [pa.table(phrases), unassigned_windows], promote_options="default"
    )
    return pa.record_batch(
        {name: combined[name].combine_chunks() for name in combined.column_names}
    )


def _find_phrase_spans(
    data: np.ndarray, offsets: np.ndarray, gap: int
) -> tuple[np.ndarray, ...]:
    """Return each phrase's document index, start and end. ``gap`` is the mean trigger spacing."""
    ngrams = np.ndarray(
        max(len(data) - _NGRAM_BYTES + 1, 0), "<u8", data.tobytes(), strides=(1,)
    )
    triggers = (
        np.flatnonzero(ngrams * _HASH_MULTIPLIER < np.uint64(2**64 // gap))
        + _NGRAM_BYTES
    )
    cut_points = triggers[np.diff(triggers, prepend=-gap) > gap]
    doc_index = np.searchsorted(offsets, cut_points) - 1
    is_in_bounds = cut_points - gap - _NGRAM_BYTES >= offsets[doc_index]
    cut_points = cut_points[is_in_bounds]
    doc_index = doc_index[is_in_bounds]
    has_next = doc_index[:-1] == doc_index[1:]
    return (
        doc_index[1:][has_next],
        cut_points[:-1][has_next] - gap - _NGRAM_BYTES,
        cut_points[1:][has_next],
    )


def _split_window_ranges(
    doc_ids: pa.Array, first_windows: np.ndarray, last_windows: np.ndarray
) -> pa.Table:
    """Split ranges into rows of at most ``_WINDOWS_PER_ROW`` windows, dropping empty ranges."""
    row_counts = np.maximum((last_windows - first_windows) // _WINDOWS_PER_ROW + 1, 0)
    range_index = offsets_to_segment_ids(sizes_to_offsets(row_counts))
    first = first_windows[range_index] + _WINDOWS_PER_ROW * concat_ranges(
        np.zeros_like(row_counts), row_counts
    )
    last = np.minimum(first + _WINDOWS_PER_ROW - 1, last_windows[range_index])
    return pa.table(
        {"doc_id": doc_ids.take(range_index), "first": first, "start": last}
    )
