"""Build sets of word n-grams (shingles) from texts, as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderloom.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, split_words

# Odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    A shingle is ``shingle_size`` consecutive words, with ASCII letters lowercased. A shorter text
    produces one shingle containing all its words, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    pad_size = shingle_size - 1
    padded = np.zeros(len(words.numbers) + pad_size * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(words.numbers)) + pad_size * offsets_to_segment_ids(words.bounds)
    ] = word_hashes[words.numbers]
    shingles = np.zeros(len(padded) - pad_size, np.uint64)
    for offset in range(shingle_size):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    n_words = np.diff(words.bounds)
    starts = words.bounds[:-1] + pad_size * np.arange(len(texts))
    counts = np.maximum(n_words - pad_size, n_words > 0)
    signed_shingles = shingles.view(np.int64)
    offsets = sizes_to_offsets(counts)
    sorted_shingles = np.concatenate(
        [
            np.sort(signed_shingles[start : start + n])
            for start, n in zip(starts, counts)
        ]
    )
    is_first_occurrence = sorted_shingles != np.roll(sorted_shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        sorted_shingles[is_first_occurrence],
        sizes_to_offsets(is_first_occurrence)[offsets],
    )
