"""Tokenize batches of texts using a ``tokenizers`` definition file.

Most words in a corpus are repeats. If a tokenizer is known never to depend on context across word
boundaries, each worker caches the tokens for each word and encodes only cache misses. The result is
identical to encoding each text in a single call. All other tokenizers receive the full texts.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain
from pathlib import Path
from threading import Timer
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    factorize,
    concat_ranges,
    release_memory,
    get_utf8_buffers,
)
from orderloom.llm.word_memory import WordCache

# Maximum number of words cached per worker (about 40 MB).
MAX_KNOWN_WORDS = 600_000
_WORDS_PER_CALL = 128

# Workers are reused across jobs, so release the cache after this idle timeout.
_IDLE_SECONDS = 30

_WHITE_SPACE = b" \t\n\r"
_PUNCTUATION = b".,;:!?"

# Never occurs inside a word, because texts are split between a letter and punctuation.
_SEPARATOR = "q;"

# Pipeline steps of a word-level BPE tokenizer. None depends on context across word boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class Tokens(NamedTuple):
    """Flattened token ``ids`` for a batch of texts, with per-text offsets in ``bounds``.

    If requested, ``spans`` holds the start and end of each token in code points, relative to the
    concatenation of all texts.
    """

    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None

    def ended_by(self, end_id: int) -> "Tokens":
        """Return the tokens with ``end_id`` appended to each text."""
        ids = np.insert(self.ids, self.bounds[1:], end_id)
        return Tokens(ids, self.bounds + np.arange(len(self.bounds)))


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer broadcast to executors, so its file only needs to exist on the driver."""

    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a tokenizer file and broadcast it. The broadcast size is independent of the data."""
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")))

    def encode(self, texts: pa.Array, with_spans: bool = False) -> Tokens:
        """Encode non-null texts without adding special tokens or truncating."""
        return _encoder_cache.encode(self.definition.value, texts, with_spans)


class CachingEncoder:
    """A tokenizer with a cache of previously encoded words.

    Each cache entry holds one 32-bit integer per token, or three with spans: id, start and end.
    """

    def __init__(self, definition: str, with_spans: bool = False):
        self._with_spans = with_spans
        self._by_word, self._folds = _detect_fast_paths(
            json.loads(definition), with_spans
        )
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._by_word and not with_spans:
            tokenizer.add_special_tokens([_SEPARATOR])
            encode_words = partial(_encode_words_joined, tokenizer)
        else:
            encode_words = partial(_encode_words_separately, tokenizer, with_spans)
        self._memory = WordCache(encode_words, MAX_KNOWN_WORDS)

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize a batch of texts."""
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = (
            _word_end_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_ids, words = factorize(
            to_binary_array(data, word_offsets).view(pa.large_string())
        )
        if self._folds:
            normalized_ids, words = factorize(_normalize_words(words))
            word_ids = normalized_ids[word_ids]

        values_per_token = 3 if self._with_spans else 1
        entries, entry_offsets = get_utf8_buffers(self._memory.entries(words))
        entry_offsets //= 4 * values_per_token
        token_counts = np.diff(entry_offsets)[word_ids]
        token_indices = concat_ranges(entry_offsets[word_ids], token_counts)
        tokens = (
            entries.view("<u4")
            .reshape(-1, values_per_token)
            .take(token_indices, axis=0)
        )
        token_offsets = sizes_to_offsets(token_counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if not self._with_spans:
            return Tokens(tokens[:, 0], token_offsets)
        word_starts = sizes_to_offsets(pc.utf8_length(words).to_numpy()[word_ids])[:-1]
        return Tokens(
            tokens[:, 0],
            token_offsets,
            tokens[:, 1:] + np.repeat(word_starts, token_counts)[:, None],
        )


class _EncoderCache:
    """Per-worker cache that reuses an encoder across tasks and evicts it after an idle timeout."""

    def __init__(self) -> None:
        self._encoder = lru_cache(maxsize=1)(CachingEncoder)
        self._release: Timer | None = None

    def encode(self, definition: str, texts: pa.Array, with_spans: bool) -> Tokens:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._release:
            self._release.cancel()
        tokens = self._encoder(definition, with_spans).encode(texts)
        self._release = Timer(_IDLE_SECONDS, self._forget)
        self._release.daemon = True
        self._release.start()
        return tokens

    def _forget(self) -> None:
        self._encoder.cache_clear()
        release_memory()


_encoder_cache = _EncoderCache()


def _encode_words_joined(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's token ids. Joining words avoids offset tracking and is twice as fast."""
    texts = (_SEPARATOR.join(batch) + _SEPARATOR for batch in _batch_words(words))
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in encodings), "<u4"
    )
    separator_indices = np.flatnonzero(ids == tokenizer.token_to_id(_SEPARATOR))
    return to_binary_array(
        np.delete(ids, separator_indices),
        sizes_to_offsets(np.diff(separator_indices, prepend=-1) - 1),
    )


def _encode_words_separately(
    tokenizer: Tokenizer, with_spans: bool, words: pa.Array
) -> pa.Array:
    """Return each word's token ids, or (id, start, end) triples if ``with_spans`` is set."""
    entries = [pa.array([], pa.large_binary())]
    for batch in _batch_words(words):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        values = np.array(encoding.ids, "<u4")
        word_ids = np.array(encoding.word_ids, int)
        if with_spans:
            spans = np.fromiter(chain.from_iterable(encoding.offsets), "<u4").reshape(
                -1, 2
            )
            values = np.column_stack([values, spans]).ravel()
            word_ids = np.repeat(word_ids, 3)
        entries.append(
            to_binary_array(
                values, sizes_to_offsets(np.bincount(word_ids, minlength=len(batch)))
            )
        )
    return pa.concat_arrays(entries)


def _batch_words(words: pa.Array) -> Iterator[tuple[str, ...]]:
    return batched(words.to_numpy(zero_copy_only=False).tolist(), _WORDS_PER_CALL)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Strip leading whitespace and lowercase ASCII letters in purely alphabetic words.

    Lowercasing other words could produce a special token or let a letter combine with an accent.
    """
    trimmed = pc.ascii_ltrim(words, _WHITE_SPACE.decode())
    return pc.if_else(pc.utf8_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed)


def _detect_fast_paths(definition: dict, with_spans: bool) -> tuple[bool, bool]:
    """Return whether texts can be encoded per word, and whether ``_normalize_words`` is safe."""
    per_word = _supports_per_word_encoding(definition)
    return per_word, per_word and not with_spans and _ignores_case_and_space(definition)


def _ignores_case_and_space(definition: dict) -> bool:
    """Return whether a per-word tokenizer produces the same tokens after ``_normalize_words``."""
    return (
        {"type": "Lowercase"}
        in _get_component_steps(definition["normalizer"], "normalizers")
        and _WORD_SPLITTER
        in _get_component_steps(definition["pre_tokenizer"], "pretokenizers")
        and not any(token["content"].isalpha() for token in definition["added_tokens"])
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether splitting a text with ``_word_end_mask`` is known to preserve its tokens."""
    normalizers = _get_component_steps(definition["normalizer"], "normalizers")
    pre_tokenizers = _get_component_steps(definition["pre_tokenizer"], "pretokenizers")
    byte_level_steps = [
        s
        for s in pre_tokenizers
        if s["type"] == "ByteLevel" and not s["add_prefix_space"]
    ]
    separators = set((_WHITE_SPACE + _PUNCTUATION).decode())
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and len(byte_level_steps) == 1
        and pre_tokenizers
        == ([] if byte_level_steps[0].get("use_regex", True) else [_WORD_SPLITTER])
        + byte_level_steps
        and definition["post_processor"] is None
        and not definition["model"].get("dropout")
        and not any(
            separators & set(t["content"])
            or t["lstrip"]
            or t["rstrip"]
            or t["single_word"]
            for t in definition["added_tokens"]
        )
    )


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark the byte offsets (0 to ``len(data)``) where whitespace or punctuation follows a word."""
    prev_bytes, current_bytes = data[:-1], data[1:]
    # ASCII characters above 0x20 and code points U+00C0 to U+07FF are never whitespace.
    after_non_space = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    after_non_space[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    after_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = after_non_space & _isin(current_bytes, _WHITE_SPACE)
    is_word_end[1:-1] |= after_letter & _isin(current_bytes, _PUNCTUATION)
    return is_word_end


def _isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in byte_values])
