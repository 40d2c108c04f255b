"""Tests that the word cache avoids recomputation without changing results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import word_memory
from orderloom.llm.word_memory import WordCache
from tests.llm.support import generate_text, split_words


def entry_of(word: str) -> bytes:
    return word.encode()[::-1] * (len(word) % 20)


def make_cache_with_call_log(max_words: int) -> tuple[WordCache, list[str]]:
    cache_misses = []

    def compute_entries(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(map(entry_of, words.to_pylist()), pa.large_binary())

    return WordCache(compute_entries, max_words), cache_misses


def test_caches_short_words_and_recomputes_long_words():
    cache, cache_misses = make_cache_with_call_log(1000)
    cache.entries(pa.array(["one", "", "é" * 30]))
    cache.entries(pa.array(["two", "é" * 30, "one", ""]))
    assert cache_misses == ["one", "", "é" * 30, "two", "é" * 30]


@pytest.mark.parametrize("collides", [False, True])
@pytest.mark.parametrize("max_words", [1, 50, 10_000])
def test_entries_are_correct_on_cache_overflow_or_hash_collision(
    monkeypatch, max_words, collides
):
    if collides:
        monkeypatch.setattr(
            word_memory, "_hashes", lambda words: np.zeros(len(words), np.int64)
        )
    (cache, _), rng = make_cache_with_call_log(max_words), random.Random(3)
    for size in [0, 200, 3, 0, 40, 500, 40, 1]:
        batch = list(dict.fromkeys(split_words(generate_text(rng, size))))
        actual = cache.entries(pa.array(batch, pa.large_string()))
        assert actual.to_pylist() == list(map(entry_of, batch))
