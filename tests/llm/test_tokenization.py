"""Tests that cached per-word encoding matches full-text tokenization."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm import tokenization
from orderloom.llm.arrays import slice_by_bytes
from orderloom.llm.tokenization import CachingEncoder
from tests.llm.support import tokenizer_path

# Synthetic fragments that exercise word-boundary edge cases.
TEXT_FRAGMENTS = [
    *(
        "a",
        "Q",
        "q",
        ";",
        "q;",
        "the",
        "'s",
        "'",
        "ll",
        "12",
        ".",
        ",",
        "!?",
        "-",
        "é",
        "ß",
        "Σ",
    ),
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x00", "\x85", "\xa0", " "),
    *("　", "́", ";", "İ", "漢", "\U0001f600", "<|endoftext|>", "<|"),
    *("J", "\N{COMBINING CARON}", "The", "É", "<|ENDOFTEXT|>"),
]


def assert_encodes_like_the_library(tokenizer_json: str, with_spans: bool) -> None:
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json, with_spans)
    rng = random.Random(1)
    for _ in range(3):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(1500)
        ]
        tokens = encoder.encode(pa.array(["skipped", *texts])[1:])
        char_offset = 0
        for text, start, end in zip(texts, tokens.bounds, tokens.bounds[1:]):
            expected = reference_tokenizer.encode(text, add_special_tokens=False)
            assert tokens.ids[start:end].tolist() == expected.ids, repr(text)
            if with_spans:
                assert (
                    list(map(tuple, tokens.spans[start:end] - char_offset))
                    == expected.offsets
                )
            char_offset += len(text)


@pytest.mark.parametrize("with_spans", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cache_eviction_does_not_change_tokens(monkeypatch, name, with_spans):
    monkeypatch.setattr(tokenization, "MAX_KNOWN_WORDS", 2000)
    assert_encodes_like_the_library(
        Path(tokenizer_path(name)).read_text("utf-8"), with_spans
    )


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text("utf-8"))
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a "},
        "content": "b",
    }
    assert_encodes_like_the_library(json.dumps(config), with_spans=False)


def test_plain_word_special_token_is_case_sensitive():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.add_special_tokens(["The"])
    assert_encodes_like_the_library(tokenizer.to_str(), with_spans=False)


@pytest.mark.parametrize("with_spans", [False, True])
def test_batch_of_blank_texts_has_no_tokens(with_spans):
    encoder = CachingEncoder(Path(tokenizer_path()).read_text("utf-8"), with_spans)
    for texts in (["", ""], [" ", "\n"], ["", " "]):
        assert encoder.encode(pa.array(texts)).bounds.tolist() == [0, 0, 0]


def test_batches_by_byte_size_without_splitting_oversized_text():
    texts = pa.array(["ab", "", "cd", "e" * 9, "f", "é"])
    assert [(batch.start, batch.stop) for batch in slice_by_bytes(texts, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
