"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import pytest

from orderloom.llm import queries
from orderloom.llm.prefix_doubling import rerank, find_tied_suffixes
from orderloom.llm.substring_dedup import remove_repeated_substrings
from orderloom.operators import skew
from orderloom.sources.datasets import read_tables
from tests.llm.support import (
    get_text_by_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, sample_data_dir, values


def reference_substring_dedup(rows: list, width: int) -> list[tuple]:
    texts = {
        doc_id: text.encode() for doc_id, text in sorted(get_text_by_id(rows).items())
    }
    counts = Counter(
        t[pos : pos + width]
        for t in texts.values()
        for pos in range(len(t) - width + 1)
    )
    results = []
    for doc_id, text in texts.items():
        mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if counts[text[pos : pos + width]] > 1:
                mask[pos : pos + width] = b"x" * width
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", mask)],
                deduplicated,
            )
        )
    return results


def make_texts_with_repeats(width: int) -> list[tuple[int, str]]:
    """Build texts sharing substrings of one source, with lengths near and well above ``width``."""
    rng = random.Random(width)
    source = generate_text(rng, 12 * width)

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([width - 9, width, width + 5, 3 * width])
        ]

    texts = [
        generate_text(rng, rng.randint(0, 30)).join(
            [sample_substring(), sample_substring()]
        )
        for _ in range(60)
    ]
    exact, short, intra_doc = (
        generate_text(rng, width).replace("é", "e")[:width] for _ in range(3)
    )
    texts += [
        f"<{exact}>",
        exact,
        f"<{short[1:]}>",
        f"[{short[1:]}]",
        f"{intra_doc}|{intra_doc}",
        *texts[:2],
    ]
    texts += ["ab" * width, "q" * width, "r" * (width + 1), "one phrase again " * width]
    # Two adjacent documents that duplicate a third only when concatenated.
    cross_doc = generate_text(rng, width)[: width + 2]
    return list(
        enumerate([*texts, cross_doc[: width // 2], cross_doc[width // 2 :], cross_doc])
    )


@pytest.mark.parametrize("width", [400, 30])
def test_removes_exactly_the_bytes_in_repeated_windows(
    spark, uncoalesced, monkeypatch, width
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(skew, "SALTS", 8)
    rows = make_texts_with_repeats(width) + make_edge_case_documents()
    assert values(
        remove_repeated_substrings(make_documents_df(spark, rows), width)
    ) == reference_substring_dedup(rows, width)


def test_rerank_preserves_order_when_ties_span_partitions(spark, uncoalesced):
    keys = [5] * 60 + [1, 1, 2, 3, 3, 7, 8, 8, 9]
    ranked_df = rerank(
        make_df(spark, "position long, key int", enumerate(keys)), ["key"]
    )
    pairs = sorted({(rank, keys[position]) for position, rank in values(ranked_df)})
    assert [key for _, key in pairs] == [1, 3, 5, 8] and ranked_df.count() == 66


def test_suffix_ties_respect_document_boundaries(spark):
    letters = [
        (i, ord(c)) for i, word in enumerate(["banana", "nab", "an"]) for c in word
    ]
    rows = [
        (doc_id, position, 3, rank) for position, (doc_id, rank) in enumerate(letters)
    ]
    symbols_df = make_df(spark, "doc_id long, position long, need int, rank long", rows)
    assert values(find_tied_suffixes(symbols_df), "position") == [1, 3]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()


def test_query_counts_removed_bytes_and_hashes_deduplicated_text(spark):
    data_dir = sample_data_dir("sf0.001")
    rows = values(read_tables(spark, data_dir, "documents"), "doc_id", "text")
    assert values(queries.repeated_substring_removal(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(rows, 400)
    ]
