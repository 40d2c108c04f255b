"""Tests for token-to-section attribution against a character-level reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.llm.token_counts import (
    count_tokens,
    concat_fields_with_sections,
    sentence_sections,
)
from orderloom.llm.tokenization import SharedTokenizer
from orderloom.sources.datasets import read_tables
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    tokenizer_path,
)
from tests.support import make_df, sample_data_dir, values

PARTS_SCHEMA = "parts array<struct<name: string, start: long, end: long>>"
COUNT_COLUMNS = "doc_id", "n_tokens", "n_crossing", "n_unassigned", "sections.n_tokens"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer.load(spark, tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def offsets():
    reference_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).offsets


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_assigns_tokens_to_sections_by_rule(spark, tokenizer, offsets, rule):
    rng, rows, expected = random.Random(1), [], []
    for doc_id in range(80):
        text = generate_text(rng, 12) + " \U0001f600 end"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 9)))
        rows.append(
            (
                doc_id,
                text,
                [("part", *pair) for pair in zip(boundaries[::2], boundaries[1::2])],
            )
        )
        # Odd-numbered intervals between the boundaries are sections.
        token_intervals = [
            [sum(b <= pos for b in boundaries) for pos in range(*span)]
            for span in offsets(text)
        ]
        choose_interval = {
            "first": min,
            "last": max,
            "most": lambda intervals: max(intervals, key=intervals.count),
        }[rule]
        counts = Counter(map(choose_interval, token_intervals))
        section_counts = [counts[interval] for interval in range(1, len(boundaries), 2)]
        num_crossing = sum(
            intervals[0] != intervals[-1] for intervals in token_intervals
        )
        expected.append(
            (
                doc_id,
                len(token_intervals),
                num_crossing,
                len(token_intervals) - sum(section_counts),
                section_counts,
            )
        )
    counts_df = count_tokens(
        make_documents_df(spark, rows, PARTS_SCHEMA), F.col("parts"), tokenizer, rule
    )
    assert values(counts_df, *COUNT_COLUMNS) == expected


def test_sentence_counts_sum_to_total_for_edge_cases(spark, tokenizer, offsets):
    rows = make_edge_case_documents()
    counts_df = count_tokens(
        make_documents_df(spark, rows), sentence_sections(F.col("text")), tokenizer
    )
    section_total = F.expr("aggregate(sections.n_tokens, 0L, (a, b) -> a + b)")
    expected = sort_rows((doc_id, *[len(offsets(text))] * 2) for doc_id, text in rows)
    assert values(counts_df.select("doc_id", "n_tokens", section_total)) == expected


def test_malformed_sections_do_not_double_count_tokens(spark, tokenizer):
    sections = [
        ("a", -5, 7),
        ("overlap", 3, 13),
        ("open", None, 15),
        ("beyond", 13, 99),
    ]
    rows = [
        (1, "one two three four", sections),
        (2, "five six", None),
        (3, None, sections),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows, PARTS_SCHEMA).coalesce(1),
        F.col("parts"),
        tokenizer,
    )
    expected = [(1, 4, 0, 0, [2, 1, 0, 1]), (2, 2, 0, 2, []), (3, 0, 0, 0, [0] * 4)]
    assert values(counts_df, *COUNT_COLUMNS) == expected


def test_fields_are_tokenized_as_concatenated_text(spark, tokenizer):
    schema = "doc_id long, a string, b string, c string"
    df = make_df(spark, schema, [(1, "Hello", "big world", None)])
    text, sections = concat_fields_with_sections(
        " ", title=F.col("a"), body=F.col("b"), note=F.col("c")
    )
    (row,) = count_tokens(df.withColumn("text", text), sections, tokenizer).collect()
    assert row.sections == [("title", 0, 5, 1), ("body", 6, 15, 2), ("note", 16, 16, 0)]
    assert (row.n_tokens, row.n_crossing, row.n_unassigned) == (4, 1, 1)


def test_empty_input_returns_no_rows_and_unknown_rule_raises(spark, tokenizer):
    empty_df = make_documents_df(spark, [])
    sections = sentence_sections(F.col("text"))
    assert count_tokens(empty_df, sections, tokenizer).isEmpty()
    with pytest.raises(ValueError, match="rule"):
        count_tokens(empty_df, sections, tokenizer, "middle")


def test_query_counts_match_full_text_tokenization(spark, offsets):
    data_dir = sample_data_dir("sf0.001")
    texts = values(read_tables(spark, data_dir, "documents"), "doc_id", "text")
    actual = values(
        queries.sentence_token_counts(spark, data_dir), "doc_id", "n_tokens"
    )
    assert actual == [(doc_id, len(offsets(text))) for doc_id, text in texts]
