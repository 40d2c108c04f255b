"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.secret_scan import (
    ALPHABET,
    RandomnessModel,
    generate_training_samples,
    scan_secrets,
)
from orderloom.sources.datasets import read_tables
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, sample_data_dir, values

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Secret kind -> (pattern, capture group, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def reference_secret_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = make_documents_df(
        spark, [(1, generate_text(random.Random(1), 3000)), (2, None), (None, "")]
    )
    return RandomnessModel.train(generate_training_samples(corpus_df))


def test_known_patterns_match_python_reference(spark, model):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "toKen",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        '"',
        "' = '",
    ]
    fragments += [
        "abc",
        "AKIA",
        "ABCDEFGH12",
        "0123456789ab",
        " ",
        "\n",
        "é",
        "\U0001f600",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(300)]
    rows += [
        (300, "token=token: abcdefg"),
        (301, "é secret='0123456789abcdef01234567' " * 700),
    ]
    rows += make_edge_case_documents(3000)
    pattern_matches = F.expr("filter(secrets, s -> s.kind != 'random')")
    actual = values(
        scan_secrets(make_documents_df(spark, rows), model).select(
            "doc_id", pattern_matches
        )
    )
    assert actual == sort_rows(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, spans in actual[:300] for kind, _, _ in spans} == set(
        SECRET_PATTERNS
    )


def test_flags_unseen_keys_but_not_unseen_identifiers(spark, model):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=28))
        for _ in range(100)
    ]
    word_lists = [re.findall("[a-z]+", generate_text(rng, 8)) for _ in range(50)]
    identifiers = ["_".join(words) for words in word_lists] + [
        "".join(map(str.title, words)) for words in word_lists
    ]
    rows = [(i, f"see {candidate}.") for i, candidate in enumerate(keys + identifiers)]
    secrets_by_id = dict(values(scan_secrets(make_documents_df(spark, rows), model)))
    assert all(secrets_by_id[i] == [("random", 4, 32)] for i in range(100))
    assert not any(secrets_by_id[i] for i in range(100, 200))


def test_score_is_sum_of_transition_scores(spark, model):
    indices = [ALPHABET.index(character) for character in "aZ9_"]
    transitions = zip([-1, *indices], indices)
    expected = sum(
        model.step_bits[previous + 1][current] for previous, current in transitions
    )
    assert spark.range(1).select(model.bits(F.lit("aZ9_"))).first()[0] == pytest.approx(
        expected
    )


def test_randomness_scores_follow_training_labels(spark):
    rows = [
        ("abab", True),
        ("cdcd", False),
        (None, True),
        ("", False),
        ("c!", None),
    ] * 20
    model = RandomnessModel.train(
        make_df(spark, "sample string, is_random boolean", rows)
    )
    scores = (
        spark.range(1)
        .select(model.bits(F.lit("ababab")), model.bits(F.lit("cdcdcd")))
        .first()
    )
    assert scores[0] > 20 and scores[1] < -20


def test_empty_corpus_yields_zero_weights_and_no_secrets(spark):
    empty_df = make_documents_df(spark, [])
    model = RandomnessModel.train(generate_training_samples(empty_df))
    assert (
        not any(map(any, model.step_bits)) and scan_secrets(empty_df, model).isEmpty()
    )


def test_query_lists_and_hashes_spans_without_python_udf_or_shuffle(spark, capsys):
    data_dir = sample_data_dir("sf0.001")
    texts = dict(values(read_tables(spark, data_dir, "documents"), "doc_id", "text"))
    result_df = queries.document_secrets(spark, data_dir)
    for row in result_df.collect():
        expected = [
            ":".join(map(str, span))
            for span in reference_secret_spans(texts.pop(row.doc_id))
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(","))
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        assert expected or not row.n_random
    result_df.explain()
    assert not texts and not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
