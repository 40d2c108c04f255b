"""Tests for text statistics against a Python reference, and for learned rules on held-out data."""

import random
from collections import Counter

import numpy as np

from orderloom.llm import queries
from orderloom.llm.decision_list import Condition, DecisionList
from orderloom.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_rules,
    compute_text_statistics,
)
from orderloom.sources.datasets import read_tables
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    split_words,
)
from tests.support import make_df, sample_data_dir, values

LABELS_SCHEMA = "doc_id long, quality int"


def reference_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(map(str.isupper, words)),
        sum(character in "0123456789" for character in text or ""),
    )


def make_labelled_examples(seed: int) -> tuple[dict, np.ndarray]:
    a, b, c, noise = np.random.default_rng(seed).random((4, 4000))
    return {"noise": noise, "a": a, "b": b, "c": c}, (a > 0.8) | (b <= 0.3) & (c > 0.6)


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "B ",
        "é",
        "#7",
        "\n",
        "\n",
        "\r",
        "\t",
        "\N{NO-BREAK SPACE}",
        "\x1c",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for i in range(400)
    ]
    rows += make_edge_case_documents()
    actual = values(
        compute_text_statistics(make_documents_df(spark, rows)),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == sort_rows(
        (doc_id, *reference_text_stats(text)) for doc_id, text in rows
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join(
            [*(f"w{i}" for i in range(num_distinct)), *["again"] * num_repeated]
        )

    rows = list(
        enumerate(
            [
                make_text(49, 0),
                make_text(50, 0),
                make_text(30, 30),
                make_text(29, 30),
                None,
            ]
        )
    )
    verdicts_df = apply_quality_rules(
        compute_text_statistics(make_documents_df(spark, rows)), DecisionList()
    )
    assert values(verdicts_df.filter("kept"), "doc_id") == [1, 2]
    assert values(verdicts_df.filter("base_failed"), "doc_id") == [0, 3, 4]


def test_learns_short_rules_despite_label_noise(spark):
    train_examples, labels = make_labelled_examples(1)
    model = DecisionList.learn(
        train_examples, labels ^ (np.random.default_rng(2).random(4000) < 0.03)
    )
    first, *others = ({condition.feature for condition in rule} for rule in model.rules)
    assert (
        first == {"a"} and others and all(features == {"b", "c"} for features in others)
    )

    held_out_examples, labels = make_labelled_examples(3)
    schema = "noise double, a double, b double, c double, truth boolean"
    held_out_df = make_df(
        spark, schema, zip(*held_out_examples.values(), labels.tolist())
    )
    assert (
        held_out_df.filter(model.first_match().isNotNull() != held_out_df.truth).count()
        < 20
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        [Condition("a", True, 5.0), Condition("b", False, 0.5)],
        [Condition("a", True, 1.0)],
    ]
    df = make_df(spark, "a double, b double", [(1.0, 0.0), (6.0, 0.5), (7.0, 0.6)])
    matches_df = df.select("a", DecisionList(rules).first_match())
    assert values(matches_df) == [(1.0, None), (6.0, 1), (7.0, 2)]


def test_uninformative_labels_produce_no_rules(spark):
    stats_df = compute_text_statistics(
        make_documents_df(spark, [(i, "all alike") for i in range(30)])
    )
    invalid_labels = [(None, 0), (1, None), (2, 0), (2, 1), (99, 0)]
    for labels in ([], invalid_labels, [(i, i % 2) for i in range(30)]):
        assert not learn_rules(stats_df, make_df(spark, LABELS_SCHEMA, labels)).rules
    assert apply_quality_rules(
        compute_text_statistics(make_documents_df(spark, [])), DecisionList()
    ).isEmpty()


def test_query_classifies_held_out_documents(spark, tmp_path):
    data_dir = sample_data_dir("sf0.1")
    labels_df = read_tables(spark, data_dir, "labels")
    labels_df.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    verdicts_df = queries.quality_verdicts(spark, str(tmp_path)).filter(
        "NOT base_failed"
    )
    held_out_df = verdicts_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    confusion = Counter(values(held_out_df, "quality", "kept"))
    assert (
        confusion[1, True] > 100 * confusion[1, False]
        and confusion[0, False] > 20 * confusion[0, True]
    )
