"""Tests for code lengths against a reference PPM coder and predictions on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm import language_id, queries
from orderloom.llm.language_id import LanguageModel, identify_languages
from orderloom.sources.datasets import read_tables
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sample_data_dir, values

NORTHERN_SYLLABLES = "sk ö fj rd yx gg th".split()


def make_labelled_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = [(i, generate_text(rng, 60), "south") for i in range(10)]
    rows += [
        (i, generate_text(rng, 60, NORTHERN_SYLLABLES), "north") for i in range(10, 20)
    ]
    return rows + [(20, None, "north"), (21, "unlabelled", None), (22, "", "silent")]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(string: str):
        padded = b"\xff" * order + string.encode()
        for pos in range(order, len(padded)):
            yield [
                padded[pos - length : pos] for length in range(order, -1, -1)
            ], padded[pos]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for string in training_texts for pair in iter_contexts(string)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(
        make_documents_df(spark, make_labelled_rows() * 2, "lang string")
    )


def test_code_lengths_match_reference(model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 30),
        "",
        generate_text(rng, 30, NORTHERN_SYLLABLES),
        "k",
        "漢字 kalo\x00mi",
    ]
    rows = [row for row in make_labelled_rows() if row[1]]
    corpus_by_lang = {
        lang: [text for _, text, label in rows if label == lang] for lang in model.trees
    }
    expected = [
        [reference_code_length(corpus, text, 3) for corpus in corpus_by_lang.values()]
        for text in texts
    ]
    assert list(model.trees) == ["north", "south"]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b"kal", b"\x00al", b"\xff\xff\xff", b"123"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["south"].bits(ngrams)).sum() == pytest.approx(1)


def test_edge_case_rows_are_classified_or_undetermined(spark, model):
    rows = make_edge_case_documents() + [(1, "12 + 34"), (2, "漢字漢字漢字漢字")]
    predictions = values(
        identify_languages(make_documents_df(spark, rows), model),
        "doc_id",
        "lang",
        "score",
    )
    expected = sort_rows((i, not any(map(str.isalpha, text or ""))) for i, text in rows)
    assert (
        sort_rows((doc_id, lang == "und") for doc_id, lang, _ in predictions)
        == expected
    )
    assert all(0 <= score <= (lang != "und") for _, lang, score in predictions)
    predictions_by_id = {doc_id: rest for doc_id, *rest in predictions}
    assert predictions_by_id[9005] == ["south", 1.0] and predictions_by_id[2][1] < 0.01


def test_ties_break_alphabetically_and_small_sample_retains_all_languages(spark):
    rows = [(1, "kalo " * 50, "b"), (None, "kalo " * 50, "a")]
    docs = make_documents_df(spark, rows, "lang string")
    predictions_df = identify_languages(docs, LanguageModel.train(docs, sample_bytes=1))
    assert values(predictions_df, "lang", "score") == [("a", pytest.approx(0.5))] * 2


def test_language_is_undetermined_without_training_labels(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    model = LanguageModel.train(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    predictions_df = identify_languages(make_documents_df(spark, [(1, "a")]), model)
    assert values(predictions_df) == [(1, "und", 0.0, None)]


def test_training_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="distinct values"):
        LanguageModel.train(
            make_documents_df(spark, make_labelled_rows(), "lang string")
        )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = read_tables(spark, sample_data_dir("sf0.01"), "documents")
    true_labels = dict(values(docs, "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_label = F.when(F.col("doc_id").isin(held_out_ids), "leak").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_label).write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = queries.language_predictions(spark, str(tmp_path)).filter(
        "held_out"
    )
    predictions = dict(values(predictions_df, "doc_id", "lang_pred"))
    assert list(predictions) == held_out_ids and "leak" not in predictions.values()
    assert sum(
        predictions[doc_id] == true_labels[doc_id] for doc_id in predictions
    ) > 0.98 * len(predictions)
