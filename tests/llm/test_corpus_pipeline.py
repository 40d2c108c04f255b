"""Tests that each pipeline stage processes the output of the previous stage."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import make_documents_df, make_edge_case_documents, generate_text
from tests.support import values

METADATA_SCHEMA = "lang string, source string, n_chars long"


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 120) for doc_id in range(40)}
    texts |= {
        40: "1234 5678",
        41: texts[0].replace(" ", "\n "),
        42: f"{texts[1]} kalo miten",
        43: f"rusa {texts[1]} kalo miten",
    }
    sources = ["a", "b", "b", None]
    rows = [
        (i, text, "xx" if i else None, sources[i % 4], len(text))
        for i, text in texts.items()
    ]
    return rows + [(*row, None, None, None) for row in make_edge_case_documents(3000)]


def test_stage_outputs_propagate_to_packed_sequences(spark, tmp_path):
    make_documents_df(spark, make_corpus(), METADATA_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    layout_df = corpus_pipeline.run(spark, str(tmp_path))
    ids_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        (stage_dir,) = Path(spark.conf.get("spark.checkpoint.dir")).glob(f"*/{name}-*")
        docs = spark.read.parquet(str(stage_dir))
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        ids_by_stage[name] = values(docs, "doc_id")

    assert ids_by_stage["language_id"] == [*range(40), 41, 42, 43, 9003, 9003, 9005]
    assert ids_by_stage["exact_dedup"] == [*range(40), 42, 43, 9003, 9005]
    assert ids_by_stage["jaccard_join"] == [*range(40), 9003, 9005]
    copy_counts = Counter(ids_by_stage["source_mixing"])
    assert copy_counts.keys() < set(ids_by_stage["jaccard_join"]) and {
        copy_counts[i] for i in range(0, 40, 4)
    } == {3}
    assert (
        values(layout_df.filter("piece = 0"), "doc_id") == ids_by_stage["source_mixing"]
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", set()),
        ("exact_dedup", {None, -7, *range(9001, 9007)}),
        ("jaccard_join", {-7, 2**62, *range(9001, 9007)}),
        ("source_mixing", {-7, 2**62, *range(9001, 9007)}),
        ("best_fit_packing", {None, -7, 2**62, *range(9001, 9007)}),
    ],
)
def test_standalone_stage_handles_edge_cases_and_empty_input(
    spark, tmp_path, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_df = make_documents_df(
        spark,
        [(*row, None, None, None) for row in make_edge_case_documents()],
        METADATA_SCHEMA,
    )
    assert set(values(stage(spark, edge_case_df, str(tmp_path)), "doc_id")) == kept
    assert stage(
        spark, make_documents_df(spark, [], METADATA_SCHEMA), str(tmp_path)
    ).isEmpty()
