"""Tests for mixture targets against hand-computed cases, and for sampling invariants."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm import mixing, queries
from orderloom.operators import skew
from tests.llm.support import (
    get_text_by_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import make_df, sample_data_dir, values

DOCUMENT_METRICS_SCHEMA = "doc_id long, source string, size long, quality double"
WEIGHTS_SCHEMA = "source string, weight double"
TARGETS_SCHEMA = "source string, source_size long, target double"


def assert_near_targets(rows: list) -> None:
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        size = sum(row.size for row in source_rows)
        target = source_rows[0].target
        epochs = target / size if size else 0
        assert {row.source_size for row in source_rows} == {size}
        assert epochs <= 3 and {row.copies for row in source_rows} <= {
            int(epochs),
            math.ceil(epochs),
        }
        deviation = sum(row.size * row.copies for row in source_rows) - target
        assert abs(deviation) <= max(row.size for row in source_rows) / 2


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    rows = [
        (i, source, 1, 1.0)
        for i, source in enumerate(["b", None, "é", "B", "", "b", "a10"])
    ]
    actual = dict(
        values(
            mixing.assign_cyclic_weights(
                make_df(spark, DOCUMENT_METRICS_SCHEMA, rows), [5, 2, 1]
            )
        )
    )
    assert actual == {"": 5, "B": 2, "a10": 1, "b": 5, "é": 2, None: 1}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 200, None: 700, "wordless": 0, "unlisted": 90}
    metrics_df = make_df(
        spark,
        DOCUMENT_METRICS_SCHEMA,
        [(1, source, size, 1.0) for source, size in sizes.items()],
    )
    weights = [
        ("tiny", 5.0),
        ("small", 2.0),
        (None, 1.0),
        ("wordless", 9.0),
        ("absent", 9.0),
    ]

    def compute_targets(share: float) -> dict:
        targets_df = mixing.compute_source_targets(
            metrics_df, make_df(spark, WEIGHTS_SCHEMA, weights), share
        )
        return dict(values(targets_df, "source", "target"))

    # The second source only hits its cap after receiving its share of the first source's excess.
    assert compute_targets(1) == {
        "tiny": 30,
        "small": 600,
        None: 370,
        "wordless": 0,
        "unlisted": 0,
    }
    assert compute_targets(9) == {
        "tiny": 30,
        "small": 600,
        None: 2100,
        "wordless": 0,
        "unlisted": 0,
    }


def test_mixture_is_independent_of_partitioning_with_skew_and_edge_cases(
    spark, monkeypatch, uncoalesced
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (i, generate_text(rng, rng.randint(0, 60)), rng.choice(sources))
        for i in range(600)
    ]
    rows += [(*row, "odd") for row in make_edge_case_documents()] + [
        (700, None, "wordless")
    ]
    docs_df = make_documents_df(spark, rows, "source string")
    mixture_df = queries.build_weighted_mixture(docs_df)
    mixture_rows = mixture_df.collect()
    assert_near_targets(mixture_rows)
    texts = get_text_by_id(row[:2] for row in rows)
    assert values(mixture_df, "doc_id", "size") == sorted(
        (i, len(split_words(t))) for i, t in texts.items()
    )
    assert values(queries.build_weighted_mixture(docs_df.repartition(7))) == values(
        mixture_df
    )

    resampled_df = queries.resample_by_source(docs_df)
    assert resampled_df.columns == docs_df.columns
    assert Counter(values(resampled_df, "doc_id")) == Counter(
        {row.doc_id: row.copies for row in mixture_rows}
    )


@pytest.mark.parametrize(
    "max_bytes, shuffles", [(mixing.MAX_BROADCAST_BYTES, False), (0, True)]
)
def test_documents_are_shuffled_only_when_cutoffs_exceed_broadcast_limit(
    spark, monkeypatch, setting, capsys, max_bytes, shuffles
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Infinite quality scores produce tied sampling keys, and the cutoffs fall within those ties.
    rows = [
        (i, ["a", None, "b"][i % 3], i % 7, math.inf if i % 5 else 0.5)
        for i in range(300)
    ]
    docs_df = make_df(spark, DOCUMENT_METRICS_SCHEMA, rows)
    metric_cols = (F.col("size"), F.col("quality"))
    metrics_df = mixing.measure_documents(docs_df, *metric_cols)
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 5.0), (None, 1.0)])
    mixture_df = mixing.sample_mixture(
        metrics_df, mixing.compute_source_targets(metrics_df, weights_df), seed=7
    )
    resampled_df = mixing.apply_mixture(docs_df, mixture_df, *metric_cols, seed=7)
    resampled_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffles
    assert Counter(values(resampled_df, "doc_id")) == Counter(
        dict(values(mixture_df, "doc_id", "copies"))
    )


def test_duplicate_ids_resolve_to_the_measured_row(spark):
    docs_df = make_documents_df(
        spark, [(1, "a long text", "b"), (1, "short", "a")], "source string"
    )
    assert values(queries.build_weighted_mixture(docs_df), "source", "size") == [
        ("a", 1)
    ]
    assert values(queries.resample_by_source(docs_df), "source", "text") == [
        ("a", "short")
    ]


def test_quality_raises_sampling_probability_only_in_fractional_epoch(spark):
    rows = [(i, "only", 1, 4.0 if i % 2 else 1.0) for i in range(20_000)]
    targets_df = make_df(spark, TARGETS_SCHEMA, [("only", 20_000, 21_000.0)])
    actual = values(
        mixing.sample_mixture(
            make_df(spark, DOCUMENT_METRICS_SCHEMA, rows), targets_df
        ),
        "doc_id",
        "copies",
    )
    assert Counter(copies for _, copies in actual) == {1: 19_000, 2: 1000}
    assert sum(i % 2 for i, copies in actual if copies == 2) == pytest.approx(
        795, abs=40
    )


def test_invalid_size_and_quality_fall_back_to_defaults(spark):
    rows = [(1, "a", None, None), (2, "a", -3, math.nan), (3, "a", 4, -1.0)]
    metrics_df = mixing.measure_documents(
        make_df(spark, DOCUMENT_METRICS_SCHEMA, rows), F.col("size"), F.col("quality")
    )
    assert values(metrics_df, "size", "quality") == [
        (size, mixing.MIN_QUALITY) for size in (0, 0, 4)
    ]


def test_empty_input_returns_empty_mixture(spark):
    assert queries.build_weighted_mixture(
        make_documents_df(spark, [], "source string")
    ).isEmpty()


def test_query_targets_sum_to_corpus_size(spark):
    rows = queries.source_mix(spark, sample_data_dir("sf0.01")).collect()
    assert_near_targets(rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken == row.size * row.copies for row in rows)
