"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from orderloom.llm import jaccard_join, queries
from orderloom.llm.jaccard_join import JaccardJoin, choose_size_boundary
from orderloom.operators import joins, skew
from tests.llm.support import (
    get_text_by_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_rows, make_df, sample_data_dir, values


def shingles(text: str, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def reference_components(
    rows: list, width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in get_text_by_id(rows).items()
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in reference_similar_pairs(shingle_sets, threshold_pct):
        low, high = sorted([roots[a], roots[b]])
        if low != high:
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def make_near_duplicate_chains(seed: int) -> list[tuple[int, str]]:
    """Generate chains of texts of varying length, each text a small edit of the previous one."""
    rng = random.Random(seed)
    passage, texts = generate_text(rng, 40), []
    for length in [1, 2, 4, 5, 6, 9, 14, 25, 40, 40, 60, 60, 90, 150, 400]:
        words = split_words(
            generate_text(rng, length) + rng.choice(["", f" {passage}"])
        )
        for _ in range(8):
            texts.append(rng.choice([" ", "\t\n"]).join(words))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randint(0, 2)] = split_words(
                generate_text(rng, rng.randint(0, 2))
            )
    texts += [text.replace("k", "K") for text in texts[::9]] + [
        text.upper() for text in texts[::7]
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_reference_including_edge_cases(spark, uncoalesced):
    rows = make_near_duplicate_chains(1) + make_edge_case_documents()
    rows.append((9007, get_text_by_id(rows)[9005] + " and a new ending"))
    assert values(
        JaccardJoin(make_documents_df(spark, rows)).components()
    ) == reference_components(rows)


@pytest.mark.parametrize(
    "width, percent, boundary", [(5, 80, 45), (2, 50, 10**6), (1, 65, 0)]
)
def test_finds_all_similar_pairs_for_any_size_boundary(spark, width, percent, boundary):
    rows = make_near_duplicate_chains(width) + [(900, "a b"), (901, "a b c")]
    rows += [(902, "a b c d e f g h"), (903, "a b c d e f g h i")]
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    canonical_ids = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingle_sets.items())
    }
    join = JaccardJoin(make_documents_df(spark, rows), width, percent, boundary)
    assert values(join.links()) == reference_similar_pairs(
        {i: shingle_sets[i] for i in canonical_ids.values()}, percent
    )
    expected = [
        (i, len(shingle_set), canonical_ids[shingle_set] if shingle_set else i)
        for i, shingle_set in shingle_sets.items()
    ]
    assert values(join.membership) == expected


def test_connects_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(skew, "SALTS", 8)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    original_stored = jaccard_join.stored
    candidate_counts = []

    def store_and_count(df, purpose):
        stored_df = original_stored(df, purpose)
        candidate_counts.extend([stored_df.count()] if purpose == "candidates" else [])
        return stored_df

    monkeypatch.setattr(jaccard_join, "stored", store_and_count)
    rng = random.Random(4)
    template = generate_text(rng, 150)
    rows = [(i, f"{template} page{i}") for i in range(300)]
    rows += [(i, f"{template} {generate_text(rng, 30)}") for i in range(300, 400)]
    assert values(
        JaccardJoin(make_documents_df(spark, rows)).components()
    ) == reference_components(rows)
    assert sum(candidate_counts) < 3 * len(rows)


def test_shared_passage_is_indexed_once_per_document_regardless_of_length(
    spark, monkeypatch
):
    original_stored = jaccard_join.stored
    row_counts = {}

    def store_and_count(df, purpose):
        stored_df = original_stored(df, purpose)
        row_counts[purpose] = stored_df.count()
        return stored_df

    monkeypatch.setattr(jaccard_join, "stored", store_and_count)
    rng = random.Random(6)
    passages = [generate_text(rng, 300) for _ in range(10)]
    rows = [(i, f"{passages[i % 10]} page{i}") for i in range(30)]
    join = JaccardJoin(make_documents_df(spark, rows), boundary=1000)
    assert values(join.components()) == reference_components(rows)
    assert row_counts["index"] == len(rows)


def test_connects_chain_with_edges_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_LINKS_PER_TASK", 5)
    words = split_words(generate_text(random.Random(7), 250))
    rows = [
        (7 * step % 16, " ".join(words[8 * step : 8 * step + 100]))
        for step in range(16)
    ]
    assert (
        values(JaccardJoin(make_documents_df(spark, rows)).components(), "component_id")
        == [0] * 16
    )


def test_size_boundary_is_cost_crossover_between_subsets_and_posting_lists(spark):
    def make_prefix_row(size: int, doc_frequency: int) -> tuple:
        return size, size // 5, [{"holders": doc_frequency}] * (size // 5)

    schema = "size long, length int, prefix array<struct<holders: long>>"
    rows = [
        make_prefix_row(20, 100),
        make_prefix_row(100, 100),
        make_prefix_row(5000, 100),
    ]
    assert choose_size_boundary(make_df(spark, schema, rows)) == 100
    assert choose_size_boundary(make_df(spark, schema, [make_prefix_row(100, 2)])) == 0


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(make_documents_df(spark, [])).components().isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    expected = run_reference_sql("near_duplicate_components", data_dir)
    assert_same_rows(queries.near_duplicate_components(spark, data_dir), expected)
