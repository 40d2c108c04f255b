"""Tests that packing preserves every token and bin completion matches exhaustive search."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.llm.bin_completion import best_fit_decreasing, complete_bins
from orderloom.llm.packing import tokenize_and_chunk, pack, assemble_sequences
from orderloom.llm.tokenization import SharedTokenizer
from orderloom.sources.datasets import read_tables
from tests.llm.support import (
    pack_token_ids,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    tokenizer_path,
)
from tests.support import make_df, sample_data_dir, values

PIECES_SCHEMA = "doc_id long, piece int, length long"


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count via bitmask DP, minimizing (bins, last bin fill) per subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        predecessors = [
            (best[subset ^ 1 << i], n) for i, n in enumerate(sizes) if subset >> i & 1
        ]
        best.append(
            min(
                (b, f + n) if f + n <= capacity else (b + 1, n)
                for (b, f), n in predecessors
            )
        )
    return best[-1][0]


def split_into_pieces(rows: list, capacity: int) -> list[tuple]:
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = []
    for doc_id, text in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    pack_token_ids(piece_tokens),
                )
            )
    return sort_rows(pieces)


def validate_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence and assert that each sequence is contiguous and within capacity."""
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    for pieces in pieces_by_sequence.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return pieces_by_sequence


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = random.Random(1), 0
    for _ in range(1000):
        low, high = rng.choice([(1, 30), (5, 15), (7, 16), (3, 9)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(6, 11))]
        bins = complete_bins(sizes, 30, max_steps=10**6)
        assert sorted(sum(bins, ())) == sorted(sizes) and max(map(sum, bins)) <= 30
        assert len(bins) == optimal_bin_count(sizes, 30), sizes
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert num_improved > 10


def test_search_returns_best_packing_found_within_step_limit():
    rng = random.Random(2)
    sizes = [rng.randint(400, 900) for _ in range(3000)]
    bin_counts = []
    for max_steps in (0, 3000, 300_000):
        bins = complete_bins(sizes, 2048, max_steps)
        assert sorted(sum(bins, ())) == sorted(sizes) and max(map(sum, bins)) <= 2048
        bin_counts.append(len(bins))
    assert (
        len(best_fit_decreasing(sizes, 2048))
        == bin_counts[0]
        >= bin_counts[1]
        >= bin_counts[2]
    )
    lower_bound = sum(sizes) / 2048
    assert bin_counts[2] - lower_bound < (bin_counts[0] - lower_bound) / 2


def test_packing_and_assembly_preserve_all_tokens(spark, uncoalesced):
    rng = random.Random(3)
    rows = [(i, generate_text(rng, rng.randint(1, 90))) for i in range(300)]
    rows += [(7, "the same row")] * 150 + make_edge_case_documents()
    tokenizer = SharedTokenizer.load(spark, tokenizer_path())
    pieces_df = tokenize_and_chunk(
        make_documents_df(spark, rows), tokenizer, capacity=256, end_id=0
    )
    packed_df = pack(pieces_df, 256, group_size=300)
    packed_rows = packed_df.collect()
    assert sort_rows(piece[:5] for piece in packed_rows) == split_into_pieces(rows, 256)

    sequences = validate_sequences(packed_rows, 256)
    assert len(sequences) <= sum(
        piece.length for piece in packed_rows
    ) / 256 + math.ceil(len(packed_rows) / 300)
    expected = {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }
    assert dict(values(assemble_sequences(packed_df), "sequence_id", "ids")) == expected


def test_layout_is_independent_of_partitioning_and_extra_columns(spark):
    pieces_df = make_df(spark, PIECES_SCHEMA, [(i, 0, i % 7 + 1) for i in range(99)])
    conflicting_cols_df = pieces_df.repartition(5).selectExpr(
        "*", "1 AS key", "2 AS offset", "3 AS `a.b`"
    )
    layouts = [pack(df, 10, group_size=40) for df in (pieces_df, conflicting_cols_df)]
    first, second = (
        values(layout_df, "doc_id", "sequence_id", "offset") for layout_df in layouts
    )
    assert first == second


def test_oversized_piece_raises(spark):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack(make_df(spark, PIECES_SCHEMA, [(1, 0, 11)]), 10).collect()


def test_empty_input_returns_no_sequences(spark):
    assert queries.build_sequence_layout(make_documents_df(spark, [])).isEmpty()


def test_query_sequence_count_is_near_lower_bound(spark):
    data_dir = sample_data_dir("sf0.001")
    rows = values(read_tables(spark, data_dir, "documents"), "doc_id", "text")
    packed_rows = queries.packed_sequence_layout(spark, data_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in split_into_pieces(rows, 2048)
    ]
    assert sort_rows(piece[:5] for piece in packed_rows) == expected
    assert (
        len(validate_sequences(packed_rows, 2048))
        < sum(piece.length for piece in packed_rows) / 2048 + 2
    )
