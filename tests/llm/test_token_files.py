"""Tests that token IDs round-trip losslessly through token files."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import queries, stream_vbyte
from orderloom.llm.token_files import read_frames, read_token_files, write_token_files
from orderloom.llm.tokenization import SharedTokenizer
from orderloom.sources.datasets import read_tables
from tests.llm.support import (
    pack_token_ids,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    tokenizer_path,
)
from tests.support import sample_data_dir, values


@pytest.fixture(scope="module")
def encode():
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids + [2]


@settings(max_examples=200)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_stream_vbyte_round_trips_uint32_values(numbers):
    assert (
        stream_vbyte.decode(stream_vbyte.encode(numbers), len(numbers)).tolist()
        == numbers
    )


def test_control_bytes_precede_data_bytes():
    encoded = stream_vbyte.encode([1, 0x0302, 0x060504, 0x0A090807, 11])
    assert encoded == bytes([0b11_10_01_00, 0, *range(1, 12)])


def test_files_contain_all_rows_in_doc_id_order(
    spark, tmp_path, encode, setting, uncoalesced
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (i * 37 % 101, f"text number {i}") for i in range(101)
    ] + make_edge_case_documents()
    tokenizer = SharedTokenizer.load(spark, tokenizer_path())
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), tokenizer, 2, frames_per_file=2
    )

    actual = values(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, lengths, ids = zip(*actual)
    expected = sort_rows(
        (doc_id, pack_token_ids(encode(text))) for doc_id, text in rows
    )
    assert sort_rows(zip(doc_ids, ids)) == expected
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]
    assert list(starts) == np.cumsum([0, *lengths[:-1]]).tolist()

    counts = Counter(token for _, text in rows for token in encode(text))
    ranks = values(spark.read.parquet(f"{tmp_path}/ranks"))
    assert [row[1:] for row in ranks] == sorted(
        counts.items(), key=lambda c: (-c[1], c[0])
    )

    rank_to_id = np.array([token_id for _, token_id, _ in ranks], "<u4")
    shards = [path.read_bytes() for path in sorted(tmp_path.glob("shards/*/part-*"))]
    frames = [
        frame
        for shard in shards
        for frame in read_frames(memoryview(shard), rank_to_id)
    ]
    assert [start for frame in frames for start in frame["start"]] == list(starts)
    assert len(shards) > 8 and sum(map(len, shards)) < 1.6 * counts.total()
    with pytest.raises(ValueError, match="damaged"):
        list(read_frames(memoryview(shards[0][:-3]), rank_to_id))


@pytest.mark.parametrize("end_id", [255, 256, 65_536])
def test_token_ids_round_trip_across_byte_widths(spark, tmp_path, end_id):
    tokenizer = SharedTokenizer.load(spark, tokenizer_path())
    write_token_files(
        make_documents_df(spark, [(1, None), (2, "")]), str(tmp_path), tokenizer, end_id
    )
    actual = values(read_token_files(spark, str(tmp_path)), "doc_id", "ids")
    assert actual == [(1, pack_token_ids([end_id])), (2, pack_token_ids([end_id]))]


def test_empty_input_writes_readable_empty_dataset(spark, tmp_path):
    tokenizer = SharedTokenizer.load(spark, tokenizer_path())
    write_token_files(make_documents_df(spark, []), str(tmp_path), tokenizer, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_indexes_token_files(spark, encode):
    data_dir = sample_data_dir("sf0.001")
    start = 0
    expected = []
    for doc_id, text in values(
        read_tables(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = encode(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert values(queries.token_file_index(spark, data_dir)) == expected
