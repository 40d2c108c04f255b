"""Read and write binary files of token ids, sorted by ascending ``doc_id``.

Each token id is replaced by its corpus frequency rank, so common tokens take a single byte in
``stream_vbyte`` encoding. The output directory contains ``ranks``, a Parquet table of ``rank``,
``token_id`` and ``count``, and ``shards``, whose partition directories sort in corpus order. Each
file is a sequence of independently decodable frames with this little-endian layout:

====================  ======================================================================
4 bytes               magic number ``OLT1``
int64                 number of tokens in the corpus before this frame
4 x uint32            document count, null id count, token count and body size in bytes
uint32                CRC-32 of the body
body                  int64 document ids; uint32 token count per document; control bytes;
                      data bytes
1 byte                line feed
====================  ======================================================================

Frames are written with Spark's built-in text sink, so any file system Spark supports will work and
task retries do not create duplicates. This is why the files have a ``.txt`` extension.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import stream_vbyte
from orderloom.llm.arrays import to_binary_array, sizes_to_offsets, to_list_array
from orderloom.llm.corpus import (
    ColumnBatch,
    map_batches,
    stored,
    split_text_batches,
    select_texts,
)
from orderloom.llm.tokenization import SharedTokenizer
from orderloom.session import settings

_MAGIC = b"OLT1"
_HEADER = struct.Struct("<4sq5I")

_BLOCK_SCHEMA = """
    part int, number int, start_in_part long, n_tokens long,
    doc_ids array<long>, lengths binary, id_bytes int, ids binary,
    tally array<struct<token_id: long, count: long>>
"""
_RANK_SCHEMA = "rank long, token_id long, count long"

# Each block row is megabytes in size, so use small read batches.
_LARGE_ROW_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    frames_per_file: int = 16,
) -> None:
    """Tokenize each row's full text, append ``end_id`` and write the result to a new directory.

    Texts are sorted in a single shuffle and tokenized once. Every row is written: null or empty
    text becomes just ``end_id``, null ids sort first, and duplicate ids are ordered by text hash.
    Empty input produces a directory with no shards.
    """
    sorted_texts = (
        select_texts(docs)
        .withColumn("tie", F.xxhash64("text"))
        .orderBy("doc_id", "tie")
    )
    blocks = map_batches(
        sorted_texts,
        lambda batches: _encode_blocks(batches, tokenizer, end_id),
        _BLOCK_SCHEMA,
    )
    blocks = stored(blocks, "tokens")
    with settings(docs.sparkSession, _LARGE_ROW_CONF):
        id_to_rank = _write_ranks(blocks, f"{path}/ranks")
        partition_offsets = _compute_partition_offsets(blocks)

        def to_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                start = partition_offsets[block["part"]] + block["start_in_part"]
                shard = f"{block['part']:07d}-{block['number'] // frames_per_file:05d}"
                yield {
                    "shard": [shard],
                    "start": [start],
                    "frame": [_encode_frame(block, start, id_to_rank)],
                }

        frames = map_batches(
            blocks, to_frames, "shard string, start long, frame binary"
        )
        sorted_frames = frames.sortWithinPartitions("shard", "start")
        lines = sorted_frames.select("shard", F.col("frame").cast("string"))
        lines.write.partitionBy("shard").text(
            f"{path}/shards", compression="none", lineSep="\n"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as little-endian unsigned 32-bit integers. A corrupt file
    raises an error.
    """
    ranks = (
        spark.read.schema(_RANK_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["token_id"].to_numpy().astype("<u4")

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from read_frames(memoryview(content.as_buffer()), rank_to_id)

    files = spark.read.load(f"{path}/shards", "binaryFile", recursiveFileLookup=True)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(files.select("content"), to_documents, schema)


def read_frames(content: memoryview, rank_to_id: np.ndarray) -> Iterator[ColumnBatch]:
    """Yield a batch of documents per frame in a file. ``rank_to_id`` maps ranks to token ids."""
    while len(content):
        magic, start, n_docs, n_null_ids, n_tokens, body_size, crc = (
            _HEADER.unpack_from(content)
        )
        body = content[_HEADER.size : _HEADER.size + body_size]
        if magic != _MAGIC or zlib.crc32(body) != crc:
            raise ValueError("a token file is damaged")
        lengths = np.frombuffer(body, "<u4", n_docs, 8 * n_docs)
        offsets = sizes_to_offsets(lengths)
        doc_ids = np.frombuffer(body, "<i8", n_docs).copy()
        yield {
            "doc_id": pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                rank_to_id[stream_vbyte.decode(body[12 * n_docs :], n_tokens)], offsets
            ),
        }
        content = content[_HEADER.size + body_size + 1 :]


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, end_id: int
) -> Iterator[ColumnBatch]:
    """Yield one block row per document batch in a sorted partition. Each block becomes a frame.

    Token ids use the narrowest integer type that fits the block's largest id. ``tally`` holds the
    token frequencies, which avoids a separate counting pass.
    """
    start = 0
    for block_index, batch in enumerate(split_text_batches(batches)):
        tokens = tokenizer.encode(batch["text"]).ended_by(end_id)
        counts = np.bincount(tokens.ids)
        frequencies = pa.StructArray.from_arrays(
            [np.flatnonzero(counts), counts[counts > 0]], ["token_id", "count"]
        )
        id_bytes = np.min_scalar_type(len(counts) - 1).itemsize
        yield {
            "part": [TaskContext.get().partitionId()],
            "number": [block_index],
            "start_in_part": [start],
            "n_tokens": [len(tokens.ids)],
            "doc_ids": [batch["doc_id"].to_pylist()],
            "lengths": [np.diff(tokens.bounds).astype("<u4").tobytes()],
            "id_bytes": [id_bytes],
            "ids": [tokens.ids.astype(f"<u{id_bytes}").tobytes()],
            "tally": to_list_array(frequencies, [0, len(frequencies)]),
        }
        start += len(tokens.ids)


def _write_ranks(blocks: DataFrame, path: str) -> np.ndarray:
    """Aggregate token frequencies, write the rank table and return an id-to-rank lookup array."""
    frequencies = blocks.select(F.inline("tally"))
    totals = (
        frequencies.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    ranks = totals.sort_by([("count", "descending"), ("token_id", "ascending")])
    ranks = ranks.add_column(0, "rank", pa.array(np.arange(len(ranks))))
    blocks.sparkSession.createDataFrame(ranks, _RANK_SCHEMA).coalesce(1).write.parquet(
        path
    )
    token_ids = ranks["token_id"].to_numpy()
    id_to_rank = np.zeros(token_ids.max(initial=0) + 1, "<u4")
    id_to_rank[token_ids] = np.arange(len(ranks))
    return id_to_rank


def _compute_partition_offsets(blocks: DataFrame) -> dict[int, int]:
    """Return each partition's starting token offset. Collects one count per partition."""
    partition_sizes = sorted(blocks.groupBy("part").sum("n_tokens").collect())
    offsets = sizes_to_offsets(
        np.array([size for _, size in partition_sizes], np.int64)
    ).tolist()
    return {
        partition_id: offset
        for (partition_id, _), offset in zip(partition_sizes, offsets)
    }


def _encode_frame(block: dict, start: int, id_to_rank: np.ndarray) -> bytes:
    doc_ids = block["doc_ids"]
    body = b"".join(
        [
            np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes(),
            block["lengths"],
            stream_vbyte.encode(
                id_to_rank[np.frombuffer(block["ids"], f"<u{block['id_bytes']}")]
            ),
        ]
    )
    counts = len(doc_ids), doc_ids.count(None), block["n_tokens"], len(body)
    return _HEADER.pack(_MAGIC, start, *counts, zlib.crc32(body)) + body
