"""Pack documents into fixed-length training sequences, splitting only those that do not fit.

Spark sorts all chunks by length and assigns them to groups round-robin, so each group has a
similar length distribution and a bounded size regardless of skew. Each group is packed by
``bin_completion``. Packing uses only lengths; token IDs are shuffled once, to their sequence.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import quoted
from orderloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from orderloom.llm.bin_completion import complete_bins
from orderloom.llm.corpus import ColumnBatch, map_text_batches, stored, select_texts
from orderloom.llm.tokenization import SharedTokenizer
from orderloom.operators.scan import running_total, scan_groups
from orderloom.storage.shipping import ship_library

# Tokenization needs about 25 times the input size in memory, so use smaller batches than usual.
_BATCH_BYTES = 2**19


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Each chunk has ``doc_id``, its index ``piece``, its ``start`` in the document, ``length`` and
    ``ids`` (little-endian uint32). Every row is treated as a separate document, including rows
    with a null ID and copies created by mixing. Null or empty text yields only ``end_id``.
    """

    def chunk_batch(batch: pa.RecordBatch) -> ColumnBatch:
        tokens = tokenizer.encode(batch["text"]).ended_by(end_id)
        doc_lengths = np.diff(tokens.bounds)
        n_chunks = -(-doc_lengths // capacity)
        doc_index = offsets_to_segment_ids(sizes_to_offsets(n_chunks))
        chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_lengths = np.minimum(
            capacity, doc_lengths[doc_index] - chunk_index * capacity
        )
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": chunk_index,
            "start": chunk_index * capacity,
            "length": chunk_lengths,
            "ids": to_binary_array(tokens.ids, sizes_to_offsets(chunk_lengths)),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(select_texts(docs), chunk_batch, schema, _BATCH_BYTES)


def pack(
    chunks: DataFrame, capacity: int, group_size: int = 8192, steps_per_chunk: int = 100
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, using the fewest sequences found.

    Chunks require ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. All input columns
    are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    Offsets start at 0 and leave no gaps. Length ties are broken by ID, so reruns are
    deterministic. Empty input produces empty output.

    Packing each group of ``group_size`` chunks independently wastes less than one sequence per
    group. ``steps_per_chunk`` limits the search for a better packing; every chunk is still assigned.
    """
    ship_library(chunks.sparkSession)
    row = F.struct(*map(quoted, chunks.drop("sequence_id", "offset").columns))
    keyed = chunks.select(
        F.monotonically_increasing_id().alias("key"), row.alias("row")
    )
    keyed = stored(keyed, "pieces")
    n_groups = max(1, math.ceil(keyed.count() / group_size))

    lengths = keyed.select(
        "row.length", "row.doc_id", "row.piece", "key", F.lit(1).alias("one")
    )
    ranked = scan_groups(
        lengths,
        [],
        ["length", "doc_id", "piece", "key"],
        {"rank": running_total("one")},
    )
    with_groups = ranked.select(
        "key", "length", "rank", (F.col("rank") % n_groups).alias("group")
    )

    def assign_sequences(group: pa.Table) -> pa.Table:
        return _pack_group(
            group.sort_by("rank"), capacity, steps_per_chunk * group_size
        )

    assignments = with_groups.groupBy("group").applyInArrow(
        assign_sequences, "key long, sequence_id long, offset long"
    )
    return keyed.join(assignments, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _pack_group(group: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Pack one group, using the rank of each sequence's first chunk as the sequence ID."""
    lengths = group["length"].to_pylist()
    ranks = group["rank"].to_pylist()
    if not all(length is not None and 0 < length <= capacity for length in lengths):
        raise ValueError(f"the length of a piece must be from 1 to {capacity}")
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.zeros((2, len(group)), np.int64)
    for chunk_lengths in complete_bins(lengths, capacity, max_steps):
        rows = [rows_by_length[length].pop() for length in chunk_lengths]
        sequence_ids[rows], offsets[rows] = (
            ranks[rows[0]],
            sizes_to_offsets(chunk_lengths)[:-1],
        )
    return pa.table(
        {"key": group["key"], "sequence_id": sequence_ids, "offset": offsets}
    )
