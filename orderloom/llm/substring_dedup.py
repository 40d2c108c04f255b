"""Remove long repeated substrings from a corpus using a sparse suffix array.

A full byte-level suffix array would shuffle dozens of times the corpus size in each of nine passes.
Instead, texts are first split into ``phrases``, as in prefix-free parsing (Boucher et al., 2019),
and ``prefix_doubling`` sorts only the suffixes that start at a phrase boundary. Suffixes still tied
at the length threshold cover all repeats except for their unaligned edges. Individual windows are
compared only at those edges, which makes the result byte-exact.

Phrases are identified by one 64-bit hash, and windows by two.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import phrases
from orderloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
    get_utf8_buffers,
)
from orderloom.llm.corpus import (
    ColumnBatch,
    deduplicate_by_doc_id,
    map_text_batches,
    stored,
    select_texts,
)
from orderloom.llm.prefix_doubling import find_tied_suffixes
from orderloom.operators.skew import HotKeys, join_skewed

_SCHEMA = """
    doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary
"""


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` bytes.

    All occurrences are removed, including repeats within a document. Occurrences may overlap but
    never span documents. Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of the
    UTF-8 text, and the remaining bytes as ``kept``. A span may split a multi-byte character.

    Null text is treated as empty. Rows are deduplicated by id and rows with a null id are dropped,
    as in ``deduplicate_by_doc_id``. Empty input produces an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = deduplicate_by_doc_id(select_texts(docs))
    phrases_df = map_text_batches(
        texts, lambda batch: phrases.extract_phrases(batch, min_bytes), phrases.SCHEMA
    )
    phrases_df = stored(
        phrases_df.withColumn("position", F.monotonically_increasing_id()), "phrases"
    )

    ranked_phrases = phrases_df.filter("rank IS NOT NULL")
    hot_keys = HotKeys.of(ranked_phrases, ["rank"])
    repeated_ranks = stored(
        ranked_phrases.groupBy("rank").count().filter("count > 1").drop("count"),
        "names",
    )
    repeated_phrases = stored(
        join_skewed(ranked_phrases, repeated_ranks, ["rank"], hot=hot_keys), "repeated"
    )
    candidates = stored(
        _find_candidate_windows(
            repeated_phrases, find_tied_suffixes(repeated_phrases), min_bytes
        ),
        "sites",
    )

    # A window can only match windows of the same phrase, or windows with no phrase.
    unresolved_ranks = stored(
        candidates.filter("NOT is_settled").select("rank").distinct(), "doubts"
    )
    unresolved_windows = join_skewed(
        candidates, unresolved_ranks, ["rank"], hot=hot_keys
    )
    unranked_windows = phrases_df.filter("rank IS NULL").selectExpr(
        "doc_id", "first", "start AS last"
    )
    windows_to_compare = stored(
        unranked_windows.union(unresolved_windows.select(*unranked_windows.columns)),
        "compared",
    )

    confirmed_repeats = candidates.filter("is_tied").select(
        "doc_id", "start", F.col("stop") - min_bytes
    )
    unique_by_doc = _find_unique_windows(texts, windows_to_compare, min_bytes).groupBy(
        "doc_id"
    )
    unique_by_doc = stored(
        unique_by_doc.agg(F.collect_list("start").alias("unique")), "unique"
    )
    texts_with_windows = texts.join(
        _group_windows_by_document(windows_to_compare.union(confirmed_repeats)),
        "doc_id",
        "left",
    )
    return map_text_batches(
        texts_with_windows.join(unique_by_doc, "doc_id", "left"),
        lambda b: _remove_repeated_windows(b, min_bytes),
        _SCHEMA,
    )


def _find_candidate_windows(
    repeated_phrases: DataFrame, tied_suffixes: DataFrame, window_size: int
) -> DataFrame:
    """Return each repeated phrase's windows (``first`` to ``last``) that contain no unique phrase.

    A range is marked ``is_settled`` if both its suffix and the previous one are tied, since
    together they cover all of its bytes.
    """
    flagged_phrases = repeated_phrases.join(
        tied_suffixes.withColumn("is_tied", F.lit(True)), "position", "left"
    )
    by_position_desc = Window.partitionBy("doc_id").orderBy(F.desc("position"))
    next_is_adjacent = (
        F.lag("position").over(by_position_desc).eqNullSafe(F.col("position") + 1)
    )
    prev_tied_position = F.lead(F.when(F.col("is_tied"), F.col("position"))).over(
        by_position_desc
    )
    run_end = F.min(F.when(~F.col("goes_on"), F.col("reach"))).over(by_position_desc)
    is_settled = "first > last OR is_tied AND tied_before <=> position - 1"
    return (
        flagged_phrases.fillna({"is_tied": False})
        .withColumns({"goes_on": next_is_adjacent, "tied_before": prev_tied_position})
        .withColumn("last", F.least("start", run_end - window_size))
        .withColumn("is_settled", F.expr(is_settled))
        .filter("first <= last OR is_tied")
        .select(
            "doc_id", "rank", "first", "last", "start", "stop", "is_tied", "is_settled"
        )
    )


def _group_windows_by_document(windows: DataFrame) -> DataFrame:
    window_ranges = F.collect_list(F.struct("first", "last")).alias("windows")
    return windows.filter("first <= last").groupBy("doc_id").agg(window_ranges)


def _find_unique_windows(
    texts: DataFrame, windows_to_compare: DataFrame, window_size: int
) -> DataFrame:
    """Return ``doc_id`` and ``start`` of the compared windows that occur exactly once.

    Selecting unique windows instead of repeated ones avoids a join back to the occurrences, so a
    passage with millions of copies only needs to be counted.
    """
    half_size = window_size // 2
    location_aggs = F.min("doc_id").alias("doc_id"), F.min("start").alias("start")
    passage_expr = f"substring(bytes, w.first + 1, w.last - w.first + {window_size})"
    passages = (
        texts.join(_group_windows_by_document(windows_to_compare), "doc_id")
        .selectExpr("doc_id", "windows", "binary(text) AS bytes")
        .selectExpr(
            "doc_id", f"inline(transform(windows, w -> (w.first, {passage_expr})))"
        )
        .toDF("doc_id", "start", "passage")
        .groupBy("passage")
        .agg(F.count("*").alias("copies"), *location_aggs)
    )
    # Materialize to free the texts' shuffle data. Repartition, as a few files hold many windows.
    repartitioned = stored(passages, "passages").repartition("doc_id", "start")
    windows = repartitioned.selectExpr(
        "*", f"explode(sequence(0, length(passage) - {window_size})) AS at"
    )
    window_hashes = windows.selectExpr(
        "doc_id",
        "start + at AS start",
        "copies",
        f"xxhash64(substring(passage, at + 1, {half_size})) AS head",
        f"xxhash64(substring(passage, at + 1 + {half_size}, {window_size - half_size})) AS tail",
    )
    window_counts = window_hashes.groupBy("head", "tail").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    return window_counts.filter("copies = 1")


def _remove_repeated_windows(batch: pa.RecordBatch, window_size: int) -> ColumnBatch:
    """Remove the bytes covered by ``windows``, skipping the windows listed in ``unique``."""
    data, text_offsets = get_utf8_buffers(batch["text"])
    base_offsets = text_offsets[batch["windows"].value_parent_indices().to_numpy()]
    first_starts, last_starts = (
        base_offsets + field.to_numpy()
        for field in batch["windows"].flatten().flatten()
    )
    unique_starts = batch["unique"].flatten().to_numpy()
    is_repeated = np.zeros(len(data), bool)
    is_repeated[concat_ranges(first_starts, last_starts - first_starts + 1)] = True
    is_repeated[
        text_offsets[batch["unique"].value_parent_indices().to_numpy()] + unique_starts
    ] = False

    window_starts = np.flatnonzero(is_repeated)
    text_indices = offsets_to_segment_ids(np.searchsorted(window_starts, text_offsets))
    is_span_start = (np.diff(text_indices, prepend=-1) > 0) | (
        np.diff(window_starts, prepend=0) > window_size
    )
    starts = window_starts[is_span_start]
    ends = window_starts[np.roll(is_span_start, -1)] + window_size
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False

    text_starts = text_offsets[text_indices[is_span_start]]
    span_offsets = np.searchsorted(starts, text_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    output_sizes = np.diff(text_offsets) - sum_segments(ends - starts, span_offsets)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(text_offsets),
        "removed": to_list_array(spans, span_offsets),
        "kept": to_binary_array(data[keep_mask], sizes_to_offsets(output_sizes)),
    }
