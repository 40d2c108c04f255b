"""Count tokens per section by tokenizing the full text once.

Tokenizing sections separately changes the tokens at each boundary, so the counts would not add up
to what a model sees. Instead, each token's character span is matched to the sections by binary
search, and an attribution rule assigns tokens that cross a boundary. This runs in a single pass
with no shuffle.
"""

from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from orderloom.llm.corpus import ColumnBatch, map_text_batches, select_texts
from orderloom.llm.spans import let, running_totals
from orderloom.llm.tokenization import SharedTokenizer

# Assign a token to the section containing its first character, its last character, or most of its
# characters (ties go to the earliest section).
AttributionRule = Literal["first", "last", "most"]

_SECTION_FIELDS = "name: string, start: long, end: long"
_SCHEMA = f"""
    doc_id long, n_tokens long, n_crossing long, n_unassigned long,
    sections array<struct<{_SECTION_FIELDS}, n_tokens: long>>
"""


def sentence_sections(text: Column) -> Column:
    """Return one section per sentence or line of a text, including trailing whitespace."""
    sentences = F.regexp_extract_all(text, F.lit(r"[^.!?\n]++[.!?\s]*+|[.!?\s]++"), 0)
    return let(
        F.transform(sentences, lambda sentence: F.length(sentence)),
        lambda lengths: F.zip_with(
            lengths,
            running_totals(lengths),
            lambda length, end: _section("sentence", end - length, end),
        ),
    )


def concat_fields_with_sections(
    separator: str, **fields: Column
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field. Null fields are treated as empty."""
    values = {name: F.coalesce(field, F.lit("")) for name, field in fields.items()}
    sections, start = [], F.lit(0)
    for name, value in values.items():
        sections.append(_section(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return F.concat_ws(separator, *values.values()), F.array(*sections)


def count_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer: SharedTokenizer,
    rule: AttributionRule = "most",
) -> DataFrame:
    """Count the tokens in each row's full text and attribute them to its sections.

    ``sections`` is an array of (name, start, end) in text order, with offsets in code points and
    an exclusive end. Each section is clipped to the text and to start after all earlier sections.
    A null array means no sections, and a null start or end makes a section empty.

    Returns ``doc_id``, ``n_tokens``, ``n_crossing`` (boundary-crossing tokens assigned by
    ``rule``), ``n_unassigned`` (tokens between sections) and ``sections``, each with its own
    ``n_tokens``. Each token is counted exactly once. There is one output row per input row,
    including duplicates and rows with a null id. Null or empty text has no tokens, and empty input
    produces an empty result.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"rule must be one of {get_args(AttributionRule)}")
    typed_sections = F.coalesce(
        sections.cast(f"array<struct<{_SECTION_FIELDS}>>"), F.array()
    )
    texts = select_texts(docs, sections=typed_sections)
    return map_text_batches(
        texts, lambda batch: _count_section_tokens(batch, tokenizer, rule), _SCHEMA
    )


def _section(name: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _count_section_tokens(
    batch: pa.RecordBatch, tokenizer: SharedTokenizer, rule: AttributionRule
) -> ColumnBatch:
    tokens = tokenizer.encode(batch["text"], with_spans=True)
    section_offsets = sizes_to_offsets(
        pc.list_value_length(batch["sections"]).to_numpy()
    )
    names, starts, ends = batch["sections"].flatten().flatten()
    text_offsets = sizes_to_offsets(pc.utf8_length(batch["text"]).to_numpy())

    # The edges split the batch into intervals: odd indices are sections, even indices are gaps.
    text_indices = offsets_to_segment_ids(section_offsets)
    local_starts = starts.fill_null(0).to_numpy()
    local_spans = np.column_stack(
        [local_starts, local_starts + pc.subtract(ends, starts).fill_null(0).to_numpy()]
    )
    batch_spans = (
        local_spans.clip(0, np.diff(text_offsets)[text_indices, None])
        + text_offsets[text_indices, None]
    )
    edges = np.maximum.accumulate(
        np.concatenate([[0], batch_spans.ravel(), text_offsets[-1:]])
    )

    interval_ids, is_crossing = _assign_tokens_to_intervals(tokens.spans, edges, rule)
    counts = np.bincount(interval_ids, minlength=len(edges))[1:-1:2]
    sections_with_counts = pa.StructArray.from_arrays(
        [names, starts, ends, counts], ["name", "start", "end", "n_tokens"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(tokens.bounds),
        "n_crossing": sum_segments(is_crossing, tokens.bounds),
        "n_unassigned": np.diff(tokens.bounds) - sum_segments(counts, section_offsets),
        "sections": to_list_array(sections_with_counts, section_offsets),
    }


def _assign_tokens_to_intervals(
    spans: np.ndarray, edges: np.ndarray, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's assigned interval and whether it crosses an interval boundary."""
    starts, ends = spans.T
    interval_ids = np.searchsorted(edges[:-1], starts, "right") - 1
    is_crossing = ends > edges[interval_ids + 1]
    first = interval_ids[is_crossing]
    starts = starts[is_crossing]
    ends = ends[is_crossing]
    last = np.searchsorted(edges, ends) - 1
    if rule == "last":
        interval_ids[is_crossing] = last
    elif rule == "most":
        candidate_ids = concat_ranges(first, last - first + 1)
        offsets = sizes_to_offsets(last - first + 1)
        token_indices = offsets_to_segment_ids(offsets)
        overlaps = spans[is_crossing][token_indices].clip(
            edges[candidate_ids, None], edges[candidate_ids + 1, None]
        )
        overlap_lengths = overlaps[:, 1] - overlaps[:, 0]
        interval_ids[is_crossing] = candidate_ids[
            np.lexsort((-overlap_lengths, token_indices))[offsets[:-1]]
        ]
    return interval_ids, is_crossing
