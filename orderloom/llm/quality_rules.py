"""Rule-based quality filtering using text statistics.

Two fixed rules reject documents that are too short or too repetitive to be useful. Additional
rules are learned from labelled documents as a ``DecisionList``. Texts are scanned once, with no
shuffle; training and rule evaluation use only the resulting statistics.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import to_column_exprs
from orderloom.llm.arrays import (
    EncodedWords,
    offsets_to_segment_ids,
    sum_segments,
    get_utf8_buffers,
    split_words,
)
from orderloom.llm.corpus import (
    ColumnBatch,
    bounded_sample,
    map_text_batches,
    select_texts,
)
from orderloom.llm.decision_list import DecisionList

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_digits",
)

# Features available to learned rules, as SQL expressions over the count columns.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "upper_case_share": "n_upper_words / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "length": "double(n_words)",
}

_SYMBOLS = b"#*$%&|<>"
_DIGITS = b"0123456789"
_WINDOW_WORDS = 3


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts for each row's full text:

    - ``n_words`` and ``word_chars`` (code points in those words);
    - ``n_symbols`` (``#*$%&|<>``), ``n_digits`` and ``n_upper_words`` (uppercase words);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).

    Returns one row per input row, including duplicates and rows with a null ID. All counts are 0
    for null or empty text. Empty input produces empty output.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS))
    return map_text_batches(select_texts(docs), _compute_batch_statistics, schema)


def learn_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn rules that identify documents whose ``quality`` in ``labels`` is 0.

    The rules are fitted on at most ``max_examples`` labelled documents. Null labels are ignored,
    and the highest label per ID is used. No rules are learned unless both classes are present.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    sampled_labels = bounded_sample(
        labels_by_doc.agg((F.max("quality") == 0).alias("is_poor")), max_examples
    )
    labelled = statistics.join(F.broadcast(sampled_labels), "doc_id").withColumns(
        to_column_exprs(FEATURES)
    )
    examples = bounded_sample(
        labelled.select("doc_id", "is_poor", *FEATURES), max_examples
    )
    table = examples.toArrow()
    features = {name: table[name].to_numpy() for name in FEATURES}
    return DecisionList.learn(features, table["is_poor"].to_numpy())


def apply_quality_rules(
    statistics: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Add ``base_failed`` (failed a fixed rule), ``rule`` (first learned match) and ``kept``."""
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    rule = rules.first_match()
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    return (
        statistics.withColumns(to_column_exprs(FEATURES))
        .withColumns(result_columns)
        .drop(*FEATURES)
    )


def _compute_batch_statistics(batch: pa.RecordBatch) -> ColumnBatch:
    words = split_words(batch["text"])
    vocab_bytes, vocab_offsets = get_utf8_buffers(words.vocabulary)

    def sum_per_doc(word_values: np.ndarray | pa.Array) -> np.ndarray:
        return sum_segments(np.asarray(word_values)[words.numbers], words.bounds)

    def count_characters(characters: bytes) -> np.ndarray:
        return sum_per_doc(
            sum_segments(np.isin(vocab_bytes, list(characters)), vocab_offsets)
        )

    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]
    return {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_doc(pc.utf8_length(words.vocabulary)),
        "n_symbols": count_characters(_SYMBOLS),
        "n_digits": count_characters(_DIGITS),
        "n_upper_words": sum_per_doc(pc.utf8_is_upper(words.vocabulary)),
        "n_lines": [len(lines) for lines in lines_by_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": sum_segments(_is_in_repeated_window(words), words.bounds),
    }


def _is_in_repeated_window(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its document.

    N-grams are extended one word at a time, pruning prefixes already unique in their document.
    """
    doc_index = offsets_to_segment_ids(words.bounds)
    starts = np.flatnonzero(
        doc_index[: 1 - _WINDOW_WORDS] == doc_index[_WINDOW_WORDS - 1 :]
    )
    prefix_ids = doc_index[starts]
    for offset in range(_WINDOW_WORDS):
        extended_keys = (
            prefix_ids * len(words.vocabulary) + words.numbers[starts + offset]
        )
        _, prefix_ids, counts = np.unique(
            extended_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(doc_index), bool)
    is_covered[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_covered
