"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of the byte contexts in its training texts. A byte is encoded in its
longest known context. If it was never observed there, the model escapes to the next shorter
context and excludes the bytes already ruled out. Escape probabilities use method C. The model is
static, so a text's code length is an exact sum over all its bytes. The predicted language is the
one with the shortest code length.

Training counts the n-grams of a bounded sample in Spark. Scoring is a single pass with no shuffle
that looks up each distinct n-gram in a batch once per tree.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    sizes_to_offsets,
    factorize,
    release_memory,
    slice_by_bytes,
    sum_segments,
    get_utf8_buffers,
)
from orderloom.llm.corpus import (
    BATCH_BYTES,
    ColumnBatch,
    map_text_batches,
    select_texts,
    hash_to_uniform,
)
from orderloom.storage.shipping import ship_library

UNDETERMINED = "und"

# Bounds the model size. A column with more distinct values is unlikely to hold language labels.
MAX_LANGUAGES = 1000

# Each n-gram must fit in a 64-bit integer.
MAX_ORDER = 6

# Pads the context before a text's first byte. This byte never occurs in valid UTF-8.
_PADDING = 0xFF


class _ContextLevel(NamedTuple):
    """Sorted n-grams and their sorted context prefixes for a single context length."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    bounds: np.ndarray


class ContextTree:
    """Static PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels = [
            _build_context_level(_last_bytes(ngrams, n + 1), counts)
            for n in range(order + 1)
        ]
        self._totals = [
            sum_segments(level.counts, level.bounds) for level in self._levels
        ]
        # Counts to exclude from the next shorter context on escape. Below order 0, each byte counts as 1.
        self._ruled_out = [np.diff(self._levels[0].bounds)]
        for length, (lower_level, level) in enumerate(
            zip(self._levels, self._levels[1:]), 1
        ):
            indices = np.searchsorted(
                lower_level.grams, _last_bytes(level.grams, length)
            )
            self._ruled_out.append(
                sum_segments(lower_level.counts[indices], level.bounds)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            node, has_context = _find(level.contexts, suffixes >> 8)
            leaf, has_byte = _find(level.grams, suffixes)
            escape_counts = level.bounds[node + 1] - level.bounds[node]
            total = (
                self._totals[length][node] - excluded_counts[pending] + escape_counts
            )
            probability = np.where(has_byte, level.counts[leaf], escape_counts) / total
            bits[pending] -= np.log2(np.where(has_context, probability, 1.0))
            excluded_counts[pending] = np.where(
                has_context, self._ruled_out[length][node], 0
            )
            pending = pending[~has_byte]
        bits[pending] += np.log2(256 - excluded_counts[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted alphabetically, with contexts up to ``order`` bytes."""

    trees: Mapping[str, ContextTree]
    order: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 3, sample_bytes: int = 2**23) -> Self:
        """Train on ``text`` and ``lang``, ignoring rows where either is null or empty.

        The model is fitted on a deduplicated, hash-based sample of whole documents, about
        ``sample_bytes`` per language. If no rows are usable, the model has no languages.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        labelled = select_texts(docs, lang=F.col("lang").cast("string"))
        sample = _sample_per_language(
            labelled.filter("lang != '' AND text != ''"), sample_bytes
        )
        partial_counts = map_text_batches(
            sample, lambda b: _count(b, order), "lang string, gram long, n long"
        )
        counts = (
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        )
        trees = {}
        for lang in sorted(counts["lang"].unique().to_pylist()):
            lang_counts = counts.filter(pc.field("lang") == lang)
            trees[lang] = ContextTree(
                lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
            )
        return cls(trees, order)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        ngram_ids, unique_ngrams = factorize(ngrams)
        bits = (tree.bits(unique_ngrams.to_numpy()) for tree in self.trees.values())
        return np.column_stack(
            [sum_segments(ngram_bits[ngram_ids], offsets) for ngram_bits in bits]
        )

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column with the predicted ``lang``, ``score`` and ``bits_per_byte``.

        The score is the language's probability, normalized over all languages and a uniform byte
        baseline, so text in an unknown script scores near 0. Ties are broken alphabetically.
        Null text, text with no letters or a model with no languages yields ``und`` and score 0.
        """
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang string, score double, bits_per_byte double")
        def predict(texts: pa.Array) -> pa.Array:
            predictions = [
                broadcast_model.value._predict(texts[chunk])
                for chunk in slice_by_bytes(texts, BATCH_BYTES)
            ]
            release_memory()
            return pa.concat_arrays(predictions)

        return predict(F.coalesce(text, F.lit("")))

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letter & bool(self.trees)
        if is_scorable.any():
            scorable_texts = texts.filter(is_scorable)
            code_lengths = self.code_lengths(scorable_texts)
            n_bytes = pc.binary_length(scorable_texts).to_numpy()
            min_bits = code_lengths.min(axis=1)
            log_evidence = np.logaddexp2.reduce(
                -np.column_stack([code_lengths, 8.0 * n_bytes]), axis=1
            )
            lang[is_scorable] = np.array(list(self.trees), object)[
                code_lengths.argmin(axis=1)
            ]
            score[is_scorable], bits_per_byte[is_scorable] = (
                np.exp2(-min_bits - log_evidence),
                min_bits / n_bytes,
            )
        columns = [
            pa.array(lang, pa.string()),
            pa.array(score),
            pa.array(bits_per_byte, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "bits_per_byte"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the model's ``prediction`` fields for each row's full text.

    Returns one row per input row, including duplicates and rows with a null ID. Empty input
    produces empty output.
    """
    prediction = model.prediction(docs.sparkSession, F.col("text")).alias("predicted")
    return (
        select_texts(docs).select("doc_id", prediction).select("doc_id", "predicted.*")
    )


def _sample_per_language(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample about ``sample_bytes`` per language and deduplicate, keeping at least one text each."""
    with_draws = labelled.withColumn("draw", hash_to_uniform("doc_id", "text"))
    fraction = F.greatest(sample_bytes / F.sum(F.octet_length("text")), F.min("draw"))
    fractions = (
        with_draws.groupBy("lang")
        .agg(fraction.alias("share"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    joined = with_draws.join(
        F.broadcast(labelled.sparkSession.createDataFrame(fractions)), "lang"
    )
    return joined.filter("draw <= share").select("lang", "text").distinct()


def _count(batch: pa.RecordBatch, order: int) -> ColumnBatch:
    """Count n-gram occurrences per language in a batch."""
    lang_batches = []
    for lang in batch["lang"].unique():
        ngrams, _ = _extract_ngrams(
            batch["text"].filter(pc.equal(batch["lang"], lang)), order
        )
        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
        columns = {
            "lang": pa.repeat(lang, len(counts)),
            "gram": unique_ngrams,
            "n": counts,
        }
        lang_batches.append(pa.record_batch(columns))
    return pa.concat_batches(lang_batches)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its ``order`` preceding bytes as an int64, plus text offsets."""
    data, offsets = get_utf8_buffers(texts)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngrams = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        ngrams[:, lag] = data
        data = np.roll(data, 1)
        data[text_starts] = _PADDING
    return ngrams.view("<i8")[:, 0], offsets


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _build_context_level(ngrams: np.ndarray, counts: np.ndarray) -> _ContextLevel:
    unique_ngrams, ngram_ids = np.unique(ngrams, return_inverse=True)
    contexts, sizes = np.unique(unique_ngrams >> 8, return_counts=True)
    return _ContextLevel(
        unique_ngrams, np.bincount(ngram_ids, counts), contexts, sizes_to_offsets(sizes)
    )


def _find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``known`` array and return clamped indices and a match mask."""
    indices = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return indices, known[indices] == values
