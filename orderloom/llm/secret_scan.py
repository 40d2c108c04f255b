"""Detect credentials in text using regex patterns and a randomness score.

Regexes match the common credential formats. For other formats, two character-level Markov chains
are trained on labelled samples, one on random strings and one on ordinary identifiers, and a
candidate is flagged if it is much more likely under the first. The scan uses only column
expressions, so it runs in a single pass with no shuffle or Python UDFs.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import bounded_sample, select_texts
from orderloom.llm.spans import match_spans

# Characters used in identifiers and common key encodings.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"

# Probability mass spread uniformly over all characters, so no single transition dominates a score.
_SMOOTHING = 0.02


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random vs. ordinary) for character transitions.

    ``step_bits`` has one row for the start state and one per character of ``ALPHABET``. Each row
    has one value per next character.
    """

    step_bits: list[list[float]]

    @classmethod
    def train(cls, samples: DataFrame) -> Self:
        """Train the model on rows with a ``sample`` string and an ``is_random`` label.

        Transitions are counted in Spark, and at most 2 x 65 x 64 counts are collected. Rows with
        nulls and transitions to characters outside ``ALPHABET`` are ignored. With no samples,
        every string scores 0.
        """
        char_indices = F.transform(F.split("sample", ""), _alphabet_index)
        valid_samples = samples.dropna(subset=["sample", "is_random"]).filter(
            "sample != ''"
        )
        transitions = F.expr(
            "inline(arrays_zip(array_prepend(numbers, 0), numbers)) AS (before, after)"
        )
        transition_counts = (
            valid_samples.select("is_random", char_indices.alias("numbers"))
            .select("is_random", transitions)
            .filter("after > 0")
            .groupBy("is_random", "before", "after")
            .count()
        )
        counts = Counter({row[:3]: row["count"] for row in transition_counts.collect()})

        def compute_probabilities(is_random: bool, prev_index: int) -> list[float]:
            weights = [
                counts[is_random, prev_index, i + 1] + 0.1 for i in range(len(ALPHABET))
            ]
            return [
                (1 - _SMOOTHING) * n / sum(weights) + _SMOOTHING / len(weights)
                for n in weights
            ]

        def compute_log_ratios(prev_index: int) -> list[float]:
            pairs = zip(
                compute_probabilities(True, prev_index),
                compute_probabilities(False, prev_index),
            )
            return [
                round(math.log2(p_random / p_ordinary), 3)
                for p_random, p_ordinary in pairs
            ]

        return cls(
            [compute_log_ratios(prev_index) for prev_index in range(len(ALPHABET) + 1)]
        )

    def bits(self, candidate: Column) -> Column:
        """Return a string's log-likelihood ratio in bits. Positive means more likely random."""
        log_ratios = F.from_json(
            F.lit(json.dumps(self.step_bits)), "array<array<double>>"
        )

        def make_state(prev_index: Column, total: Column) -> Column:
            return F.struct(prev_index.alias("before"), total.alias("total"))

        def add_transition(acc: Column, next_index: Column) -> Column:
            bits = F.get(log_ratios[acc["before"]], next_index - 1)
            return make_state(next_index, acc["total"] + F.coalesce(bits, F.lit(0.0)))

        char_indices = F.transform(F.split(candidate, ""), _alphabet_index)
        return F.aggregate(
            char_indices, make_state(F.lit(0), F.lit(0.0)), add_transition
        )["total"]


def generate_training_samples(
    docs: DataFrame, max_documents: int = 300, max_pairs: int = 5000
) -> DataFrame:
    """Generate synthetic training samples from an unlabelled corpus.

    Takes up to ``max_pairs`` bigrams of words or numbers from up to ``max_documents`` documents.
    Typical identifiers built from each bigram are labelled ordinary. The bigram's hash, in common
    key encodings, is labelled random.
    """
    words = F.regexp_extract_all(
        "text", F.lit(r"\b(?:[A-Za-z]{2,30}|[0-9]{2,30})\b"), 0
    )
    bigrams = (
        bounded_sample(select_texts(docs), max_documents)
        .select(words.alias("words"))
        .selectExpr(
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (one, two)"
        )
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("one", "two"))
        .limit(max_pairs)
        .selectExpr(
            "lower(one) AS one", "lower(two) AS two", "sha1(one || two) AS digest"
        )
        .selectExpr(
            "*", "base64(unhex(digest)) AS dense", "string(crc32(digest)) AS number"
        )
    )
    ordinary_exprs = [
        "one || two",
        "one || initcap(two)",
        "initcap(one) || initcap(two) || right(number, 2)",
        "one || '_' || two",
        "upper(one || '_' || two)",
        "one || '-' || two || '/' || right(number, 4)",
        "number || '-' || reverse(number)",
    ]
    random_exprs = [
        "digest",
        "upper(digest)",
        "dense",
        "translate(dense, '+/', '-_')",
        "upper(translate(dense, '+/', ''))",
        "lower(translate(dense, '+/', ''))",
    ]
    rows = [f"{expr}, false" for expr in ordinary_exprs] + [
        f"{expr}, true" for expr in random_exprs
    ]
    return bigrams.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (sample, is_random)"
    )


def secret_spans(
    text: Column, model: RandomnessModel, min_length: int = 20, min_bits: float = 24.0
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret in a non-null text.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in
    the order below. Each kind is matched independently, so spans of different kinds may overlap.

    - ``assign``: a password, secret, token or API key assigned a value of six or more characters.
    - ``access``: an access key id.
    - ``hex``: 24 or more hexadecimal digits.
    - ``random``: at least ``min_length`` characters with a model score of at least ``min_bits``.
    """

    def has_long_value(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def tag_spans(order: int, kind: str) -> Column:
        tags = F.lit(order).alias("order"), F.lit(kind).alias("kind")
        return F.transform(
            spans_by_kind[kind],
            lambda s: F.struct(s["start"].alias("start"), *tags, s["end"].alias("end")),
        )

    candidate_pattern = (
        f"(?<!{_CHARACTER_PATTERN}){_CHARACTER_PATTERN}{{{min_length},}}"
    )
    spans_by_kind = {
        "assign": match_spans(text, _ASSIGNMENT_PATTERN, has_long_value),
        "access": match_spans(text, _ACCESS_KEY_PATTERN),
        "hex": match_spans(text, _HEX_PATTERN),
        "random": match_spans(
            text, candidate_pattern, lambda match: model.bits(match) >= min_bits
        ),
    }
    spans = F.sort_array(
        F.concat(*(tag_spans(order, kind) for order, kind in enumerate(spans_by_kind)))
    )
    fields = ("kind", "start", "end")
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_bits: float = 24.0,
) -> DataFrame:
    """Scan each row's full text with ``secret_spans`` and return ``doc_id`` and ``secrets``.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text
    has no secrets, and empty input produces an empty result.
    """
    spans = secret_spans(F.col("text"), model, min_length, min_bits)
    # Wrap in explode so the spans are evaluated once, however often they are referenced downstream.
    return select_texts(docs).select(
        "doc_id", F.explode(F.array(spans)).alias("secrets")
    )


def _alphabet_index(character: Column) -> Column:
    """Return the 1-based index of a character in ``ALPHABET``, or 0 if it is not found."""
    return F.position(character, F.lit(ALPHABET))
