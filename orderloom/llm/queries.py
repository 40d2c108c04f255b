"""Queries that run each corpus operator on a data directory with production parameters.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and
``labels`` (``doc_id``, ``quality``). For operators that produce texts, spans or token IDs, the
query reports counts and digests so that runs can be audited and compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    mixing,
    packing,
    quality_rules,
    secret_scan,
    token_counts,
    token_files,
)
from orderloom.llm.corpus import stored
from orderloom.llm.exact_dedup import Deduplicator
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.language_id import LanguageModel, identify_languages
from orderloom.llm.substring_dedup import remove_repeated_substrings
from orderloom.llm.tokenization import SharedTokenizer
from orderloom.sources.datasets import read_tables, table_path
from orderloom.storage.scratch import new_scratch_path

DOCUMENTS = "documents"
LABELS = "labels"

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document, as ``kind:start:end``, and count them by kind.

    ``base_sha256`` is the digest of the list, excluding detections from the trained model.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return F.expr(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
        )

    docs = read_tables(spark, data_dir, DOCUMENTS)
    model = secret_scan.RandomnessModel.train(
        secret_scan.generate_training_samples(docs)
    )
    pattern_matches = F.expr("filter(secrets, s -> s.kind != 'random')")
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin(read_tables(spark, data_dir, DOCUMENTS)).components()


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER, end_id: int = 2
) -> DataFrame:
    """Write all documents as binary token files, read them back and index their contents."""
    path = new_scratch_path(spark, "token-files")
    docs = read_tables(spark, data_dir, DOCUMENTS)
    token_files.write_token_files(docs, path, _load_tokenizer(spark, tokenizer), end_id)
    tokenized_docs = token_files.read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication and map each document to its canonical document."""
    source = table_path(data_dir, DOCUMENTS)
    decisions = (
        Deduplicator(spark, source, new_scratch_path(spark, "dedup"))
        .ingest()
        .decisions()
    )
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Count tokens per document, assigning each token to the sentence it overlaps most."""
    docs = read_tables(spark, data_dir, DOCUMENTS)
    sections = token_counts.sentence_sections(F.col("text"))
    return token_counts.count_tokens(
        docs, sections, _load_tokenizer(spark, tokenizer), rule="most"
    )


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarize removed and retained text per document."""
    return remove_repeated_substrings(
        read_tables(spark, data_dir, DOCUMENTS)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's sequence and offset."""
    return build_sequence_layout(read_tables(spark, data_dir, DOCUMENTS))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = read_tables(spark, data_dir, DOCUMENTS)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = LanguageModel.train(docs.filter(~is_held_out))
    predictions = identify_languages(docs, model).withColumn("held_out", is_held_out)
    return predictions.selectExpr(
        "doc_id", "held_out", "lang AS lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted source mixture and report how many words each document contributes."""
    mixture = build_weighted_mixture(read_tables(spark, data_dir, DOCUMENTS))
    sampled_words = "size * copies AS taken"
    return mixture.selectExpr(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the fixed quality rules and rules learned from the labels."""
    docs = read_tables(spark, data_dir, DOCUMENTS)
    statistics = stored(quality_rules.compute_text_statistics(docs), "statistics")
    rules = quality_rules.learn_rules(statistics, read_tables(spark, data_dir, LABELS))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality_rules.apply_quality_rules(statistics, rules)
    return results.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def build_weighted_mixture(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)
) -> DataFrame:
    """Build a mixture targeting the word count of ``docs``, capped at three epochs per source."""
    doc_metrics = mixing.measure_documents(
        docs, mixing.word_count(), mixing.prose_quality()
    )
    targets = mixing.compute_source_targets(
        doc_metrics, mixing.assign_cyclic_weights(doc_metrics, weights)
    )
    return mixing.sample_mixture(doc_metrics, targets)


def resample_by_source(docs: DataFrame) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``build_weighted_mixture``."""
    mixture = build_weighted_mixture(docs)
    return mixing.apply_mixture(
        docs, mixture, mixing.word_count(), mixing.prose_quality()
    )


def build_sequence_layout(
    docs: DataFrame,
    tokenizer: str = WORD_TOKENIZER,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Return the packed chunks of ``docs``, with token IDs replaced by a checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, _load_tokenizer(docs.sparkSession, tokenizer), capacity, end_id
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def _load_tokenizer(spark: SparkSession, tokenizer: str) -> SharedTokenizer:
    """Load a tokenizer from an absolute path or a file name relative to ``TOKENIZER_DIR``."""
    return SharedTokenizer.load(
        spark, os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    )
