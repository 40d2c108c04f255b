"""Five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the full output of the previous
stage. All but the last return the ``documents`` columns; extra columns are dropped. Null text is
treated as an empty string, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.corpus import (
    ensure_parquet_dir,
    deduplicate_by_doc_id,
    run_and_materialize,
)
from orderloom.llm.exact_dedup import Deduplicator
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.language_id import LanguageModel
from orderloom.llm.queries import DOCUMENTS, build_sequence_layout, resample_by_source
from orderloom.operators.joins import filter_by_keys
from orderloom.session import build_session
from orderloom.sources.datasets import read_tables
from orderloom.storage.scratch import new_scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Minimum confidence in the top language, against all alternatives combined, to keep a document.
MIN_LANGUAGE_SCORE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text has no letters or does not confidently match a trained language.

    The ``lang`` column is nullable and is left unchanged. If it is null in every row, there are no
    training labels and all rows are dropped.
    """
    prediction = LanguageModel.train(docs).prediction(spark, F.col("text"))
    return docs.select(*COLUMNS).filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest ID."""
    input_dir = ensure_parquet_dir(
        docs if tuple(docs.columns) == COLUMNS else docs.select(*COLUMNS)
    )
    deduplicator = Deduplicator(spark, input_dir, new_scratch_path(spark, "dedup"))
    return deduplicator.ingest().kept_rows().select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of near-duplicates.

    This stage also makes ``doc_id`` unique: among rows with the same ID, the one that sorts first
    is kept. Rows with a null ID are dropped.
    """
    unique_docs = deduplicate_by_doc_id(docs.select(*COLUMNS))

    def find_near_duplicate_ids() -> DataFrame:
        return (
            JaccardJoin(unique_docs)
            .components()
            .filter("doc_id != component_id")
            .select("doc_id")
        )

    duplicate_ids = run_and_materialize(spark, find_near_duplicate_ids, "near-copies")
    return filter_by_keys(unique_docs, duplicate_ids, duplicate_ids.count(), "anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to approximate the target source weights.

    Null is treated as its own source. Rows are deduplicated by ID, and null IDs are dropped.
    """
    return resample_by_source(docs.select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return each chunk's position."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data directory's ``documents``, materializing each result as Parquet.

    Each stage's intermediate tables are released before the next stage starts.
    """
    docs = read_tables(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = run_and_materialize(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline as a job and write the sequence layout."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
