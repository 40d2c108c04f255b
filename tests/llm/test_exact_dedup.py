"""Tests for streaming deduplication against a batch reference implementation."""

import random
import re
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.exact_dedup import Deduplicator
from orderloom.operators import skew
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    run_reference_sql,
)
from tests.support import assert_same_rows, sample_data_dir, values

DECISION_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def reference_exact_dedup(rows: list) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    )


def make_whitespace_variants() -> list[tuple[int, str]]:
    rng = random.Random(1)
    parts = ["a", "A", " ", "  ", "\t", "\r\n", "\N{NO-BREAK SPACE}"]
    return [(i, "".join(rng.choices(parts, k=3))) for i in range(300)]


def test_late_arriving_smaller_id_becomes_canonical_after_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    source_dir, ingested_rows = f"{tmp_path}/source", []
    for batch in (
        make_whitespace_variants()[100:] + make_edge_case_documents(),
        make_whitespace_variants()[:100],
    ):
        make_documents_df(spark, batch).write.mode("append").parquet(source_dir)
        ingested_rows += batch
        job = Deduplicator(spark, source_dir, f"{tmp_path}/state").ingest()
        assert values(job.decisions(), *DECISION_COLUMNS) == reference_exact_dedup(
            ingested_rows
        )
    assert any(Path(job.path).glob("keepers/state/0/*/SSTs/*.sst"))

    deduplicated_df = job.ingest().kept_rows()
    assert deduplicated_df.columns == spark.read.parquet(source_dir).columns
    assert values(deduplicated_df, "doc_id") == [
        row[0] for row in reference_exact_dedup(ingested_rows) if row[-1]
    ]


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path):
    rows = make_whitespace_variants() + make_edge_case_documents(100)
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/source")
    job = Deduplicator(
        spark, f"{tmp_path}/source", f"{tmp_path}/state", digest=F.length
    )
    assert values(job.ingest().decisions(), *DECISION_COLUMNS) == reference_exact_dedup(
        rows
    )


def test_empty_source_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/source")
    job = Deduplicator(spark, f"{tmp_path}/source", f"{tmp_path}/state").ingest()
    assert job.decisions().isEmpty() and job.kept_rows().isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    expected = run_reference_sql("exact_duplicate_groups", data_dir)
    assert_same_rows(queries.exact_duplicate_groups(spark, data_dir), expected)
