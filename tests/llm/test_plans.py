"""Tests for the physical plan properties that let the corpus operators scale."""

import re

import pytest

from orderloom.llm import queries
from orderloom.llm.quality_rules import compute_text_statistics
from orderloom.sources.datasets import read_tables
from tests.support import sample_data_dir


def statistics(spark, data_dir):
    return compute_text_statistics(read_tables(spark, data_dir, "documents"))


@pytest.mark.parametrize(
    "query", [queries.sentence_token_counts, queries.language_predictions, statistics]
)
def test_per_document_queries_scan_two_columns_once_without_shuffle(
    spark, capsys, query
):
    query(spark, sample_data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
    assert (
        "Exchange" not in plan
        and len(re.findall("MapInArrow|ArrowEvalPython", plan)) == 1
    )
