"""Test that task count, rather than task size, scales with input volume."""

import pytest

from orderloom import session
from orderloom.plans.warehouse import update
from orderloom.sources.datasets import EVENTS, table_path
from orderloom.sources.layers import Layers
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, setting, spark, data_folders):
    """Reduce the target task size so the sample dataset spans 20 tasks."""
    setting("spark.sql.files.openCostInBytes", "1")
    input_bytes = Layers(spark, data_folders["sample"]).n_bytes
    monkeypatch.setattr(session, "TASK_BYTES", input_bytes // 20 + 1)


def test_scan_and_shuffle_partitions_scale_with_input_size(
    spark, data_folders, uncoalesced
):
    layers = Layers(spark, data_folders["sample"])
    assert layers.raw.rdd.getNumPartitions() >= 20
    assert layers.lines.rdd.getNumPartitions() == 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_clustered_cdc_file_count_scales_with_input_size(
    spark, data_folders, setting, tmp_path
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    data_dir = data_folders["sample"]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    tables = update(
        spark, str(landing_dir), f"{tmp_path}/tables", table_path(data_dir, EVENTS)
    )
    assert len(tables.changes.read().inputFiles()) > 8
    assert_same_rows(
        tables.changes.read(), run_reference_sql("silver_orders_cdc_source", data_dir)
    )
