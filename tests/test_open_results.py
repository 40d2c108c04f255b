"""Test queries with no exact SQL reference against true values and their documented bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from orderloom.monitoring.queries import approx_hot_keys, approx_ingest_lag
from orderloom.plans.latest import latest_clustered_layout
from tests.support import run_reference_sql, values


@pytest.fixture(params=["larger sample", "awkward"])
def data_dir(request, data_folders) -> str:
    return data_folders[request.param]


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags_by_group = defaultdict(list)
    for row in run_reference_sql("silver_orders_clean", data_dir).to_pylist():
        if row["ingest_ts"] and row["invoice_timestamp"]:
            lag = math.floor(
                (row["ingest_ts"] - row["invoice_timestamp"]).total_seconds()
            )
            lags_by_group[
                row["event_source"], row["ingest_ts"].date().replace(day=1)
            ].append(lag)
    actual = values(approx_ingest_lag(spark, data_dir))
    assert len(actual) == len(lags_by_group)
    for source, month, count, min_lag, *percentiles, max_lag in actual:
        lags = sorted(lags_by_group[source, month])
        assert (count, min_lag, max_lag) == (len(lags), lags[0], lags[-1])
        for quantile, lag in zip((0.5, 0.9, 0.99), percentiles):
            assert lag in lags
            assert bisect_left(lags, lag) / count <= quantile + 0.005
            assert bisect_right(lags, lag) / count >= quantile - 0.005


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data_dir):
    changes = run_reference_sql("silver_orders_cdc_source", data_dir)
    frequencies = {
        (column, str(value)): count / changes.num_rows
        for column in ("customer_id", "stock_code", "order_line_key")
        for value, count in Counter(changes[column].drop_null().to_pylist()).items()
    }
    estimates = {
        (column, value): n
        for column, value, n in values(approx_hot_keys(spark, data_dir))
    }
    assert {key for key, frequency in frequencies.items() if frequency >= 0.005} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert frequencies[key] >= 0.004
        assert estimate / changes.num_rows == pytest.approx(frequencies[key], abs=0.001)


def test_clustered_file_count_scales_with_input_size(spark, data_folders, monkeypatch):
    monkeypatch.setattr("orderloom.session.TASK_BYTES", 4096)
    assert len(latest_clustered_layout(spark, data_folders["sample"]).inputFiles()) > 8
