"""Test that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderloom.analytics.customers import compute_customer_metrics
from orderloom.models import queries
from orderloom.models.forecast import forecast_orders
from orderloom.models.recommendations import recommend_products
from orderloom.models.segments import RFM_FEATURES, segment_customers
from orderloom.orders.sales import daily_sales
from orderloom.sources.layers import Layers
from orderloom.storage.scratch import materialize
from tests.support import (
    parse_timestamp,
    make_event,
    make_df,
    sample_data_dir,
    values,
    write_data_folder,
)


@pytest.fixture(scope="module")
def lines(spark):
    """Return enough active order lines for accuracy metrics to be meaningful."""
    return materialize(Layers(spark, sample_data_dir("sf0.1")).lines, "lines")


def test_forecast_beats_country_mean_baseline(lines):
    daily_df = daily_sales(lines)
    start = date(2025, 12, 1)
    train = daily_df.where(F.col("order_date") < start).toPandas()
    means = (
        train.groupby("country").orders_count.sum()
        / (start - train.order_date.min()).days
    )
    forecast = forecast_orders(daily_df, start.isoformat(), 28).toPandas()
    assert len(forecast) == 28 * len(means)
    squared_error = ((forecast.forecast_orders - forecast.actual_orders) ** 2).sum()
    assert (
        squared_error
        <= 0.6 * ((forecast.country.map(means) - forecast.actual_orders) ** 2).sum()
    )


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    start = date(2025, 12, 1)
    mondays = [(start - timedelta(weeks=n), "Avrenia", 10) for n in range(1, 9)]
    holdout = [(start, "Avrenia", 999), (start, "Newland", 5)]
    daily_df = make_df(
        spark, "order_date date, country string, orders_count bigint", mondays + holdout
    )
    assert values(forecast_orders(daily_df, start.isoformat(), 2)) == [
        ("Avrenia", start, 999, 10.0),
        ("Avrenia", start + timedelta(1), 0, 0.0),
    ]


def test_forecast_uses_orders_older_than_one_year(spark):
    start = date(2025, 12, 1)
    old_orders = [(start - timedelta(age), "Avrenia", 100) for age in range(365, 900)]
    daily_df = make_df(
        spark, "order_date date, country string, orders_count bigint", old_orders
    )
    (forecast,) = values(
        forecast_orders(daily_df, start.isoformat(), 1), "forecast_orders"
    )
    assert 0 < forecast < 100


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, scale):
    scored = queries.cancellation_risk(spark, sample_data_dir(scale)).toPandas()
    n_deleted = scored.ended_deleted.sum()
    n_active = (~scored.ended_deleted).sum()
    u_statistic = (
        scored.risk.rank()[scored.ended_deleted].sum() - n_deleted * (n_deleted + 1) / 2
    )
    assert u_statistic / (n_deleted * n_active) >= 0.62
    assert 1 / 1.5 <= scored.risk.mean() / scored.ended_deleted.mean() <= 1.5


def test_cancellation_risk_uses_only_first_change_even_without_training_data(
    spark, tmp_path
):
    holdout_fields = {
        "InvoiceDate": "11/1/2025 8:00",
        "UnitPrice": math.nan,
        "event_source": None,
    }
    events = [make_event(StockCode=code, **holdout_fields) for code in ("MUG", "KITE")]
    events.append(
        make_event(
            order_status="deleted",
            ingest_ts=parse_timestamp("2025-12-01"),
            **holdout_fields
        )
    )
    scored_df = queries.cancellation_risk(spark, write_data_folder(tmp_path, events))
    assert values(scored_df, "ended_deleted", "risk") == [(False, 0.5), (True, 0.5)]


@pytest.mark.parametrize(
    "query", [queries.cancellation_risk, queries.customer_segments]
)
def test_models_score_in_session_with_observed_metrics(spark, data_folders, query):
    """Observations make the session unserialisable, and some Spark models capture it in tasks."""
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scored = query(spark, data_folders["awkward"]).toPandas()
    assert len(scored) and scored.notna().all(axis=None)


def test_segments_are_compact(lines):
    segments = segment_customers(compute_customer_metrics(lines), segments=5).toPandas()
    log_features = np.log1p(segments[list(RFM_FEATURES)].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments.segment) == set(range(5))
    centroids = np.array(
        [points[segments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        squared_distances[segments.index, segments.segment].sum()
        <= 0.36 * (points**2).sum()
    )


def test_segmentation_groups_identical_customers_and_excludes_non_finite_spend(spark):
    schema = "customer_id bigint, recency_days int, orders_count bigint, gross_sales_amount double"
    spends = [5.0, 5.0, 0.0, math.nan, math.inf]
    customers_df = make_df(
        spark, schema, [(i, 3, 1, spend) for i, spend in enumerate(spends)]
    )
    segments = dict(
        values(segment_customers(customers_df, segments=5), "customer_id", "segment")
    )
    assert segments.keys() == {0, 1, 2}
    assert segments[0] == segments[1] != segments[2]


def test_recommendations_beat_popularity_baseline(lines):
    is_train = F.col("order_date") < date(2025, 11, 1)
    purchases_df = lines.dropna(subset="customer_id").select(
        "customer_id", "stock_code", is_train
    )
    train_purchases, holdout = defaultdict(set), set()
    for customer, code, in_train in purchases_df.distinct().collect():
        if in_train:
            train_purchases[customer].add(code)
        else:
            holdout.add((customer, code))
    buyer_counts = Counter(code for codes in train_purchases.values() for code in codes)
    ranking = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline = {
        (customer, code)
        for customer, codes in train_purchases.items()
        for code in islice((code for code in ranking if code not in codes), 10)
    }
    recommended = set(
        values(recommend_products(lines.where(is_train)), "customer_id", "stock_code")
    )
    assert len(recommended) == 10 * len(train_purchases)
    assert len(recommended & holdout) >= 1.05 * len(baseline & holdout)
