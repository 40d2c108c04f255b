"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from orderloom.analytics.products import get_top_products
from orderloom.operators import joins
from orderloom.orders.changes import build_line_history, get_active_lines_before
from orderloom.orders.validation import distinct_events, rejected_rows
from orderloom.orders.volumes import build_schema_audit, summarise_events
from orderloom.sources.layers import Layers


@pytest.fixture
def layers(spark, data_folders) -> Layers:
    return Layers(spark, data_folders["sample"])


@pytest.fixture
def plan(capsys, setting):
    """Return a function that captures a DataFrame's physical plan as text."""
    setting("spark.sql.maxMetadataStringLength", "5000")
    setting("spark.sql.debug.maxToStringFields", "500")

    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


def test_changes_and_rejections_avoid_shuffles_and_python_udfs(layers, plan):
    for df in (layers.changes, rejected_rows(layers.clean)):
        assert not re.search("Exchange|Python|Arrow", plan(df))


def test_validation_pushes_down_filters_and_parses_timestamps_once(layers, plan):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\], ReadSchema", plan(layers.valid)
    )[1]
    assert (
        "IsNull(_rescued_data)" in pushed_filters
        and "GreaterThanOrEqual(UnitPrice,0.0)" in pushed_filters
    )
    for df in (layers.valid, rejected_rows(layers.clean)):
        assert plan(df).count("regexp_replace") == 1


def test_point_in_time_filter_is_pushed_down(layers, plan):
    plan_text = plan(get_active_lines_before(layers.changes, "2025-07-01"))
    assert (
        "LessThan(ingest_ts,"
        in re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan_text)[1]
    )


def test_deduplication_and_latest_state_partially_aggregate_before_single_shuffle(
    layers, plan
):
    for df in (distinct_events(layers.valid), layers.lines):
        post_shuffle, pre_shuffle = plan(df).split("Exchange ")
        assert (
            "partial_max" in pre_shuffle
            and "sha2" not in pre_shuffle
            and "Window" not in post_shuffle
        )


def test_daily_sales_do_not_hash_keys(layers, plan):
    assert "sha2" not in plan(layers.daily_sales)


def test_history_shuffles_once_without_hot_keys(layers, plan):
    assert count_shuffles(plan(build_line_history(layers.changes))) == 1


def test_audit_reads_one_column_and_summary_has_no_joins(layers, plan):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan(build_schema_audit(layers.raw, layers.clean))
    )
    assert set(schemas) == {"struct<_rescued_data:string>"}
    assert not re.search("Join|Cartesian", plan(summarise_events(layers.clean)))


def test_top_products_apply_window_group_limit_before_shuffle(layers, plan):
    assert re.search(
        "WindowGroupLimit .*Partial", plan(get_top_products(layers.lines, top=10))
    )


def test_large_key_set_applies_bloom_filter_before_shuffle(spark, plan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_count = joins.MAX_BROADCAST_KEYS + 1
    plan_text = plan(
        joins.filter_by_keys(spark.range(9), spark.range(3), key_count, "semi")
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*BroadcastHashJoin \[pmod", plan_text
    )
