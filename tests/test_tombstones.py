"""Test that purging tombstones does not rewrite the files of active order lines."""

from orderloom.orders.changes import build_order_changes, is_sequenced_before
from orderloom.streaming.order_lines import order_line_state
from tests.support import parse_timestamp, make_event, make_raw_events_df, values


def test_purging_tombstones_does_not_rewrite_active_lines(spark, tmp_path):
    events = [
        make_event(),
        make_event(StockCode="KITE", order_status="deleted"),
        make_event(
            StockCode="LAMP",
            order_status="deleted",
            ingest_ts=parse_timestamp("2025-03-20"),
        ),
    ]
    state = order_line_state(spark, str(tmp_path)).merge(
        build_order_changes(make_raw_events_df(spark, events))
    )
    active_paths = state.paths()
    for expected_purge_count in (1, 0):
        assert (
            state.forget_deleted(is_sequenced_before("2025-03-15")).count()
            == expected_purge_count
        )
        assert values(state.table.read(), "stock_code") == ["LAMP", "MUG"]
        assert state.paths() == active_paths
