"""Test that streaming results are independent of input order, batch boundaries and restarts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.operators.expectations import (
    Expectation,
    ExpectationFailed,
    enforce_expectations,
    naming_failures,
)
from orderloom.orders.changes import build_order_changes
from orderloom.orders.rules import SALES_RULES
from orderloom.sources.datasets import EVENTS, read_tables
from orderloom.sources.streams import stream_parquet
from orderloom.streaming.drill import fail_before_recording_progress
from orderloom.streaming.hourly_sales import HourlySales
from orderloom.streaming.order_lines import change_table, order_line_state
from orderloom.streaming.quality_windows import QualityWindows
from orderloom.streaming.quick_cancellations import CancellationAlerts
from orderloom.streaming.source_activity import SourceActivity
from orderloom.streaming.stream_table import StreamTable
from orderloom.streaming.unique_events import UniqueEvents
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_event,
    values,
    write_events,
)


def run_latest_lines(spark, path, raw_df):
    return order_line_state(spark, path).consume(build_order_changes(raw_df)).read()


def run_hourly_sales(spark, path, raw_df):
    return HourlySales(spark, path).run(build_order_changes(raw_df))


def run_unique_events(spark, path, raw_df):
    return UniqueEvents(spark, path).run(raw_df)


def run_quality_windows(spark, path, raw_df):
    return QualityWindows(spark, path).run(raw_df)


def alerts(spark, path, raw_df):
    return CancellationAlerts(spark, path).run(build_order_changes(raw_df))


def run_source_activity(spark, path, raw_df):
    return SourceActivity(spark, path).run(raw_df)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds an event file to a directory and reads that directory as a stream."""
    source_dir = tmp_path / "events"

    def write_and_stream_events(*events):
        write_events(source_dir / f"{len(list(source_dir.glob('*')))}.parquet", events)
        return stream_parquet(spark, str(source_dir))

    return write_and_stream_events


def test_late_upsert_triggers_alert_across_midnight(spark, tmp_path, deliver):
    deleted_at = parse_timestamp("2025-03-05 00:20")
    path = f"{tmp_path}/job"
    assert alerts(
        spark, path, deliver(make_event(ingest_ts=deleted_at, Quantity=-2))
    ).isEmpty()
    alerts_df = alerts(
        spark, path, deliver(make_event(ingest_ts=parse_timestamp("2025-03-04 23:20")))
    )
    assert values(alerts_df, "deleted_at", "upserted_at") == [
        (deleted_at, parse_timestamp("2025-03-04 23:20"))
    ]


def test_late_event_merges_two_activity_sessions(spark, tmp_path, deliver):
    def ingest_and_collect_sessions(*timestamps):
        stream_df = deliver(
            *(make_event(ingest_ts=parse_timestamp(ts)) for ts in timestamps)
        )
        return values(
            run_source_activity(spark, f"{tmp_path}/job", stream_df),
            "event_count",
            "silence_seconds",
        )

    assert ingest_and_collect_sessions("2025-03-04 06:00", "2025-03-05 06:00") == [
        (1, None),
        (1, 24 * 3600),
    ]
    assert ingest_and_collect_sessions("2025-03-04 18:00") == [(3, None)]


def test_corrected_line_is_retracted_from_original_hour(spark, tmp_path, deliver):
    run_hourly_sales(
        spark, f"{tmp_path}/job", deliver(make_event(UnitPrice=float("nan")))
    )
    corrected_event = make_event(
        InvoiceDate="3/6/2025 7:15",
        Country=None,
        ingest_ts=parse_timestamp("2025-03-07"),
    )
    sales_df = run_hourly_sales(spark, f"{tmp_path}/job", deliver(corrected_event))
    assert values(sales_df) == [
        (parse_timestamp("2025-03-06 07:00"), "Avrenia", 1, 2, 3.0)
    ]


def test_crash_before_recording_progress_does_not_duplicate_rows_or_counts(
    spark, tmp_path, deliver
):
    cdc_table = change_table(spark, f"{tmp_path}/changes", cluster_by=["customer_id"])
    cdc_table.append(build_order_changes(deliver(make_event(InvoiceNo="1"))))
    fail_before_recording_progress(
        cdc_table, build_order_changes(deliver(*[make_event(InvoiceNo="2")] * 2))
    )
    assert values(cdc_table.read(), "invoice_no") == ["1"]

    cdc_table.append(build_order_changes(deliver(make_event(InvoiceNo="3"))))
    assert values(cdc_table.read(), "invoice_no") == ["1", "2", "2", "3"]
    counts_df = (
        cdc_table.quality_counts().select("update_no", "passed", "failed").distinct()
    )
    assert values(counts_df) == [(1, 1, 0), (2, 3, 0)]


def test_catalog_table_yields_same_changes_in_batch_and_streaming(
    spark, data_folders, tmp_path
):
    read_tables(spark, data_folders["awkward"], EVENTS).write.saveAsTable("raw_orders")
    stream_df = build_order_changes(spark.readStream.table("raw_orders"))
    cdc_table = change_table(spark, str(tmp_path)).append(stream_df)
    assert_same_rows(
        cdc_table.read(), build_order_changes(spark.read.table("raw_orders"))
    )


def test_drop_and_fail_rules_are_enforced_on_stream(spark, tmp_path, deliver):
    rules = [
        Expectation("placed", "Country IS NOT NULL", "drop"),
        Expectation("counted", "Quantity IS NOT NULL", "fail"),
    ]
    table = StreamTable(spark, f"{tmp_path}/table")
    table.append(
        enforce_expectations(deliver(make_event(), make_event(Country=None)), rules)
    )
    with pytest.raises(ExpectationFailed, match="counted"), naming_failures(rules):
        table.append(
            enforce_expectations(
                deliver(make_event(), make_event(Country=None, Quantity=None)), rules
            )
        )
    assert table.read().count() == 1


def test_stream_table_supports_processing_time_trigger(spark, tmp_path, deliver):
    table = StreamTable(spark, f"{tmp_path}/table")
    with table.running(deliver(make_event()), processingTime="0 seconds") as query:
        query.processAllAvailable()
        deliver(make_event())
        query.processAllAvailable()
    assert values(table.read_with_runs(), "run_no") == [1, 1]


def test_stream_table_rejects_rules_it_cannot_enforce(spark, tmp_path):
    with pytest.raises(ValueError, match="warn rules"):
        StreamTable(spark, str(tmp_path), rules=SALES_RULES)
