"""Test order event cleaning, validation, repair, CDC, sales and volume metrics."""

import hashlib
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom.orders.changes import live_lines, build_order_changes
from orderloom.orders.cleaning import clean_events
from orderloom.orders.repair import build_quarantine_rows, repair_rejected
from orderloom.orders.sales import daily_sales
from orderloom.orders.validation import (
    distinct_events,
    rejected_rows,
    filter_valid_rows,
)
from orderloom.orders.volumes import build_schema_audit, summarise_events
from tests.support import (
    UNTYPED_SCHEMA,
    parse_timestamp,
    make_event,
    make_raw_events_df,
    values,
)


def clean(spark, *events):
    return clean_events(make_raw_events_df(spark, events))


def test_cleaning_trims_only_spaces_and_preserves_identifiers(spark):
    event = make_event(
        InvoiceNo=" 7", Description="  \tMug ", Country=" ", event_source=" TÉLÉPHONE"
    )
    row = clean(spark, event).first()
    assert (row.invoice_no, row.product_description) == (" 7", "\tMug")
    assert (row.country, row.event_source) == ("", "téléphone")
    assert (row.invoice_timestamp, row.order_date) == (
        parse_timestamp("2025-03-04 09:30"),
        date(2025, 3, 4),
    )


def test_return_flag_follows_sql_null_semantics(spark):
    expected = [
        (None, -1, True),
        (None, 1, None),
        ("1", None, None),
        ("1", -1, True),
        ("C1", None, True),
        ("c1", 1, False),
    ]
    df = clean(
        spark,
        *(
            make_event(InvoiceNo=invoice_no, Quantity=qty)
            for invoice_no, qty, _ in expected
        )
    )
    assert values(df, "invoice_no", "quantity", "is_return") == expected


def test_line_amounts_round_half_away_from_zero(spark):
    df = clean(
        spark, *(make_event(Quantity=qty, UnitPrice=1.005) for qty in (None, -1, 1))
    )
    assert values(df, "line_amount") == [None, -1.01, 1.01]


def test_malformed_numbers_become_null_without_error(spark):
    events = [make_event(Quantity=" +3", UnitPrice="1,5", CustomerID="guest")]
    df = clean_events(make_raw_events_df(spark, events, UNTYPED_SCHEMA))
    columns = ("quantity", "unit_price", "customer_id", "has_rescued_data")
    assert values(df, *columns) == [(3, None, None, False)]


def test_error_lists_missing_raw_columns(spark):
    with pytest.raises(ValueError, match="Country, promo_code"):
        clean_events(make_raw_events_df(spark, []).drop("promo_code", "Country"))


def test_rejection_reason_is_first_failed_rule(spark):
    violations = {
        "rescued_data_present": {"_rescued_data": ""},
        "missing_invoice_no": {"InvoiceNo": "  "},
        "missing_stock_code": {"StockCode": None},
        "invalid_description": {"Description": " ? "},
        "invalid_invoice_timestamp": {"InvoiceDate": "soon"},
        "invalid_quantity": {"Quantity": 0},
        "invalid_unit_price": {"UnitPrice": -0.01},
    }
    events, fields = [], {}
    for reason, violation in reversed(violations.items()):
        fields |= violation
        events.append(make_event(ingest_batch_id=reason, **fields))
    df = clean(spark, *events)
    actual = values(rejected_rows(df), "ingest_batch_id", "rejection_reason")
    assert actual == [(reason, reason) for reason in sorted(violations)]
    assert filter_valid_rows(df).isEmpty()


def test_usable_edge_case_rows_pass_validation(spark):
    edge_cases = [
        {"Quantity": -4},
        {"UnitPrice": 0.0},
        {"UnitPrice": math.nan},
        {"InvoiceNo": "\t"},
    ]
    df = clean(
        spark,
        make_event(CustomerID=None, Country=None),
        *(make_event(**f) for f in edge_cases)
    )
    assert (filter_valid_rows(df).count(), rejected_rows(df).count()) == (5, 0)


def test_deduplication_keeps_latest_ingested_row_intact(spark):
    events_df = clean(
        spark,
        make_event(Country="no time", ingest_ts=None, ingest_batch_id="zulu"),
        make_event(Country="no batch", ingest_batch_id=None),
        make_event(Country="smaller text", ingest_batch_id="batch-10"),
        make_event(Country="kept", ingest_batch_id="batch-9"),
        make_event(Country="another event", promo_code=""),
    )
    assert values(distinct_events(events_df), "country") == ["another event", "kept"]


def test_valid_event_becomes_cdc_record_with_key_and_sequence(spark):
    null_metadata = {"ingest_ts": None, "ingest_batch_id": None}
    events = [
        make_event(**null_metadata),
        make_event(CustomerID=None, **null_metadata),
        make_event(InvoiceNo=None),
    ]
    changes_df = build_order_changes(make_raw_events_df(spark, events))
    keys = sorted(
        hashlib.sha256(text).hexdigest() for text in (b"1001||MUG||7", b"1001||MUG||")
    )
    expected = [
        (key, parse_timestamp("2025-03-04 09:30"), "unknown", "UPSERT") for key in keys
    ]
    assert values(changes_df, *changes_df.columns[:4]) == expected


def test_narrower_and_zoned_raw_types_are_converted(spark):
    raw_df = make_raw_events_df(spark, [make_event()])
    utc_ts = F.expr("timestamp(string(ingest_ts) || 'Z')")
    retyped_df = raw_df.withColumns(
        {"CustomerID": raw_df.CustomerID.cast("int"), "ingest_ts": utc_ts}
    )
    assert (
        build_order_changes(retyped_df).collect()
        == build_order_changes(raw_df).collect()
    )


def test_terminal_statuses_and_returns_map_to_deletes(spark):
    deletes = [
        {"order_status": status} for status in (" Cancelled", "canceled", "DELETED")
    ]
    deletes += [{"InvoiceNo": "C1"}, {"Quantity": -1, "order_status": None}]
    upserts = [
        {"order_status": status} for status in (None, "cancel_requested", "returned")
    ]
    events = [make_event(promo_code="DELETE", **fields) for fields in deletes]
    events += [make_event(promo_code="UPSERT", **fields) for fields in upserts]
    actual = values(
        build_order_changes(make_raw_events_df(spark, events)),
        "promo_code",
        "cdc_operation",
    )
    assert actual == [("DELETE", "DELETE")] * 5 + [("UPSERT", "UPSERT")] * 3


def test_daily_sales_exclude_returns_and_blank_countries(spark):
    events = [
        make_event(UnitPrice=1.0, promo_code="SPRING"),
        make_event(StockCode="KITE", UnitPrice=1.01, promo_code=""),
        make_event(
            InvoiceNo="1002",
            CustomerID=None,
            UnitPrice=1.005,
            InvoiceDate="3/4/2025 18:00",
        ),
        make_event(InvoiceNo="C1001", Quantity=-2),
        make_event(InvoiceNo="1003", Country=" "),
    ]
    (row,) = daily_sales(
        live_lines(build_order_changes(make_raw_events_df(spark, events)))
    ).collect()
    assert row.asDict() == {
        "order_date": date(2025, 3, 4),
        "country": "Avrenia",
        "orders_count": 2,
        "order_lines_count": 3,
        "customers_count": 1,
        "units_sold": 6,
        "gross_sales_amount": 6.03,
        "avg_unit_price": 1.01,
        "promo_order_lines_count": 1,
        "latest_invoice_ts": parse_timestamp("2025-03-04 18:00"),
        "avg_order_value": 3.02,
    }


def test_repair_recovers_only_rows_without_data_loss(spark):
    # The rescued data is synthetic.
    cases = {
        "a": {
            "_rescued_data": '{"gift_wrap":"true"}',
            "InvoiceDate": "2025-03-04 09:30:15",
        },
        "b": {"InvoiceDate": "3/4/2025 9:30:15"},
        "c": {"_rescued_data": '{"Quantity":"3 pcs"}'},
        "d": {"_rescued_data": '{"gift_wrap":'},
        "e": {"_rescued_data": "{}", "Quantity": 0},
    }
    df = clean(
        spark, *(make_event(InvoiceNo=name, **fields) for name, fields in cases.items())
    )
    repaired_df = repair_rejected(build_quarantine_rows(df))
    assert values(repaired_df, "invoice_no", "original_reason", "rejection_reason") == [
        ("a", "rescued_data_present", None),
        ("b", "invalid_invoice_timestamp", None),
        ("c", "rescued_data_present", "rescued_data_present"),
        ("d", "rescued_data_present", "rescued_data_present"),
        ("e", "rescued_data_present", "invalid_quantity"),
    ]


def test_volume_metrics_count_rows_per_layer(spark):
    events = [
        make_event(),
        make_event(),
        make_event(InvoiceNo="C1"),
        make_event(_rescued_data="{}"),
        make_event(Quantity=0),
    ]
    raw_df = make_raw_events_df(spark, events)
    assert values(summarise_events(clean_events(raw_df))) == [
        ("cdc", "cdc_delete_rows", 1),
        ("cdc", "cdc_upsert_rows", 2),
        ("latest_state", "latest_state_rows", 1),
        ("quality", "clean_rescued_rows", 1),
        ("quality", "clean_rows", 5),
        ("quality", "rejected_rows", 2),
        ("quality", "valid_final_rows", 2),
    ]
    audit_df = build_schema_audit(raw_df, clean_events(raw_df))
    layer_counts_df = audit_df.groupBy(
        "source_layer", "row_count", "rescued_row_count"
    ).count()
    assert values(layer_counts_df) == [("bronze", 5, 1, 14), ("silver_clean", 5, 1, 19)]
