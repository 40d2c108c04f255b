"""Test the reports against manually calculated results for a small dataset.

All events are synthetic. They produce the following active order lines:

=======  =====  ========  =========  =======  =========  ======
invoice  code   customer  day        country  amount     promo
=======  =====  ========  =========  =======  =========  ======
1        MUG    7         March 4    Avrenia  4 x 1.50   SPRING
1        KITE   7         March 4    Avrenia  1 x 10.00
2        MUG    7         March 11   Avrenia  2 x 2.00
3        MUG    8         April 1    AVRENIA  1 x 150.00
4        KITE   7         May 2      (none)   2 x 10.00  SPRING
=======  =====  ========  =========  =======  =========  ======
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from orderloom.catalog import QUERIES
from tests.support import parse_timestamp, make_event, values, write_data_folder

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
MARCH_4, MARCH_11, MARCH_12 = (date(2025, 3, day) for day in (4, 11, 12))
MAY_2 = date(2025, 5, 2)


def make_event_on(day: date, **fields) -> dict:
    """Build an event ordered at 9:30 and ingested at 10:00 on the given day."""
    return (
        make_event(
            InvoiceDate=f"{day:%m/%d/%Y} 9:30",
            ingest_ts=parse_timestamp(f"{day} 10:00"),
        )
        | fields
    )


MUG = make_event_on(MARCH_4, InvoiceNo="1", promo_code="SPRING")
KITE = make_event_on(
    MARCH_4, InvoiceNo="1", StockCode="KITE", Quantity=1, UnitPrice=10.0
)
VASE = make_event_on(
    MARCH_4, InvoiceNo="1", StockCode="VASE", Quantity=1, UnitPrice=5.0
)
SECOND_MUG = make_event_on(MARCH_11, InvoiceNo="2", UnitPrice=2.0)
EVENTS = [
    MUG,
    MUG
    | {
        "Quantity": 4,
        "promo_code": None,
        "ingest_ts": parse_timestamp("2025-03-06 10:00"),
    },
    KITE,
    KITE | {"ingest_batch_id": "batch-2"},
    VASE,
    VASE
    | {"order_status": "cancelled", "ingest_ts": parse_timestamp("2025-03-05 16:00")},
    SECOND_MUG,
    SECOND_MUG | {"Quantity": 1},
    make_event_on(MARCH_12, InvoiceNo="C9", Quantity=-1, UnitPrice=2.0),
    make_event_on(
        APRIL,
        InvoiceNo="3",
        CustomerID=8,
        Country="AVRENIA",
        Quantity=1,
        UnitPrice=150.0,
    ),
    make_event_on(
        MAY_2,
        InvoiceNo="4",
        StockCode="KITE",
        UnitPrice=10.0,
        Country=None,
        promo_code="SPRING",
    ),
    make_event_on(MARCH_4, Quantity=0, UnitPrice=-1.0, ingest_batch_id="batch-2"),
]
NEW_EVENTS = [
    MUG
    | {
        "Quantity": 9,
        "promo_code": None,
        "ingest_ts": parse_timestamp("2025-03-06 09:59"),
    },
    KITE | {"order_status": "deleted", "ingest_ts": parse_timestamp("2026-01-02")},
    VASE | {"ingest_ts": parse_timestamp("2026-01-02")},
    make_event_on(date(2026, 1, 2), InvoiceNo="5"),
]

# Maps each query to the columns to compare and the expected rows in sorted order.
EXPECTED = {
    "invoice_totals": (
        "invoice_no line_count units_sold invoice_amount country",
        [
            ("1", 2, 5, 16.0, "Avrenia"),
            ("2", 1, 2, 4.0, "Avrenia"),
            ("3", 1, 1, 150.0, "AVRENIA"),
            ("4", 1, 2, 20.0, None),
        ],
    ),
    "monthly_sales_rollup": (
        "order_month country orders_count customers_count gross_sales_amount",
        [
            (None, None, 3, 2, 170.0),
            (None, "AVRENIA", 1, 1, 150.0),
            (None, "Avrenia", 2, 1, 20.0),
            (MARCH, None, 2, 1, 20.0),
            (MARCH, "Avrenia", 2, 1, 20.0),
            (APRIL, None, 1, 1, 150.0),
            (APRIL, "AVRENIA", 1, 1, 150.0),
        ],
    ),
    "daily_sales_trend": (
        "order_date sales_7d sales_28d sales_month_to_date week_over_week",
        [
            (MARCH_4, 16.0, 16.0, 16.0, None),
            (MARCH_11, 4.0, 20.0, 20.0, 0.25),
            (APRIL, 150.0, 150.0, 150.0, None),
        ],
    ),
    "daily_net_sales": (
        "order_date credit_lines net_sales_amount",
        [
            (MARCH_4, 0, 16.0),
            (MARCH_11, 0, 4.0),
            (MARCH_12, 1, -2.0),
            (APRIL, 0, 150.0),
        ],
    ),
    "returns_matched_to_sales": (
        "returned_units sold_units days_to_return",
        [(1, 2, 1)],
    ),
    "customer_value_summary": (
        "customer_id recency_days orders_count gross_sales_amount spend_decile",
        [(7, 0, 3, 40.0, 6), (8, 31, 1, 150.0, 1)],
    ),
    "customer_cohort_retention": (
        "cohort_month month_offset retention gross_sales_amount",
        [(MARCH, 0, 1.0, 20.0), (MARCH, 2, 1.0, 20.0), (APRIL, 0, 1.0, 150.0)],
    ),
    "promo_code_performance": (
        "promo_code orders_count customers_count new_customers_count gross_sales_amount",
        [("", 3, 2, 2, 164.0), ("SPRING", 2, 1, 1, 26.0)],
    ),
    "product_sales_summary": (
        "stock_code median_unit_price units_sold cumulative_share",
        [("KITE", 10.0, 3, 1.0), ("MUG", 2.0, 7, 160 / 190)],
    ),
    "suspect_unit_prices": ("stock_code unit_price", [("MUG", 150.0)]),
    "country_spellings": (
        "usual_spelling country units_sold",
        [("Avrenia", "AVRENIA", 1)],
    ),
    "sales_restatements": (
        "order_month days_after net_change reported_amount",
        [
            (MARCH, 0, 22, 22),
            (MARCH, 1, -5, 17),
            (MARCH, 2, 3, 20),
            (APRIL, 0, 150, 150),
        ],
    ),
    "rejection_reason_counts": (
        "rejection_reason breaking_rows rejected_rows only_reason_rows rejected_share",
        [("invalid_quantity", 1, 1, 0, 1 / 12), ("invalid_unit_price", 1, 0, 0, 0.0)],
    ),
    "ingest_batch_quality": (
        "ingest_batch_id clean_rows upsert_rows delete_rows top_reason",
        [("batch-1", 10, 8, 2, None), ("batch-2", 2, 1, 0, "invalid_quantity")],
    ),
    "duplicate_delivery_report": (
        "stock_code copy_count batch_count copies_disagree",
        [("KITE", 2, 2, False)],
    ),
    "layer_reconciliation": (
        "order_date clean_rows rejected_rows duplicate_rows live_lines gold_lines",
        [
            (MARCH_4, 7, 1, 1, 2, 2),
            (MARCH_11, 2, 0, 0, 1, 1),
            (MARCH_12, 1, 0, 0, 0, 0),
            (APRIL, 1, 0, 0, 1, 1),
            (MAY_2, 1, 0, 0, 1, 0),
        ],
    ),
    "order_status_transitions": (
        "from_status to_status avg_hours",
        [("normal", "cancelled", 30)],
    ),
    "cdc_sequence_conflicts": ("variant_count min_quantity max_quantity", [(2, 1, 2)]),
    "cdc_out_of_order_changes": (
        "cdc_operation timing max_seconds_behind",
        [
            ("DELETE", "newer", None),
            ("UPSERT", "new_key", None),
            ("UPSERT", "newer", None),
            ("UPSERT", "stale", 60),
        ],
    ),
    "latest_merge_outcomes": (
        "outcome amount_before amount_after",
        [
            ("deleted", 10, None),
            ("inserted", None, 3),
            ("restored", None, 5),
            ("unchanged", 6, 6),
        ],
    ),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Run all reports in a thread pool, since one report on this little data leaves most cores idle."""
    data_dir = write_data_folder(tmp_path_factory.mktemp("shop"), EVENTS, NEW_EVENTS)

    def run_report(name: str) -> list[tuple]:
        return values(QUERIES[name](spark, data_dir), *EXPECTED[name][0].split())

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert reports[name].result() == EXPECTED[name][1]
