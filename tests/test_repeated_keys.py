"""Test that deduplication groups only duplicate keys, with the same result as grouping all rows."""

from orderloom.operators.dedupe import split_duplicate_candidates
from orderloom.plans import warehouse
from tests.deliveries import land_csv
from tests.support import parse_timestamp, make_event, make_df, values


def test_duplicate_detection_matches_group_by_equality(spark):
    prices = [0.0, -0.0, float("nan"), float("nan"), None, None, 1.5, 2.5]
    df = make_df(spark, "place int, price double", enumerate(prices))
    duplicates_df, unique_df = split_duplicate_candidates(df, ["price"])
    assert values(duplicates_df, "place") == [0, 1, 2, 3, 4, 5]
    assert values(unique_df) == [(6, 1.5), (7, 2.5)]


def test_warehouse_update_groups_only_duplicate_events(spark, tmp_path, monkeypatch):
    original_distinct_events = warehouse.distinct_events
    grouped_stock_codes = []

    def spy_distinct_events(df):
        grouped_stock_codes.extend(values(df, "stock_code"))
        return original_distinct_events(df)

    monkeypatch.setattr(warehouse, "distinct_events", spy_distinct_events)
    duplicate = make_event(
        ingest_ts=parse_timestamp("2025-03-05"), ingest_batch_id="batch-2"
    )
    land_csv(
        tmp_path / "landing",
        "1.csv",
        make_event(),
        duplicate,
        make_event(StockCode="KITE"),
    )
    final_df = warehouse.update(
        spark, f"{tmp_path}/landing", f"{tmp_path}/tables"
    ).final.read()
    actual = values(final_df, "stock_code", "ingest_batch_id")
    assert actual == [("KITE", "batch-1"), ("MUG", "batch-2")]
    assert grouped_stock_codes == ["MUG", "MUG"]
