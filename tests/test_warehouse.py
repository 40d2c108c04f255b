"""Test the pipeline end to end, as a scheduled job and through the CLI. All input files are synthetic."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from orderloom import cli
from orderloom.catalog import QUERIES
from orderloom.operators.cdc import ChangeFlow
from orderloom.orders.cleaning import clean_events
from orderloom.orders.repair import build_quarantine_rows
from orderloom.plans import warehouse
from orderloom.plans.quarantine import replay_quarantine
from orderloom.plans.replay import MonthlyReplay
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.layers import Layers
from orderloom.storage.table import Table
from tests.deliveries import inject_commit_failure, land_csv
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_event,
    make_raw_events_df,
    values,
    write_data_folder,
)


def test_incremental_updates_match_full_refresh_after_failure(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    location = f"{tmp_path}/warehouse"
    later_ingest = {"ingest_ts": parse_timestamp("2025-03-08")}
    kite = make_event(StockCode="KITE")
    vase = make_event(StockCode="VASE", InvoiceDate="3/1/2025 8:00")
    land_csv(landing_dir, "1.csv", make_event(), kite, vase, make_event(Quantity="two"))
    warehouse.update(spark, str(landing_dir), location)

    date_change = {"InvoiceDate": "3/5/2025 8:00"}
    cancellation = {"order_status": "cancelled"}
    land_csv(
        landing_dir,
        "0.csv",
        make_event(**later_ingest),
        kite | date_change | later_ingest,
        vase | cancellation | later_ingest,
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        inject_commit_failure(patch, "silver_orders_latest", version=2)
        warehouse.update(spark, str(landing_dir), location)
    assert Warehouse.open(spark, location).latest.read().count() == 3

    # Simulate an orphan file left by a task that failed before committing its output.
    data_file = next(
        tmp_path.glob("warehouse/*/silver_orders_cdc_source/rows/run_no=2/*.parquet")
    )
    shutil.copy(data_file, data_file.with_name("part-unfinished.parquet"))
    updated = warehouse.update(spark, str(landing_dir), location)
    manifest_path = max(tmp_path.glob("warehouse/published/*.json"))
    for name, entry in json.loads(manifest_path.read_text()).items():
        arrow_tables = [pq.read_table(f"{location}/{path}") for path in entry["paths"]]
        assert sum(map(len, arrow_tables)) == updated.tables[name].read().count() > 0

    rebuilt = warehouse.full_refresh(spark, str(landing_dir), location)
    for name, table in updated.tables.items():
        assert_same_rows(table.read(), rebuilt.tables[name].read())
    assert (
        Warehouse.open(spark, location).gold.path
        == rebuilt.gold.path
        != updated.gold.path
    )
    feed_df = updated.gold_feed.read(after=1).selectExpr(
        "day(order_date)", "change_type"
    )
    expected = [
        (1, "delete"),
        (4, "update_postimage"),
        (4, "update_preimage"),
        (5, "insert"),
    ]
    assert values(feed_df) == expected


def test_replay_merges_only_lines_with_multiple_changes(spark, tmp_path, monkeypatch):
    original_fold_by_period = ChangeFlow.fold_by_period
    merged_stock_codes = []

    def spy_fold_by_period(flow, df, *args):
        merged_stock_codes.extend(values(df, "stock_code"))
        return original_fold_by_period(flow, df, *args)

    monkeypatch.setattr(ChangeFlow, "fold_by_period", spy_fold_by_period)
    events = [
        make_event(),
        make_event(StockCode="KITE"),
        make_event(ingest_ts=parse_timestamp("2025-04-05"), Quantity=4),
    ]
    changes_df = Layers(spark, write_data_folder(tmp_path / "data", events)).changes
    report_df = MonthlyReplay(spark, f"{tmp_path}/replay").run(changes_df).report()
    assert values(report_df, "live_lines", "live_amount") == [(2, 6.0), (2, 9.0)]
    assert merged_stock_codes == ["MUG", "MUG"]


def test_replay_resumes_after_last_committed_month(spark, tmp_path, monkeypatch):
    events = [
        make_event(ingest_ts=parse_timestamp("2025-01-05"), promo_code="WINTER"),
        make_event(ingest_ts=parse_timestamp("2025-01-06"), StockCode="KITE"),
        make_event(ingest_ts=parse_timestamp("2025-02-05"), Quantity=4),
        make_event(ingest_ts=parse_timestamp("2025-04-05"), order_status="deleted"),
    ]
    changes_df = Layers(spark, write_data_folder(tmp_path / "data", events)).changes
    replay = MonthlyReplay(spark, f"{tmp_path}/replay")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        inject_commit_failure(patch, "replay", version=3)
        replay.run(changes_df)
    report_rows = values(replay.run(changes_df).report())
    assert [(month.month, *metrics) for month, *metrics in report_rows] == [
        (1, 2, 2, 0, 6.0),
        (2, 1, 2, 0, 9.0),
        (4, 1, 1, 1, 3.0),
    ]
    assert replay.table.version() == 3
    lines_df = replay.lines_after("2025-02-10")
    assert values(lines_df, "quantity", "promo_code") == [(2, None), (4, "WINTER")]


def test_quarantine_replay_is_idempotent_after_failure(spark, tmp_path, monkeypatch):
    events = [make_event(InvoiceDate="2025-03-04 09:30:00"), make_event(Quantity=0)]
    quarantine, recovered = (
        Table(spark, f"{tmp_path}/{name}") for name in ("held", "recovered")
    )
    quarantine.replace(
        build_quarantine_rows(clean_events(make_raw_events_df(spark, events)))
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        inject_commit_failure(patch, "held", version=2)
        replay_quarantine(quarantine, recovered)
    new_events = [make_event(_rescued_data='{"gift_wrap": "yes"}')]
    quarantine.append(
        build_quarantine_rows(clean_events(make_raw_events_df(spark, new_events)))
    )
    for _ in range(2):
        replay_quarantine(quarantine, recovered)
    expected_reasons = ["invalid_invoice_timestamp", "rescued_data_present"]
    assert values(recovered.read(), "original_reason") == expected_reasons
    assert values(quarantine.read(), "rejection_reason") == ["invalid_quantity"]


def test_cli_builds_and_queries_warehouse(spark, tmp_path, capsys):
    land_csv(tmp_path / "landing", "1.csv", make_event(), make_event(StockCode="KITE"))
    location_arg = f"--location={tmp_path}/warehouse"
    cli.main(["update", f"--landing={tmp_path}/landing", location_arg])
    assert "silver_orders_latest|        2|" in capsys.readouterr().out
    cli.main(["replay", location_arg])
    assert "silver_orders_latest|        2|" in capsys.readouterr().out
    cli.main(["status", location_arg])
    assert "non_negative_sales" in capsys.readouterr().out
    statement = "SELECT change_type, gross_sales_amount FROM gold_daily_sales_changes"
    cli.main(["sql", statement, location_arg, f"--output={tmp_path}/result"])
    assert values(spark.read.parquet(f"{tmp_path}/result")) == [("insert", 6.0)]


def test_cli_passes_parameters_to_query(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", [make_event(), make_event(StockCode="KITE", Quantity=3)]
    )
    options = [f"--data={data_dir}", f"--output={tmp_path}/result", "--top=1"]
    cli.main(["query", "top_products_by_country", *options])
    assert values(spark.read.parquet(f"{tmp_path}/result"), "stock_code") == ["KITE"]


def test_cli_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_cli_reports_missing_warehouse(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["status", f"--location={tmp_path}"])
    assert str(tmp_path) in capsys.readouterr().err
