"""Test purging inactive customers from a warehouse still receiving updates. All orders are synthetic."""

import shutil
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from orderloom.plans import warehouse
from orderloom.plans.warehouse import Warehouse
from orderloom.sources import landing as landing_source
from orderloom.streaming.bronze import BronzeTable
from tests.deliveries import to_csv, land_csv
from tests.support import (
    HEADER,
    parse_timestamp,
    make_event,
    values,
)

CUTOFF = "2025-07-01"
PII_MARKER = "Bought by an inactive customer"


def find_files_with_marker(directory: str) -> list[Path]:
    files = [path for path in Path(directory).rglob("*.parquet") if path.is_file()]
    return [
        path
        for path in files
        if PII_MARKER in str(pq.ParquetFile(path).read().to_pylist())
    ]


def test_replacement_table_preserves_schema_and_skips_ingested_files_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing_source, "MAX_BROADCAST_BYTES", 0)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "1.csv").write_text(
        to_csv(make_event(gift_wrap="yes"), header=f"{HEADER},gift_wrap")
    )
    table = BronzeTable(spark, f"{tmp_path}/first").ingest(
        str(landing_dir), add_columns=True
    )
    for name in ("second", "third"):
        table = BronzeTable(spark, f"{tmp_path}/{name}").take_over(
            table, table.read().limit(0)
        )
    land_csv(landing_dir, "2.csv", *(make_event(Quantity=n) for n in range(50)))
    rows = values(
        table.ingest(str(landing_dir)).read(), "file_name", "Quantity", "gift_wrap"
    )
    assert rows == [("2.csv", n, None) for n in range(50)]
