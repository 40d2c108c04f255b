"""Helpers for building order events and comparing results."""

import json
import math
import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import sql_definitions
from orderloom.sources.datasets import (
    BACKFILL,
    EVENTS,
    LANDING_FILES,
    NEW_EVENTS,
    table_path,
)

RAW_SCHEMA = pa.schema(
    {
        "InvoiceNo": pa.string(),
        "StockCode": pa.string(),
        "Description": pa.string(),
        "Quantity": pa.int32(),
        "InvoiceDate": pa.string(),
        "UnitPrice": pa.float64(),
        "CustomerID": pa.int64(),
        "Country": pa.string(),
        "order_status": pa.string(),
        "event_source": pa.string(),
        "ingest_batch_id": pa.string(),
        "ingest_ts": pa.timestamp("us"),
        "promo_code": pa.string(),
        "_rescued_data": pa.string(),
    }
)
UNTYPED_SCHEMA = pa.schema(
    (
        field.with_type(pa.string())
        if field.name in ("Quantity", "UnitPrice", "CustomerID")
        else field
    )
    for field in RAW_SCHEMA
)
FILES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "landed_at": pa.timestamp("us"), "content": pa.string()}
)
HEADER = ",".join(RAW_SCHEMA.names[:-1])


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_timestamp(iso_string: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(iso_string)


def make_event(**overrides) -> dict:
    """Build a valid synthetic raw event with the given field overrides."""
    return {
        "InvoiceNo": "1001",
        "StockCode": "MUG",
        "Description": "Enamel mug",
        "Quantity": 2,
        "InvoiceDate": "3/4/2025 9:30",
        "UnitPrice": 1.5,
        "CustomerID": 7,
        "Country": "Avrenia",
        "order_status": "normal",
        "event_source": "web",
        "ingest_batch_id": "batch-1",
        "ingest_ts": parse_timestamp("2025-03-04 10:00"),
        "promo_code": None,
        "_rescued_data": None,
    } | overrides


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so no Python workers are needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_raw_events_df(
    spark: SparkSession, events: Iterable[dict], schema=RAW_SCHEMA
) -> DataFrame:
    """Create a DataFrame of raw events."""
    table = pa.Table.from_pylist(list(events), schema)
    return spark.createDataFrame(
        table, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def write_events(path: Path, events: Iterable[dict], schema=RAW_SCHEMA) -> None:
    """Write events to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(events), schema), path)


def write_data_folder(
    folder: Path, events=(), new_events=(), backfill=(), files=()
) -> str:
    """Write all four input tables to ``folder`` and return its path."""
    write_events(folder / f"{EVENTS}.parquet", events)
    write_events(folder / f"{NEW_EVENTS}.parquet", new_events)
    write_events(folder / f"{BACKFILL}.parquet", backfill, UNTYPED_SCHEMA)
    write_events(folder / f"{LANDING_FILES}.parquet", files, FILES_SCHEMA)
    return str(folder)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the SQL file ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in (EVENTS, NEW_EVENTS, BACKFILL, LANDING_FILES):
            connection.read_parquet(table_path(data_dir, table)).create(table)
        return connection.sql(sql_definitions.statement(name)).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several (default: all) as tuples, sorted nulls first."""
    rows = sorted(map(tuple, df.select(*(columns or ["*"])).collect()), key=nulls_first)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def nulls_first(row: Iterable) -> tuple:
    """Return a sort key matching Spark's ascending order: nulls first, NaN last."""
    return tuple((0,) if v is None else (2,) if v != v else (1, v) for v in row)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(left) == _column_types(
        right
    ), f"{_column_types(left)} != {_column_types(right)}"
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, expected {right.num_rows}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = table.to_pydict()
    if "file_name" in columns and "_rescued_data" in columns:
        # Normalize the JSON, since serializers differ in which characters they escape.
        json_strings = columns["_rescued_data"]
        columns["_rescued_data"] = [
            s and json.dumps(json.loads(s), sort_keys=True) for s in json_strings
        ]
    return sorted(zip(*columns.values()), key=nulls_first)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b
