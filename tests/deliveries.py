"""Helpers for landing synthetic CSV files and injecting failures into their ingestion."""

import pytest

from orderloom.storage.files import Journal
from tests.support import HEADER, parse_timestamp


def to_csv(*events, header=HEADER) -> str:
    fields = [[row.get(column) for column in header.split(",")] for row in events]
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in fields
    ]
    return "\n".join([header, *lines])


def land_csv(landing_dir, file_name, *events):
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / file_name).write_text(to_csv(*events))


def make_landing_file(content: str) -> dict:
    return {
        "file_name": "1.csv",
        "landed_at": parse_timestamp("2026-02-01"),
        "content": content,
    }


def inject_commit_failure(
    monkeypatch: pytest.MonkeyPatch, table_dir: str, version: int
) -> None:
    """Make a table fail after writing the data for ``version`` but before committing it."""
    original_write = Journal.write

    def failing_write(journal: Journal, number: int, record: dict) -> None:
        if journal.folder.endswith(f"/{table_dir}/versions") and number == version:
            raise OSError("storage is away")
        original_write(journal, number, record)

    monkeypatch.setattr(Journal, "write", failing_write)
