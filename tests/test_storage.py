"""Test that tables commit atomically, enforce data quality rules and do not rewrite unaffected rows."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from orderloom.operators.expectations import (
    Expectation,
    ExpectationFailed,
    evaluate_expectations,
    enforce_expectations,
    naming_failures,
)
from orderloom.plans.monthly_totals import MonthlyTotals
from orderloom.storage.feed import ChangeFeed
from orderloom.storage.files import Journal
from orderloom.storage.partitioned import PartitionedTable
from orderloom.storage.scratch import materialize, new_scratch_path
from orderloom.storage.table import Table
from tests.support import make_df, values

RULES = (
    Expectation("small", "number < 3"),
    Expectation("positive", "number > 0", "drop"),
    Expectation("not_minus_one", "number IS DISTINCT FROM -1", "fail"),
)


def numbers(spark, *column_values):
    return make_df(spark, "number int", [(number,) for number in column_values])


def test_expectations_count_each_row_once_and_treat_null_as_failure(spark, tmp_path):
    df = numbers(spark, None, 0, 1, 5)
    table = Table(spark, str(tmp_path), cluster_by=["number"], rules=RULES).replace(df)
    assert values(table.read(), "number") == [1, 5]
    expected_counts = [
        ("not_minus_one", "fail", 4, 0),
        ("positive", "drop", 2, 2),
        ("small", "warn", 2, 2),
    ]
    assert values(table.quality_counts().drop("update_no")) == expected_counts
    assert values(evaluate_expectations(df, RULES)) == expected_counts


def test_failed_update_reports_rule_name_and_commits_nothing(spark, tmp_path):
    table = Table(spark, str(tmp_path), rules=RULES).replace(
        numbers(spark, 1), progress=4
    )
    with pytest.raises(ExpectationFailed, match="not_minus_one"):
        table.append(numbers(spark, 2, -1), progress=5)
    assert (values(table.read(), "number"), table.progress()) == ([1], 4)
    assert values(table.append(numbers(spark, 2)).read(), "number") == [1, 2]


def test_fail_rule_raises_even_when_no_column_is_read(spark):
    with pytest.raises(ExpectationFailed), naming_failures(RULES):
        enforce_expectations(numbers(spark, 1, -1), RULES).count()


def test_expectation_rejects_unknown_action():
    with pytest.raises(ValueError, match="ignore"):
        Expectation("small", "number < 3", "ignore")


def test_snapshot_reads_are_isolated_from_later_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(numbers(spark, 1))
    snapshot_df = table.read()
    table.replace(numbers(spark, 2))
    assert [values(df, "number") for df in (snapshot_df, table.read())] == [[1], [2]]
    (unused_dir,) = table.unused_folders()
    assert all(unused_dir in file for file in snapshot_df.inputFiles())


def test_append_allows_new_columns_but_rejects_missing_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path)).append(numbers(spark, 1))
    table.append(numbers(spark, 2).selectExpr("number", "'x' AS `odd, name`"))
    assert values(table.read()) == [(1, None), (2, "x")]
    with pytest.raises(ValueError, match="all its columns"):
        table.append(numbers(spark, 3))


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.write(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.write(1, {"writer": "second"})
    assert journal.records() == [{"writer": "first"}]


def sales(spark, line_counts_by_day: dict[str, int]):
    schema = (
        "order_date date, country string, order_lines_count bigint, units_sold bigint,"
        " gross_sales_amount double"
    )
    rows = [
        (date.fromisoformat(d), "Avrenia", n, 2 * n, n / 10)
        for d, n in line_counts_by_day.items()
    ]
    return make_df(spark, schema, rows)


@pytest.mark.parametrize("period, kept_files, unused", [("day", 2, 2), ("month", 1, 1)])
def test_replace_days_rewrites_only_affected_partitions(
    spark, tmp_path, period, kept_files, unused
):
    table = PartitionedTable(
        spark, str(tmp_path), day_column="order_date", period=period
    )
    january_counts = {"2025-01-01": 1, "2025-01-02": 2, "2025-01-03": 3}
    table.replace(sales(spark, january_counts | {"2025-02-01": 9}))
    initial_files = set(table.read().inputFiles())

    table.replace_days(sales(spark, {"2025-01-02": 20}), {"2025-01-02", "2025-01-03"})
    assert values(table.read(), "order_lines_count") == [1, 9, 20]
    assert len(initial_files & set(table.read().inputFiles())) == kept_files
    assert len(table.unused_folders()) == unused

    table.replace_days(sales(spark, {"2025-03-04": 4}), {"2025-03-04"})
    pyarrow_rows = [
        row for path in table.paths() for row in pq.read_table(path).to_pylist()
    ]
    assert sorted(row["order_lines_count"] for row in pyarrow_rows) == [1, 4, 9, 20]
    assert len(table.read_days({"2025-03-04"}).inputFiles()) == 1
    assert table.days_changed(1, 3) == {"2025-01-02", "2025-01-03", "2025-03-04"}
    assert table.days_changed(0, 3) is None


def test_replace_days_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), day_column="order_date")
    table.replace(sales(spark, {"2025-01-01": 1}))
    with pytest.raises(ValueError, match="outside"):
        table.replace_days(sales(spark, {"2025-01-01": 2}), {"2025-02-01"})
    assert values(table.read(), "order_lines_count") == [1]


def test_consumer_applies_each_change_feed_version_exactly_once(spark, tmp_path):
    daily_table = PartitionedTable(spark, f"{tmp_path}/daily", day_column="order_date")
    feed = ChangeFeed(daily_table, ["order_date", "country"])

    def restart_and_collect_totals():
        feed.publish()
        totals = MonthlyTotals(Table(spark, f"{tmp_path}/totals"), feed)
        totals.catch_up()
        return values(totals.table.read().drop("country", "units_sold"))

    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    daily_table.replace(
        sales(spark, {"2025-01-01": 1, "2025-01-02": 2, "2025-02-01": 3})
    )
    assert restart_and_collect_totals() == [
        (january, 3, 0.3, 0.0),
        (february, 3, 0.3, 0.0),
    ]
    daily_table.replace_days(
        sales(spark, {"2025-01-02": 5}), {"2025-01-02", "2025-02-01"}
    )
    daily_table.replace_days(sales(spark, {"2025-01-09": 1}), {"2025-01-09"})
    for _ in range(2):
        assert restart_and_collect_totals() == [
            (january, 7, 0.7, 0.4),
            (february, 0, 0.0, -0.3),
        ]
    assert values(feed.read(after=1), "commit_version", "change_type") == [
        (2, "delete"),
        (2, "update_postimage"),
        (2, "update_preimage"),
        (3, "insert"),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )
