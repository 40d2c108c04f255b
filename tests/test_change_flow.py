"""Compare CDC latest state and history with a reference that applies changes sequentially."""

import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderloom.operators import joins, skew
from orderloom.operators.cdc import ChangeFlow
from orderloom.orders.changes import (
    live_lines,
    build_order_changes,
    is_sequenced_before,
)
from orderloom.streaming.order_lines import order_line_state
from tests.awkward import make_edge_case_events
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_event,
    make_df,
    nulls_first,
    make_raw_events_df,
    values,
)

SCHEMA = "key int, time int, deletes boolean, size int, colour string, note string"
FLOW = ChangeFlow(
    keys=("key",),
    sequence_by=("time",),
    delete_when="deletes",
    tie_break=("size", "colour", "note"),
    ignore_nulls=("colour", "note"),
    mostly_null=("note",),
)


def make_random_change_log(seed: int) -> list[tuple]:
    """Generate changes with many ties and nulls, skewed so that a third have key 0."""
    rng = random.Random(seed)
    keys = [0] * 1000 + [rng.randrange(1, 400) for _ in range(2000)]
    return [
        (
            key,
            rng.randrange(4 if key else 300),
            rng.choice([True, False, False, False, None]),
            rng.choice([1, 2, None]),
            rng.choice(["red", "", None]),
            rng.choice(["x", "y", None, None]),
        )
        for key in rng.sample(keys, len(keys))
    ]


def reference_history(change_log: list[tuple]) -> dict[int, list[tuple]]:
    """Return each key's ``(time, values)`` at every change time; values are None if deleted."""
    history = {}
    sorted_changes = sorted(
        change_log, key=lambda c: nulls_first((c[0], c[1], bool(c[2]), *c[3:]))
    )
    for (key, time), changes in groupby(sorted_changes, lambda change: change[:2]):
        row = history[key][-1][1] if key in history else None
        for _, _, is_delete, size, *new_values in changes:
            previous_values = row[1:] if row else (None, None)
            coalesced = [
                old if new is None else new
                for old, new in zip(previous_values, new_values)
            ]
            row = None if is_delete else (size, *coalesced)
        history.setdefault(key, []).append((time, row))
    return history


def reference_live_rows(change_log: list[tuple]) -> list[tuple]:
    latest = {key: states[-1] for key, states in reference_history(change_log).items()}
    return [(key, time, *row) for key, (time, row) in latest.items() if row]


@pytest.mark.parametrize("mostly_null", [(), ("note",), ("colour", "note")])
def test_state_matches_applying_changes_sequentially(spark, mostly_null):
    change_log = make_random_change_log(1)
    flow = replace(FLOW, mostly_null=mostly_null)
    active_df = flow.live(flow.fold(make_df(spark, SCHEMA, change_log)))
    assert values(active_df.drop("deletes")) == reference_live_rows(change_log)


def test_state_is_independent_of_batch_order_boundaries_and_duplicates(spark):
    change_log = make_random_change_log(2)
    state_df = None
    for batch in (change_log[2000:], change_log[:1200], change_log[800:2200]):
        state_df = FLOW.fold(make_df(spark, SCHEMA, batch), state_df)
    assert values(FLOW.live(state_df).drop("deletes")) == reference_live_rows(
        change_log
    )


@pytest.mark.parametrize(
    "hot_key_rows", [50_000, 20], ids=["whole keys", "hot key in pieces"]
)
def test_history_has_one_version_per_non_deleted_state(
    spark, monkeypatch, uncoalesced, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    change_log = make_random_change_log(3)
    expected = []
    for key, states in reference_history(change_log).items():
        ends = [time for time, _ in states[1:]] + [None]
        versions = [
            (*row, time, end, end is None)
            for (time, row), end in zip(states, ends)
            if row
        ]
        expected += [
            (key, number, *version) for number, version in enumerate(versions, start=1)
        ]
    history_df = FLOW.history(
        FLOW.pack(make_df(spark, SCHEMA, change_log)), ["size", "colour", "note"]
    )
    assert values(history_df) == expected


def make_changes_by_day(spark, **fields_by_day):
    """Build one order line change per ``day_DD`` argument, ingested on that day of March 2025."""
    events = [
        make_event(ingest_ts=parse_timestamp(f"2025-03-{day[-2:]}"), **fields)
        for day, fields in fields_by_day.items()
    ]
    return build_order_changes(make_raw_events_df(spark, events))


def test_late_arriving_changes_are_merged_in_sequence_order(spark, tmp_path):
    state = order_line_state(spark, str(tmp_path))

    def merge_and_read(**fields_by_day):
        lines_df = state.merge(make_changes_by_day(spark, **fields_by_day)).read()
        return values(lines_df, "quantity", "country", "promo_code")

    assert merge_and_read(day_20={"Quantity": 9, "Country": None}) == [(9, None, None)]
    assert merge_and_read(day_10={"promo_code": "SPRING"}) == [(9, "Avrenia", "SPRING")]
    assert merge_and_read(day_15={"order_status": "cancelled"}) == [(9, None, None)]
    assert merge_and_read(day_20={"order_status": "deleted"}) == []
    assert merge_and_read(day_19={}) == []


def test_initial_merge_aggregates_only_keys_with_multiple_changes(
    spark, tmp_path, monkeypatch
):
    changes_df = build_order_changes(
        make_raw_events_df(spark, make_edge_case_events(random.Random(6), 400))
    )
    state = order_line_state(spark, str(tmp_path))
    expected_df = state.flow.fold(changes_df)
    original_fold = ChangeFlow.fold_packed
    input_counts = []

    def spy_fold_packed(flow, df):
        input_counts.append(df.count())
        return original_fold(flow, df)

    monkeypatch.setattr(ChangeFlow, "fold_packed", spy_fold_packed)
    stored_df = state.merge(changes_df).table.read()
    assert stored_df.dtypes == expected_df.dtypes
    json_expr = "to_json(struct(*)) AS row"
    assert_same_rows(stored_df.selectExpr(json_expr), expected_df.selectExpr(json_expr))
    key_counts = values(changes_df.groupBy(*state.flow.keys).count(), "count")
    assert 1 in key_counts and input_counts == [
        sum(count for count in key_counts if count > 1)
    ]


def test_older_upsert_restores_line_only_after_tombstone_is_purged(spark, tmp_path):
    state = order_line_state(spark, str(tmp_path))
    deleted = {"order_status": "deleted"}
    state.merge(
        make_changes_by_day(
            spark, day_10=deleted, day_20={"StockCode": "KITE", **deleted}
        )
    )
    assert state.forget_deleted(is_sequenced_before("2025-03-15")).count() == 1
    assert state.table.days_changed(1, 2) == set()
    state.merge(make_changes_by_day(spark, day_01={}, day_02={"StockCode": "KITE"}))
    assert values(state.read(), "stock_code") == ["MUG"]


def test_state_is_read_with_single_file_scan_after_ten_merges(
    spark, tmp_path, monkeypatch, capsys
):
    events = make_edge_case_events(random.Random(4), 1200)
    state = order_line_state(spark, str(tmp_path))
    for batch_index in range(10):
        # Force the last merges to use the join strategies meant for progressively larger batches.
        if threshold_name := {6: "MAX_BROADCAST_KEYS", 8: "MAX_BLOOM_KEYS"}.get(
            batch_index
        ):
            monkeypatch.setattr(joins, threshold_name, 0)
        state.merge(
            build_order_changes(make_raw_events_df(spark, events[batch_index::10]))
        )
    assert_same_rows(
        state.read(), live_lines(build_order_changes(make_raw_events_df(spark, events)))
    )
    state.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    def get_paths_by_month(state) -> dict[str, str]:
        return {path[-2:]: path for path in state.paths()}

    events = [
        make_event(InvoiceNo=month, InvoiceDate=f"{month}/1/2025 8:00")
        for month in "123"
    ]
    state = order_line_state(spark, str(tmp_path)).merge(
        build_order_changes(make_raw_events_df(spark, events))
    )
    before = get_paths_by_month(state)
    updated_event = events[0] | {
        "InvoiceDate": "3/9/2025 8:00",
        "ingest_ts": parse_timestamp("2025-03-10"),
    }
    after = get_paths_by_month(
        state.merge(build_order_changes(make_raw_events_df(spark, [updated_event])))
    )
    assert after.keys() == {"02", "03"} and after.items() & before.items() == {
        ("02", before["02"])
    }
    assert state.read().count() == 3


def test_zoned_ingest_timestamps_stay_ordered_across_dst_fall_back(spark, setting):
    # In New York these are 1:30 EDT and, 45 minutes later, 1:15 EST.
    ingest_ts_expr = (
        "timestamp(if(Quantity = 1, '2025-11-02 05:30:00Z', '2025-11-02 06:15:00Z'))"
    )
    for time_zone in ("America/New_York", "Asia/Tokyo"):
        setting("spark.sql.session.timeZone", time_zone)
        raw_df = make_raw_events_df(
            spark, [make_event(Quantity=1), make_event(Quantity=2)]
        )
        lines_df = live_lines(
            build_order_changes(raw_df.withColumn("ingest_ts", F.expr(ingest_ts_expr)))
        )
        assert values(lines_df, "quantity", "ingest_ts") == [
            (2, parse_timestamp("2025-11-02 06:15"))
        ]
