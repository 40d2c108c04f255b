"""Test generic operators against brute-force results on data with ties, nulls and a hot key."""

import math
import random
import statistics
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators import joins, scan, skew
from orderloom.operators.asof import as_of_join
from orderloom.operators.components import find_connected_components
from orderloom.operators.diff import change_sign, diff_snapshots
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.operators.layout import cluster_by_range
from orderloom.operators.profile import find_frequent_values, profile_columns
from orderloom.operators.ranking import (
    exact_median,
    mode_by_group,
    quantile_bucket_desc,
    cumulative_totals_desc,
)
from tests.support import assert_same_rows, make_df, values


@pytest.fixture
def chance(monkeypatch) -> random.Random:
    """Return a seeded RNG and lower the hot key threshold so small tables trigger skew handling."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    return random.Random(5)


def random_skewed_key(rng: random.Random) -> int | None:
    return rng.choice([0, 0, None, *rng.sample(range(1, 40), 3)])


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_chunked_scan_matches_window_functions(spark, chance, uncoalesced, keys):
    rows = [
        (random_skewed_key(chance), i, chance.choice([i, *[None] * 150]))
        for i in range(900)
    ]
    df = make_df(spark, "key int, place int, rare int", rows)
    scan_specs = {
        "total": scan.running_total("place"),
        "known": scan.last_non_null("rare"),
        "before": scan.lag_value("place"),
        "after": scan.lead_value("place"),
    }
    window = Window.partitionBy(*keys).orderBy("place")
    window_funcs = [
        F.sum("place"),
        F.last("rare", ignorenulls=True),
        F.lag("place"),
        F.lead("place"),
    ]
    expected_df = df.withColumns(
        {name: f.over(window) for name, f in zip(scan_specs, window_funcs)}
    )
    assert_same_rows(scan.scan_groups(df, keys, ["place"], scan_specs), expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(
    spark, chance, setting, uncoalesced, how
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = make_df(
        spark,
        "key int, place int",
        [(random_skewed_key(chance), i) for i in range(900)],
    )
    right_df = make_df(
        spark, "key int, name string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    joined_df = skew.join_skewed(
        left_df.repartition(8, "place"), right_df, ["key"], how
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) >= 4


def test_as_of_join_matches_latest_row_at_or_before_time(spark, chance, uncoalesced):
    left_rows, right_rows = (
        [
            (i, random_skewed_key(chance), chance.choice([None, *range(30)]))
            for i in range(300)
        ]
        for _ in range(2)
    )
    expected = []
    for left_id, key, time in left_rows:
        key_matches = [
            (t, i) for i, k, t in right_rows if k == key and None not in (key, time, t)
        ]
        candidates = [(t, i) for t, i in key_matches if t <= time]
        expected.append((left_id, max(candidates)[1] if candidates else None))
    joined_df = as_of_join(
        make_df(spark, "ask int, key int, time int", left_rows),
        make_df(spark, "offer int, key int, time int", right_rows),
        keys=["key"],
        time="time",
        tie_break=["offer"],
    )
    assert values(joined_df, "ask", "match.offer") == expected


def test_connected_components_handle_long_chains(spark, chance):
    chain = chance.sample(range(60), 60)
    star = range(100, 140)
    edges = [
        *pairwise(chain),
        *((139, node) for node in star),
        (7, 7),
        (200, 200),
        (101, 100),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [(node, 100) for node in star[1:]]
    assert (
        values(find_connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def test_frequent_itemsets_match_brute_force_counts(spark, chance):
    codes = [
        "a",
        "A",
        "a ",
        "b",
        "c",
        "é",
        "\U0001f600",
        *(f"rare {i}" for i in range(30)),
    ]
    weights = [20] * 7 + [1] * 30
    baskets = [
        chance.choices(codes, weights, k=chance.randint(1, 7)) for _ in range(200)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 8)
        for subset in combinations(sorted(set(basket)), size)
    )
    expected = sorted(
        (list(items), n, n / 200) for items, n in counts.items() if n >= 7
    )
    rows = [
        (basket_id, code) for basket_id, basket in enumerate(baskets) for code in basket
    ]
    items_df = make_df(spark, "basket int, item string", rows)
    assert (
        values(find_frequent_itemsets(items_df, "basket", "item", 3, 0.035)) == expected
    )


def test_frequent_itemsets_handle_basket_containing_all_items(spark):
    pair_rows = [
        (copy * 1000 + item // 2, item) for item in range(1200) for copy in (1, 2)
    ]
    items_df = make_df(
        spark, "basket int, item int", pair_rows + [(0, item) for item in range(1200)]
    )
    itemsets_df = find_frequent_itemsets(
        items_df, "basket", "item", min_baskets=3, min_support=0.0
    )
    assert values(itemsets_df, "items") == [
        [item, item + 1] for item in range(0, 1200, 2)
    ]


def test_median_and_mode_are_exact(spark, chance, uncoalesced):
    rows = [
        (random_skewed_key(chance) or 0, chance.randrange(300) / 4) for _ in range(700)
    ]
    groups = {
        key: [v for k, v in rows if k == key] for key in sorted({k for k, _ in rows})
    }
    df = make_df(spark, "key int, value double", rows)
    medians = [(key, statistics.median(group)) for key, group in groups.items()]
    modes = [(key, min(statistics.multimode(group))) for key, group in groups.items()]
    assert values(exact_median(df, ["key"], "value")) == medians
    assert values(mode_by_group(df, ["key"], "value")) == modes


def test_descending_ranking_groups_ties_and_sorts_nan_first(spark, chance, uncoalesced):
    numbers = [float(chance.randrange(40)) for _ in range(99)]
    df = make_df(spark, "value double", [(value,) for value in [*numbers, math.nan]])
    expected = [
        (v, 1 + 10 * (1 + sum(other > v for other in numbers)) // 100) for v in numbers
    ]
    *actual, nan_row = values(
        df.withColumn("part", quantile_bucket_desc(df, "value", 10))
    )
    assert (actual, nan_row[1]) == (sorted(expected), 1)
    counts = [count for _, count in sorted(Counter(numbers).items(), reverse=True)]
    totals_df = cumulative_totals_desc(df, "value", F.count("*"))
    assert values(totals_df, "top") == list(accumulate([1, *counts]))


def test_snapshot_diff_uses_null_and_nan_safe_equality(spark):
    unchanged = [(None, 1.0), (1, None), (2, math.nan)]
    before_df = make_df(
        spark, "key int, value double", [*unchanged, (3, None), (4, 4.0)]
    )
    after_df = make_df(spark, "key int, value double", [*unchanged, (3, 3.0), (5, 5.0)])
    assert values(diff_snapshots(before_df, after_df, ["key"])) == [
        (3, None, "update_preimage"),
        (3, 3.0, "update_postimage"),
        (4, 4.0, "delete"),
        (5, 5.0, "insert"),
    ]


_TABLES = st.dictionaries(st.none() | st.integers(0, 20), st.none() | st.integers(0, 2))


@given(before=_TABLES, after=_TABLES)
def test_applying_diff_to_old_snapshot_yields_new_snapshot(spark, before, after):
    before_df, after_df = (
        make_df(spark, "key int, value int", rows.items()) for rows in (before, after)
    )
    row_counts = Counter(before.items())
    changes_df = diff_snapshots(before_df, after_df, ["key"]).withColumn(
        "change_type", change_sign()
    )
    for key, value, sign in changes_df.collect():
        row_counts[key, value] += sign
    assert row_counts == Counter(after.items())


@pytest.mark.parametrize("limit", [10, 0], ids=["broadcast", "shuffled"])
def test_filter_by_keys_below_and_above_broadcast_threshold(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    df = spark.range(5)
    keys_df = make_df(spark, "id bigint", [(1,), (1,), (3,), (9,)])
    assert values(joins.filter_by_keys(df, keys_df, 4, "semi"), "id") == [1, 3]
    assert values(joins.filter_by_keys(df, keys_df, 4, "anti"), "id") == [0, 2, 4]


def test_bloom_filter_false_positives_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "BLOOM_WORDS", 128)
    df = spark.range(20_900)
    keys_df = spark.range(900)
    assert 900 < joins.prefilter_by_keys(df, keys_df).count() < 900 + 0.04 * 20_000
    assert_same_rows(joins.filter_by_keys(df, keys_df, 900, "semi"), keys_df)
    assert_same_rows(
        joins.filter_by_keys(df, keys_df, 900, "anti"), spark.range(900, 20_900)
    )


def test_clustering_spreads_skewed_value_across_adjacent_partitions(spark):
    df = spark.range(0, 12_000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 5000, id) AS value"
    )
    partition_stats_df = (
        cluster_by_range(df, ["value"], files=8)
        .groupBy(F.spark_partition_id())
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    _, min_values, max_values, row_counts = zip(*values(partition_stats_df))
    assert all(
        prev_max <= next_min for prev_max, next_min in zip(max_values, min_values[1:])
    )
    assert max(row_counts) < 2 * 12_000 / 8


def test_profile_counts_nan_and_signed_zero_as_one_distinct_value_each(spark):
    rows = [
        ("a", 0.0),
        ("A", -0.0),
        (" ", math.nan),
        ("", math.nan),
        ("\t", None),
        (None, None),
    ]
    profile_df = profile_columns(make_df(spark, "text string, number double", rows))
    assert values(profile_df) == [("number", 6, 2, 0, 2), ("text", 6, 1, 2, 5)]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    case_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 50 = 1 THEN -1 WHEN id % 500 = 2 THEN -2"
    df = spark.range(60_000).selectExpr(f"{case_expr} ELSE id END AS number")
    ((column, value, estimate),) = find_frequent_values(
        df, ["number"], 0.01, error=0.001
    ).collect()
    assert (column, value) == ("number", "-1")
    assert estimate == pytest.approx(800, abs=60)
