"""CDC reports on order lines: merge outcomes, conflicts, late changes, transitions and key skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import has_text
from orderloom.functions.times import seconds_between, whole_seconds_between
from orderloom.operators.cdc import IS_DELETE
from orderloom.operators.joins import prefilter_by_keys
from orderloom.operators.profile import find_frequent_values
from orderloom.operators.scan import lag_value, scan_groups
from orderloom.operators.skew import HotKeys, join_skewed
from orderloom.orders.changes import (
    LINE_KEY,
    ORDER_LINES,
    with_hashed_key,
    with_natural_key,
)
from orderloom.orders.schema import CHANGE_COLUMNS
from orderloom.storage.scratch import materialize


def summarize_merge_outcomes(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the outcome per affected line of merging ``incoming`` on top of ``history``."""
    change_counts = incoming.groupBy(LINE_KEY).agg(F.count("*").alias("change_count"))
    before = materialize(
        ORDER_LINES.fold(_prefilter_affected_changes(history, incoming)), "before"
    )
    after = ORDER_LINES.fold(incoming, before.join(change_counts, LINE_KEY, "semi"))

    def select_line_if_active(state: DataFrame, alias: str) -> DataFrame:
        line = F.when(~ORDER_LINES.is_delete(), F.struct(*CHANGE_COLUMNS))
        return state.select(LINE_KEY, line.alias(alias))

    outcome = (
        F.when(F.isnull("old") & F.isnull("new"), "absent")
        .when(F.isnull("new"), "deleted")
        .when(F.isnull("known"), "inserted")
        .when(F.isnull("old"), "restored")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        change_counts.join(select_line_if_active(after, "new"), LINE_KEY)
        .join(
            select_line_if_active(before, "old").withColumn("known", F.lit(True)),
            LINE_KEY,
            "left",
        )
        .select(
            LINE_KEY,
            "change_count",
            outcome.alias("outcome"),
            F.col("old.line_amount").alias("amount_before"),
            F.col("new.line_amount").alias("amount_after"),
        )
    )


def find_sequence_conflicts(changes: DataFrame) -> DataFrame:
    """Find differing changes with the same key and sequence, which only the tiebreaker resolves."""
    packed = ORDER_LINES.pack(changes)
    conflicts = (
        packed.groupBy(*packed.columns)
        .count()
        .groupBy(LINE_KEY, *ORDER_LINES.sequence_by)
        .agg(
            F.sum("count").alias("change_count"),
            F.count("*").alias("variant_count"),
            F.bool_or(~F.col(IS_DELETE)).alias("has_upsert"),
            F.bool_or(IS_DELETE).alias("has_delete"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
        )
        .filter(F.col("variant_count") > 1)
    )
    return with_hashed_key(conflicts)


def summarize_delivery_timing(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the ``incoming`` changes that are newer or older than the latest in ``history``."""
    sequence = F.struct(*ORDER_LINES.sequence_by)
    prior_changes = with_natural_key(_prefilter_affected_changes(history, incoming))
    latest_sequences = prior_changes.groupBy(LINE_KEY).agg(
        F.max(sequence).alias("held")
    )
    timing = (
        F.when(F.isnull("held"), "new_key")
        .when(sequence > F.col("held"), "newer")
        .when(sequence == F.col("held"), "tied")
        .otherwise("stale")
    )
    lag_seconds = whole_seconds_between(
        F.col("cdc_sequence_ts"), F.col("held.cdc_sequence_ts")
    )
    return (
        join_skewed(with_natural_key(incoming), latest_sequences, [LINE_KEY], "left")
        .withColumn("timing", timing)
        .groupBy("event_source", "cdc_operation", "timing")
        .agg(
            F.count("*").alias("change_count"),
            F.count_distinct(LINE_KEY).alias("key_count"),
            F.max(F.when(F.col("timing") == "stale", lag_seconds)).alias(
                "max_seconds_behind"
            ),
        )
    )


def summarize_status_transitions(
    changes: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the count and average duration of each order line status transition.

    Passing the precomputed ``hot_lines`` as ``hot_keys`` saves a pass over the changes.
    """
    # Changes that tie on the sort columns up to the status are adjacent and form no transition.
    order_by = ORDER_LINES.change_order[
        : ORDER_LINES.change_order.index("order_status") + 1
    ]
    statuses = (
        ORDER_LINES.pack(changes)
        .filter(has_text("order_status"))
        .select(LINE_KEY, *order_by)
    )
    lags = {
        "from_status": lag_value("order_status"),
        "since": lag_value("cdc_sequence_ts"),
    }
    total_seconds = F.sum(
        seconds_between(F.col("since"), F.col("cdc_sequence_ts"))
    ).cast("double")
    return (
        scan_groups(
            statuses,
            [LINE_KEY],
            order_by,
            lags,
            merge_ties=lambda df: df.distinct(),
            hot=hot_keys,
        )
        .filter(F.col("from_status") != F.col("order_status"))
        .groupBy("from_status", F.col("order_status").alias("to_status"))
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct(LINE_KEY).alias("key_count"),
            (total_seconds / F.count("*") / 3600).alias("avg_hours"),
        )
    )


def find_hot_keys(changes: DataFrame, min_share: float) -> DataFrame:
    """Find customers, products and lines with roughly ``min_share`` or more of all changes."""
    columns = ["customer_id", "stock_code", LINE_KEY]
    hot_keys = find_frequent_values(
        with_natural_key(changes), columns, min_share, error=min_share / 10
    )
    value = F.when(F.col("column_name") == LINE_KEY, F.sha2("value", 256)).otherwise(
        F.col("value")
    )
    return hot_keys.withColumn("value", value).toDF(
        "key_name", "key_value", "estimated_changes"
    )


def _prefilter_affected_changes(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the full history of the keys in ``incoming``, and possibly of false-positive keys."""
    prior_changes = prefilter_by_keys(
        with_natural_key(history), with_natural_key(incoming).select(LINE_KEY)
    )
    return with_hashed_key(prior_changes)
