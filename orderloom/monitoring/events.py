"""Data quality reports that trace invalid, incomplete, late and duplicate events."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.parsing import parse_json_object
from orderloom.functions.text import has_text
from orderloom.functions.times import month_start, whole_seconds_between
from orderloom.operators.profile import profile_columns
from orderloom.orders.changes import DELETE, UPSERT
from orderloom.orders.validation import (
    EVENT_DEDUP_KEY,
    VALIDATION_RULES,
    all_rejection_reasons,
)
from orderloom.orders.volumes import (
    outcome_counts,
    get_layers_by_name,
    count_rows_where,
    count_event_copies,
    with_validation_outcome,
)

# The field name used to report rescued data that is not a JSON object.
UNPARSED = "_unparsed"


def summarize_rescued_fields(raw: DataFrame) -> DataFrame:
    """Return each rescued field's counts, most frequent value and ingest time range."""
    rescued_data = F.col("_rescued_data")
    fields = F.coalesce(
        parse_json_object(rescued_data), F.create_map(F.lit(UNPARSED), rescued_data)
    )
    value_counts = (
        raw.filter(rescued_data.isNotNull())
        .select(F.explode(fields).alias("field_name", "value"), "ingest_ts")
        .groupBy("field_name", "value")
        .agg(F.count("*").alias("findings"), *_ingest_period())
    )
    by_frequency = F.when(F.isnotnull("value"), F.struct(-F.col("findings"), "value"))
    return value_counts.groupBy("field_name").agg(
        F.sum("findings").alias("finding_count"),
        F.count("value").alias("distinct_values"),
        F.min(by_frequency)["value"].alias("top_value"),
        F.min("first_ingest_ts").alias("first_ingest_ts"),
        F.max("last_ingest_ts").alias("last_ingest_ts"),
    )


def profile_column_coverage(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """The nulls, blanks and distinct values of every raw and clean column."""
    profiles = [
        profile_columns(df).select(F.lit(name).alias("source_layer"), "*")
        for name, df in get_layers_by_name(raw, clean).items()
    ]
    return reduce(DataFrame.union, profiles)


def count_rule_violations(clean: DataFrame) -> DataFrame:
    """Count rule violations per source and reason, including those masked by an earlier rule."""
    # After this aggregation, each source has at most one row per subset of the seven reasons.
    reason_counts = clean.groupBy(
        "event_source", all_rejection_reasons().alias("reasons")
    ).count()
    row_count = F.col("count")
    rejected_count = F.sum(F.when(F.col("place") == 0, row_count).otherwise(0))
    return (
        reason_counts.withColumn(
            "source_rows", F.sum(row_count).over(Window.partitionBy("event_source"))
        )
        .filter(F.col("reasons") != "")
        .withColumn("reasons", F.split("reasons", ","))
        .select("*", F.posexplode("reasons").alias("place", "rejection_reason"))
        .groupBy("event_source", "rejection_reason")
        .agg(
            F.sum(row_count).alias("breaking_rows"),
            rejected_count.alias("rejected_rows"),
            F.sum(F.when(F.size("reasons") == 1, row_count).otherwise(0)).alias(
                "only_reason_rows"
            ),
            (rejected_count / F.max("source_rows")).alias("rejected_share"),
        )
    )


def compute_batch_quality(clean: DataFrame) -> DataFrame:
    """Compute the quality metrics and most frequent rejection reason of each ingest batch."""
    reason_counts = [
        F.struct(
            F.count_if(F.col("rejection_reason") == reason).alias("rows"),
            F.lit(-index).alias("preference"),
            F.lit(reason).alias("reason"),
        )
        for index, reason in enumerate(sorted(VALIDATION_RULES))
    ]
    rejected_count = F.count("rejection_reason")
    return (
        with_validation_outcome(clean)
        .groupBy("ingest_batch_id")
        .agg(
            *outcome_counts(),
            F.when(rejected_count > 0, F.greatest(*reason_counts)["reason"]).alias(
                "top_reason"
            ),
            (rejected_count / F.count("*")).alias("rejected_share"),
            *_ingest_period(),
        )
    )


def find_duplicate_events(valid: DataFrame) -> DataFrame:
    """Find duplicate events and flag those that differ in fields ignored by deduplication."""
    ignored_fields = F.struct("product_description", "country")
    return (
        valid.groupBy(*EVENT_DEDUP_KEY)
        .agg(
            F.count("*").alias("copy_count"),
            F.count_distinct("ingest_batch_id").alias("batch_count"),
            *_ingest_period(),
            (F.min(ignored_fields) != F.max(ignored_fields)).alias("copies_disagree"),
        )
        .filter(F.col("copy_count") > 1)
    )


def reconcile_layers(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Count rows per order date at each pipeline stage between raw events and daily sales."""
    copies = F.col("copies")
    operation = F.col("cdc_operation")
    in_gold = has_text("country")
    events = count_event_copies(clean).withColumn(
        "order_date", F.to_date("invoice_timestamp")
    )
    event_counts = events.groupBy("order_date").agg(
        F.sum(copies).alias("clean_rows"),
        count_rows_where(operation.isNull(), copies).alias("rejected_rows"),
        count_rows_where(operation.isNotNull(), copies - 1).alias("duplicate_rows"),
        F.count(operation).alias("final_rows"),
        count_rows_where(operation == UPSERT, copies).alias("upsert_rows"),
        count_rows_where(operation == DELETE, copies).alias("delete_rows"),
    )
    line_counts = lines.groupBy("order_date").agg(
        F.count("*").alias("live_lines"),
        F.count_if(~in_gold).alias("lines_without_country"),
        F.count_if(in_gold).alias("gold_lines"),
    )
    return event_counts.join(line_counts, "order_date", "left").fillna(0)


def estimate_ingest_lag(clean: DataFrame, rank_error: float) -> DataFrame:
    """Estimate percentiles of the invoice-to-ingest lag in seconds, per source and month."""
    lag = whole_seconds_between(F.col("invoice_timestamp"), F.col("ingest_ts"))
    percents = (50, 90, 99)
    percentiles = F.percentile_approx(
        "lag", [p / 100 for p in percents], int(1 / rank_error)
    )
    return (
        clean.withColumn("lag", lag)
        .groupBy("event_source", month_start("ingest_ts").alias("ingest_month"))
        .agg(
            F.count("lag").alias("row_count"),
            F.min("lag").alias("min_lag"),
            *(
                percentiles[i].alias(f"p{percent}_lag")
                for i, percent in enumerate(percents)
            ),
            F.max("lag").alias("max_lag"),
        )
        .filter(F.col("row_count") > 0)
    )


def _ingest_period() -> list[Column]:
    return [
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    ]
