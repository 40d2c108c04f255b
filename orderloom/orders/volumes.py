"""Per-layer row count metrics for operational monitoring."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.rescue import RESCUED_DATA_COLUMN
from orderloom.orders.changes import (
    DELETE,
    UPSERT,
    to_changes,
    change_operation,
    get_active_keys,
)
from orderloom.orders.cleaning import COLUMN_RENAMES
from orderloom.orders.schema import RAW_COLUMNS
from orderloom.orders.validation import (
    EVENT_DEDUP_KEY,
    filter_valid_rows,
    with_rejection_reason,
)

# Maps each quality summary metric to its reporting group.
METRIC_GROUPS = {
    "clean_rows": "quality",
    "clean_rescued_rows": "quality",
    "rejected_rows": "quality",
    "valid_final_rows": "quality",
    "cdc_upsert_rows": "cdc",
    "cdc_delete_rows": "cdc",
    "latest_state_rows": "latest_state",
}


def with_validation_outcome(clean_df: DataFrame) -> DataFrame:
    """Add a ``rejection_reason`` to rejected rows and a ``cdc_operation`` to valid rows."""
    operation = F.when(F.isnull("rejection_reason"), change_operation())
    return with_rejection_reason(clean_df).withColumn("cdc_operation", operation)


def outcome_counts(*names: str) -> list[Column]:
    """Return the named (or all) counts over ``with_validation_outcome`` rows; 0 if none match."""
    counts = {
        "clean_rows": F.count("*"),
        "rescued_rows": F.count_if("has_rescued_data"),
        "rejected_rows": F.count("rejection_reason"),
        "upsert_rows": F.count_if(F.col("cdc_operation") == UPSERT),
        "delete_rows": F.count_if(F.col("cdc_operation") == DELETE),
    }
    return [counts[name].alias(name) for name in names or counts]


def count_event_copies(clean_df: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct event. Rejected events have a null ``cdc_operation``.

    Row counts for the clean, rejected, final and change layers all derive from this single pass.
    """
    grouped = with_validation_outcome(clean_df).groupBy(
        *EVENT_DEDUP_KEY, "has_rescued_data", "cdc_operation"
    )
    return grouped.agg(F.count("*").alias("copies"))


def summarise_tables(
    clean_df: DataFrame,
    rejected_df: DataFrame,
    final_df: DataFrame,
    changes_df: DataFrame,
    latest_df: DataFrame,
) -> DataFrame:
    """Build the quality summary by counting each of the five stored tables separately."""
    rescued_count = count_rows_where(F.col("has_rescued_data"))
    return _union_all(
        _aggregate_metrics(
            clean_df, {"clean_rows": F.count("*"), "clean_rescued_rows": rescued_count}
        ),
        _aggregate_metrics(rejected_df, {"rejected_rows": F.count("*")}),
        _aggregate_metrics(final_df, {"valid_final_rows": F.count("*")}),
        _aggregate_metrics(changes_df, _operation_counts()),
        _aggregate_metrics(latest_df, {"latest_state_rows": F.count("*")}),
    )


def summarise_events(clean_df: DataFrame) -> DataFrame:
    """Build the quality summary from clean rows alone, in one pass by event and one by line."""
    copies = F.col("copies")
    event_metrics = {
        "clean_rows": F.zeroifnull(F.sum(copies)),
        "clean_rescued_rows": count_rows_where(F.col("has_rescued_data"), copies),
        "rejected_rows": F.zeroifnull(
            count_rows_where(F.isnull("cdc_operation"), copies)
        ),
        "valid_final_rows": F.count("cdc_operation"),
        **_operation_counts(copies),
    }
    return _union_all(
        _aggregate_metrics(count_event_copies(clean_df), event_metrics),
        _aggregate_metrics(
            get_active_keys(to_changes(filter_valid_rows(clean_df))),
            {"latest_state_rows": F.count("*")},
        ),
    )


def count_rows_where(condition: Column, weight: Column | int = 1) -> Column:
    """Return an aggregate that counts the rows matching ``condition``, weighted by ``weight``.

    The result is null if no row has a non-null condition, which distinguishes "no data" from zero.
    """
    return F.sum(condition.cast("bigint") * weight)


def get_layers_by_name(raw_df: DataFrame, clean_df: DataFrame) -> dict[str, DataFrame]:
    """Return the raw and clean layers, keyed by the names used in reports."""
    return {"bronze": raw_df.select(*RAW_COLUMNS), "silver_clean": clean_df}


def build_schema_audit(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """List the columns of the raw and clean layers, each with its layer's row counts."""
    return _union_all(
        *(
            _audit_layer(name, df)
            for name, df in get_layers_by_name(raw_df, clean_df).items()
        )
    )


def _audit_layer(layer: str, df: DataFrame) -> DataFrame:
    rescued_col = (
        RESCUED_DATA_COLUMN
        if RESCUED_DATA_COLUMN in df.columns
        else COLUMN_RENAMES[RESCUED_DATA_COLUMN]
    )
    counts_df = df.agg(
        F.lit(layer).alias("source_layer"),
        F.count("*").alias("row_count"),
        count_rows_where(F.isnotnull(rescued_col)).alias("rescued_row_count"),
    )
    return counts_df.withColumn("column_name", F.explode(F.lit(df.columns)))


def _operation_counts(weight: Column | int = 1) -> dict[str, Column]:
    return {
        f"cdc_{operation.lower()}_rows": count_rows_where(
            F.col("cdc_operation") == operation, weight
        )
        for operation in (UPSERT, DELETE)
    }


def _aggregate_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Aggregate ``df`` in a single pass and unpivot to one row per metric."""
    group_map = F.map_from_arrays(
        F.lit(list(metrics)), F.lit([METRIC_GROUPS[name] for name in metrics])
    )
    return (
        df.agg(*(expr.alias(name) for name, expr in metrics.items()))
        .unpivot([], list(metrics), "metric_name", "metric_value")
        .select(group_map[F.col("metric_name")].alias("metric_group"), "*")
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, dfs)
