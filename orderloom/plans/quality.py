"""Queries that report data quality metrics for each layer and enforce quality rules."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.expectations import (
    Expectation,
    ExpectationFailed,
    evaluate_expectations,
    violated_warn_rules,
)
from orderloom.orders.rules import (
    CHANGE_RULES,
    COUNTRY_PRESENT,
    DATE_PRESENT,
    EVENT_RULES,
    SALES_RULES,
)
from orderloom.orders.validation import distinct_events
from orderloom.orders.volumes import summarise_events
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.datasets import EVENTS, NEW_EVENTS
from orderloom.sources.layers import Layers
from orderloom.storage.scratch import new_scratch_path
from orderloom.storage.table import Table

REPORTED_RULES = {
    "silver_orders_clean": (*EVENT_RULES, COUNTRY_PRESENT),
    "silver_orders_final": EVENT_RULES,
    "silver_orders_cdc_source": CHANGE_RULES,
    "gold_daily_sales": SALES_RULES,
}
SCREENING_RULES = (replace(COUNTRY_PRESENT, action="drop"), *EVENT_RULES)


def ops_orders_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write row count metrics for the clean, rejected, final, change and latest layers."""
    metrics_df = summarise_events(Layers(spark, data_dir).clean)
    return Warehouse.scratch(spark).summary.replace(metrics_df).read()


def expectations_report(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Sequence[Expectation]] = REPORTED_RULES,
) -> DataFrame:
    """Write passed and failed row counts for each layer and quality rule."""
    layers = Layers(spark, data_dir)
    datasets = {
        "silver_orders_clean": layers.clean,
        "silver_orders_final": distinct_events(layers.valid),
        "silver_orders_cdc_source": layers.changes,
        "gold_daily_sales": layers.daily_sales,
    }
    count_dfs = [
        evaluate_expectations(datasets[name], dataset_rules).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, dataset_rules in rules.items()
    ]
    metrics_table = Table(spark, new_scratch_path(spark, "metrics"))
    return metrics_table.replace(reduce(DataFrame.union, count_dfs)).read()


def expectations_drop_and_warn(
    spark: SparkSession, data_dir: str, rules: Sequence[Expectation] = SCREENING_RULES
) -> DataFrame:
    """Write the clean rows that pass the drop rules, flagged with any warn rules they violate."""
    flagged_df = Layers(spark, data_dir).clean.withColumn(
        "warnings", violated_warn_rules(rules)
    )
    return (
        Table(spark, new_scratch_path(spark, "screened"), rules=rules)
        .replace(flagged_df)
        .read()
    )


def expectations_fail_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt three updates (one unvalidated) on a table with a fail rule and report on each."""
    initial = Layers(spark, data_dir)
    combined = Layers(spark, data_dir, EVENTS, NEW_EVENTS)
    rules = [replace(DATE_PRESENT, action="fail")]
    target = Table(spark, new_scratch_path(spark, "guarded"), rules=rules)
    return _attempt_updates(target, [initial.valid, combined.clean, combined.valid])


def _attempt_updates(target: Table, updates: Sequence[DataFrame]) -> DataFrame:
    """Overwrite the target with each update; fail rule violations are reported, not raised."""
    report_dfs = []
    for update_no, update_df in enumerate(updates, start=1):
        try:
            target.replace(update_df)
            failed_rule = None
        except ExpectationFailed as exc:
            failed_rule = exc.rule.name
        target_df = target.read() if target.version() else update_df.limit(0)
        report_dfs.append(
            target_df.agg(
                F.lit(update_no).alias("update_no"),
                F.lit(failed_rule is None).alias("succeeded"),
                F.lit(failed_rule).cast("string").alias("failed_rule"),
                F.count("*").alias("target_rows"),
            )
        )
    return reduce(DataFrame.union, report_dfs)
