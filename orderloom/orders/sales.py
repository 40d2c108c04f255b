"""Gross sales aggregations over active order lines. Credit notes are not subtracted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.text import has_text
from orderloom.functions.times import hour_start

DAILY_SALES_KEY = ("order_date", "country")
GROSS_SALES = "gross_sales_amount"


def filter_lines_with_country(lines: DataFrame) -> DataFrame:
    """Keep lines that have a country; the rest are excluded from all per-country metrics."""
    return lines.filter(has_text("country"))


def line_total_aggregates() -> list[Column]:
    """Return the additive aggregates: line count, units sold and gross sales."""
    return [
        F.count("*").alias("order_lines_count"),
        F.sum("quantity").alias("units_sold"),
        money.total("line_amount").alias(GROSS_SALES),
    ]


def daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units and amounts by order date and country.

    Spark shuffles a distinct count by the counted value first, so even a heavily skewed country
    is distributed across all tasks.
    """
    line_count, units_sold, gross_sales = line_total_aggregates()
    filtered_df = filter_lines_with_country(lines).dropna(subset="order_date")
    daily_df = filtered_df.groupBy(*DAILY_SALES_KEY).agg(
        F.count_distinct("invoice_no").alias("orders_count"),
        line_count,
        F.count_distinct("customer_id").alias("customers_count"),
        units_sold,
        gross_sales,
        money.mean_price("unit_price").alias("avg_unit_price"),
        F.count_if(has_text("promo_code")).alias("promo_order_lines_count"),
        F.max("invoice_timestamp").alias("latest_invoice_ts"),
    )
    return daily_df.withColumn(
        "avg_order_value", money.divide_amount(GROSS_SALES, "orders_count")
    )


def hourly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, units and amounts by invoice hour and country."""
    hour = hour_start("invoice_timestamp").alias("sales_hour")
    return (
        filter_lines_with_country(lines)
        .groupBy(hour, "country")
        .agg(*line_total_aggregates())
    )
