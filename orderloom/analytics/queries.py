"""Business report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import customers, products, returns, sales
from orderloom.sources.layers import Layers
from orderloom.storage.scratch import new_scratch_path
from orderloom.storage.table import Table


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live order lines by invoice, flagging invoices with inconsistent lines."""
    return sales.roll_up_invoices(Layers(spark, data_dir).lines)


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and country with subtotals and a grand total."""
    return sales.build_sales_cube(Layers(spark, data_dir).lines)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trailing, month-to-date and week-over-week metrics to each country's daily sales."""
    return sales.compute_sales_trend(Layers(spark, data_dir).daily_sales)


def daily_orders_anomalies(
    spark: SparkSession, data_dir: str, weeks: int = 8
) -> DataFrame:
    """Score daily order counts against the same weekday in prior weeks to detect spikes."""
    return sales.score_order_anomalies(Layers(spark, data_dir).daily_sales, weeks)


def approx_active_customers(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate distinct customers and orders over a trailing window from stored daily sketches."""
    sketch_table = Table(spark, new_scratch_path(spark, "sketches"))
    sketch_table.replace(sales.build_daily_sketches(Layers(spark, data_dir).lines))
    return sales.estimate_trailing_activity(sketch_table.read(), days)


def daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract credit notes from gross sales for each day and country."""
    layers = Layers(spark, data_dir)
    return returns.compute_net_sales(layers.lines, layers.credits)


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line to the customer's most recent prior purchase of that product."""
    layers = Layers(spark, data_dir)
    return returns.match_returns(layers.lines, layers.credits)


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, order count, spend and spend decile."""
    return customers.with_spend_decile(
        customers.compute_customer_metrics(Layers(spark, data_dir).lines)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    return customers.compute_cohort_retention(Layers(spark, data_dir).lines)


def promo_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promotion codes by orders, customers, first-time customers and sales."""
    return customers.compare_promotions(Layers(spark, data_dir).lines)


def top_products_by_country(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank the best-selling products for each month and country."""
    return products.get_top_products(Layers(spark, data_dir).lines, top)


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's most common description, median price, sales and cumulative share."""
    return products.summarize_products(Layers(spark, data_dir).lines)


def suspect_unit_prices(
    spark: SparkSession, data_dir: str, factor: float = 20.0
) -> DataFrame:
    """List live order lines priced far above their product's median, which inflate daily sales."""
    return products.find_overpriced_lines(Layers(spark, data_dir).lines, factor)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 3, min_support: float = 0.001
) -> DataFrame:
    """Find all sets of two or more products that are frequently ordered together."""
    return products.find_products_bought_together(
        Layers(spark, data_dir).lines, min_baskets, min_support
    )


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes transitively linked by shared descriptions as aliases of one product."""
    return products.group_stock_code_aliases(Layers(spark, data_dir).lines)
