"""Invoice and monthly sales aggregates, and daily sales trends."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.times import month_start
from orderloom.orders.sales import (
    DAILY_SALES_KEY,
    GROSS_SALES,
    line_total_aggregates,
    filter_lines_with_country,
)
from orderloom.storage.scratch import materialize


def roll_up_invoices(lines: DataFrame) -> DataFrame:
    """Aggregate lines by invoice, flagging inconsistent customer, country or date values."""
    header_cols = {
        "customer_id": F.col("customer_id"),
        "country": F.nullif("country", F.lit("")),
        "order_date": F.col("order_date"),
    }
    is_consistent = {
        name: F.min(col).eqNullSafe(F.max(col)) for name, col in header_cols.items()
    }
    return lines.groupBy("invoice_no").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units_sold"),
        money.total("line_amount").alias("invoice_amount"),
        F.min("invoice_timestamp").alias("first_invoice_ts"),
        *(
            F.when(is_consistent[c], F.min(header_cols[c])).alias(c)
            for c in ("customer_id", "country")
        ),
        F.least(*is_consistent.values()).alias("is_consistent"),
    )


def build_sales_cube(lines: DataFrame) -> DataFrame:
    """Cube sales by month and country, with exact distinct counts at every grain."""
    # Pre-aggregate to invoice level because the cube expands each row twelve times (four
    # grouping sets, three aggregate groups).
    invoices = (
        filter_lines_with_country(lines)
        .withColumn("order_month", month_start("order_date"))
        .groupBy("order_month", "country", "invoice_no", "customer_id")
        .agg(*line_total_aggregates())
    )
    grain = F.lit(["month_country", "month", "country", "total"])[
        F.grouping_id().cast("int")
    ]
    cube = invoices.cube("order_month", "country").agg(
        F.count_distinct("invoice_no").alias("orders_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        F.sum("order_lines_count").alias("order_lines_count"),
        F.sum("units_sold").alias("units_sold"),
        money.total(GROSS_SALES).alias(GROSS_SALES),
        grain.alias("grain"),
    )
    return cube.select("grain", *cube.columns[:-1])


def compute_sales_trend(daily_sales: DataFrame) -> DataFrame:
    """Compute trailing, month-to-date and week-over-week metrics; missing days count as 0."""
    sales = F.col(GROSS_SALES)
    mtd_window = Window.partitionBy("country", month_start("order_date")).orderBy(
        "order_date"
    )
    prior_week_sales = F.max(sales).over(_trailing_days_window(7, 7))
    return daily_sales.select(
        *DAILY_SALES_KEY,
        sales,
        money.total(sales, over=_trailing_days_window(6)).alias("sales_7d"),
        money.total(sales, over=_trailing_days_window(27)).alias("sales_28d"),
        money.total(sales, over=mtd_window).alias("sales_month_to_date"),
        F.try_divide(sales, prior_week_sales).alias("week_over_week"),
    )


def score_order_anomalies(daily_sales: DataFrame, weeks: int) -> DataFrame:
    """Score daily order counts against the same weekday in the previous ``weeks`` weeks.

    Scores use the median and median absolute deviation. Missing days count as zero orders, and
    days without a full lookback period are excluded.
    """
    daily_sales = materialize(
        daily_sales.select(*DAILY_SALES_KEY, "orders_count"), "daily-orders"
    )
    first_date = daily_sales.select(F.min("order_date")).scalar()
    weekday_window = _trailing_days_window(7 * weeks, 7).partitionBy(
        "country", F.weekday("order_date")
    )
    prior_counts = F.collect_list("orders_count").over(weekday_window)
    zero_padding = F.array_repeat(F.lit(0).cast("bigint"), weeks - F.size("seen"))
    deviations = F.transform(
        "history", lambda count: F.abs(count - F.col("expected_orders"))
    )
    residual = F.col("orders_count") - F.col("expected_orders")
    return (
        daily_sales.withColumn("seen", prior_counts)
        .filter(F.datediff("order_date", first_date) >= 7 * weeks)
        .withColumn("history", F.concat("seen", zero_padding))
        .withColumn("expected_orders", _median(F.col("history"), weeks))
        .withColumn("spread", _median(deviations, weeks))
        .withColumn("anomaly_score", residual / F.greatest("spread", F.lit(1.0)))
        .drop("seen", "history")
    )


def build_daily_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Build line counts and HyperLogLog sketches of customers and invoices per day and country.

    Each sketch uses at most ``2 ** precision`` bytes. The default gives about 0.8% relative error.
    """
    return (
        filter_lines_with_country(lines)
        .groupBy(*DAILY_SALES_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", precision).alias("customers"),
            F.hll_sketch_agg("invoice_no", precision).alias("orders"),
        )
    )


def estimate_trailing_activity(sketches: DataFrame, days: int) -> DataFrame:
    """Merge ``build_daily_sketches`` output over the ``days`` calendar days ending on each date."""
    window = _trailing_days_window(days - 1)
    return sketches.select(
        *DAILY_SALES_KEY,
        F.sum("lines").over(window).alias(f"order_lines_{days}d"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(
                f"{name}_{days}d"
            )
            for name in ("customers", "orders")
        ),
    )


def _trailing_days_window(max_days_back: int, min_days_back: int = 0) -> WindowSpec:
    """Build a trailing date window per country. One row per day keeps partition size bounded."""
    window = Window.partitionBy("country").orderBy(F.unix_date("order_date"))
    return window.rangeBetween(-max_days_back, -min_days_back)


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2
