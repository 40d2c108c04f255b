"""Customer value, cohort retention and promotion performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.times import month_start
from orderloom.operators.ranking import quantile_bucket_desc
from orderloom.operators.skew import HotKeys, join_skewed
from orderloom.orders.sales import GROSS_SALES
from orderloom.storage.scratch import materialize


def compute_customer_metrics(lines: DataFrame) -> DataFrame:
    """Compute first and last order date, recency, order count and spend per known customer.

    Recency is measured in days up to the latest order date in the input, including guest orders.
    """
    customers = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("invoice_no").alias("orders_count"),
        money.total("line_amount").alias(GROSS_SALES),
    )
    customers = materialize(customers, "customers")
    as_of_date = customers.select(F.max("last_order_date")).scalar()
    return customers.dropna(subset="customer_id").select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        F.datediff(as_of_date, "last_order_date").alias("recency_days"),
        "orders_count",
        GROSS_SALES,
    )


def with_spend_decile(customers: DataFrame) -> DataFrame:
    """Add ``spend_decile`` to the output of ``compute_customer_metrics`` (1 = highest spend)."""
    return customers.withColumn(
        "spend_decile", quantile_bucket_desc(customers, GROSS_SALES, 10)
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first-order month.

    Both windows have one row per month, so partition size is bounded by the number of months.
    """
    monthly_spend = (
        lines.dropna(subset="customer_id")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(money.total("line_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    month_offset = (
        F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (
        monthly_spend.groupBy("cohort_month", month_offset)
        .agg(
            F.count("*").alias("active_customers"),
            money.total("amount").alias(GROSS_SALES),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "month_offset",
            "active_customers",
            "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            GROSS_SALES,
        )
    )


def compare_promotions(lines: DataFrame) -> DataFrame:
    """Aggregate orders, customers, first-time customers and sales by promotion code.

    Lines with a null code are grouped under the empty string.
    """
    promo_code = F.ifnull("promo_code", F.lit("")).alias("promo_code")
    orders = lines.groupBy(promo_code, "invoice_no", "customer_id").agg(
        F.count("*").alias("lines"),
        money.total("line_amount").alias("amount"),
        F.min("order_date").alias("day"),
    )
    orders = materialize(orders, "promo-orders")
    sales = orders.groupBy("promo_code").agg(
        F.sum("lines").alias("order_lines_count"),
        F.count_distinct("invoice_no").alias("orders_count"),
        money.total("amount").alias(GROSS_SALES),
    )
    first_uses = orders.groupBy("customer_id", "promo_code").agg(
        F.min("day").alias("first_use")
    )
    first_orders = orders.groupBy("customer_id").agg(F.min("day").alias("debut"))
    customer_counts = (
        join_skewed(
            first_uses,
            first_orders,
            ["customer_id"],
            hot=HotKeys.of(orders, ["customer_id"]),
        )
        .groupBy("promo_code")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("first_use") == F.col("debut")).alias("newcomers"),
        )
    )
    return sales.join(customer_counts, "promo_code", "left").select(
        "promo_code",
        "order_lines_count",
        "orders_count",
        F.zeroifnull("customers").alias("customers_count"),
        F.zeroifnull("newcomers").alias("new_customers_count"),
        GROSS_SALES,
        (F.col(GROSS_SALES) / F.col("orders_count")).alias("avg_order_value"),
    )
