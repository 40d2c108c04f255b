"""Product reports: sales rankings, price outliers, frequent itemsets and stock code aliases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.times import month_start
from orderloom.operators.components import find_connected_components
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.operators.ranking import (
    exact_median,
    mode_by_group,
    cumulative_totals_desc,
)
from orderloom.operators.skew import HotKeys, join_skewed
from orderloom.orders.changes import LINE_KEY, with_hashed_key, with_natural_key
from orderloom.orders.sales import GROSS_SALES, filter_lines_with_country
from orderloom.storage.scratch import materialize


def get_top_products(lines: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` products by sales for each month and country.

    Spark pushes the rank limit down into each task, so at most ``top`` products per task and
    group are shuffled.
    """
    window = Window.partitionBy("order_month", "country")
    return (
        filter_lines_with_country(lines)
        .groupBy(
            month_start("order_date").alias("order_month"), "country", "stock_code"
        )
        .agg(
            money.total("line_amount").alias(GROSS_SALES),
            F.sum("quantity").alias("units_sold"),
        )
        .withColumn(
            "sales_rank",
            F.row_number().over(window.orderBy(F.desc(GROSS_SALES), "stock_code")),
        )
        .filter(F.col("sales_rank") <= top)
        .select(
            "order_month",
            "country",
            "sales_rank",
            "stock_code",
            GROSS_SALES,
            "units_sold",
        )
    )


def summarize_products(lines: DataFrame) -> DataFrame:
    """Compute each product's most common description, median price, sales and cumulative share."""
    product_key = ["stock_code"]
    required_cols = [
        "product_description",
        "unit_price",
        "invoice_no",
        "quantity",
        "line_amount",
    ]
    lines = materialize(lines.select(*product_key, *required_cols), "lines")
    sales = lines.groupBy(*product_key).agg(
        F.count_distinct("invoice_no").alias("orders_count"),
        F.sum("quantity").alias("units_sold"),
        money.total("line_amount").alias(GROSS_SALES),
    )
    sales = materialize(sales, "products")
    return (
        join_skewed(sales, _compute_cumulative_shares(sales), [GROSS_SALES])
        .join(mode_by_group(lines, product_key, "product_description"), product_key)
        .join(exact_median(lines, product_key, "unit_price"), product_key)
        .select(
            *product_key,
            "product_description",
            F.col("median").alias("median_unit_price"),
            "orders_count",
            "units_sold",
            GROSS_SALES,
            "cumulative_share",
        )
    )


def find_overpriced_lines(lines: DataFrame, factor: float) -> DataFrame:
    """Return lines whose unit price is at least ``factor`` times the product's median price.

    A price sent in cents passes validation and inflates daily sales. ``excess_amount`` is the line
    amount minus its value at the median price. Products with a median price of 0 are skipped.
    """
    required_cols = ["order_date", "country", "stock_code", "quantity", "unit_price"]
    lines = materialize(
        with_natural_key(lines).select(LINE_KEY, *required_cols), "lines"
    )
    median_prices = exact_median(lines, ["stock_code"], "unit_price").filter(
        F.col("median") > 0
    )
    excess_amount = F.col("quantity") * (F.col("unit_price") - F.col("median"))
    return (
        join_skewed(lines, median_prices, ["stock_code"])
        .filter(F.col("unit_price") >= factor * F.col("median"))
        .select(
            *lines.columns,
            F.col("median").alias("median_unit_price"),
            excess_amount.alias("excess_amount"),
        )
        .transform(with_hashed_key)
    )


def find_products_bought_together(
    lines: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Find all frequent itemsets of two or more products, treating each invoice as a basket."""
    itemsets = find_frequent_itemsets(
        lines, "invoice_no", "stock_code", min_baskets, min_support
    )
    return itemsets.select(
        F.col("items").alias("stock_codes"),
        F.size("items").alias("set_size"),
        "basket_count",
        "support",
    )


def group_stock_code_aliases(lines: DataFrame) -> DataFrame:
    """Group stock codes into connected components linked by shared descriptions.

    Each code gets an edge to the smallest code for each of its descriptions. This yields the same
    components as linking all pairs, with only one edge per code and description.
    """
    descriptions = materialize(
        lines.select("stock_code", "product_description").distinct(), "names"
    )
    min_codes = descriptions.groupBy("product_description").agg(
        F.min("stock_code").alias("hub")
    )
    edges = join_skewed(descriptions, min_codes, ["product_description"]).select(
        "stock_code", "hub"
    )
    components = find_connected_components(edges).toDF("stock_code", "group_code")
    grouped_codes = (
        descriptions.select("stock_code")
        .distinct()
        .join(components, "stock_code", "left")
        .withColumn("group_code", F.coalesce("group_code", "stock_code"))
    )
    group_key = ["group_code"]
    alias_counts = components.groupBy(*group_key).count()
    joined = join_skewed(
        grouped_codes,
        alias_counts,
        group_key,
        "left",
        HotKeys.of(components, group_key),
    )
    return joined.select(
        "stock_code", *group_key, (F.zeroifnull("count") + 1).alias("group_size")
    )


def _compute_cumulative_shares(products: DataFrame) -> DataFrame:
    """For each sales amount, compute the share of total sales from products at or above it."""
    # Whole cents sum exactly as doubles.
    total_cents = F.sum(F.rint(F.col(GROSS_SALES) * 100))
    share = F.try_divide("top", products.select(total_cents).scalar())
    cumulative_totals = cumulative_totals_desc(products, GROSS_SALES, total_cents)
    return cumulative_totals.select(GROSS_SALES, share.alias("cumulative_share"))
