"""Returns reports. Credit notes have separate keys and no sale reference; daily sales omit them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.operators.asof import as_of_join
from orderloom.orders.changes import LINE_KEY, with_natural_key
from orderloom.orders.sales import (
    DAILY_SALES_KEY,
    GROSS_SALES,
    filter_lines_with_country,
)


def compute_net_sales(lines: DataFrame, credit_lines: DataFrame) -> DataFrame:
    """Compute gross sales minus credit line amounts for each day and country."""
    sales = lines.select(*DAILY_SALES_KEY, F.col("line_amount").alias("sold"))
    returns = credit_lines.select(
        *DAILY_SALES_KEY, F.abs("line_amount").alias("returned")
    )
    return (
        filter_lines_with_country(sales.unionByName(returns, allowMissingColumns=True))
        .groupBy(*DAILY_SALES_KEY)
        .agg(
            money.total("sold").alias(GROSS_SALES),
            F.count("returned").alias("credit_lines"),
            money.total("returned").alias("returned_amount"),
            money.total(F.coalesce("sold", -F.col("returned"))).alias(
                "net_sales_amount"
            ),
        )
    )


def match_returns(lines: DataFrame, credit_lines: DataFrame) -> DataFrame:
    """As-of join each credit line to the customer's most recent purchase of that product."""
    join_keys = ["customer_id", "stock_code"]
    required_cols = [
        *join_keys,
        "invoice_timestamp",
        "invoice_no",
        LINE_KEY,
        "quantity",
    ]
    returns, sales = (
        with_natural_key(df).select(*required_cols) for df in (credit_lines, lines)
    )
    return as_of_join(
        returns, sales, join_keys, "invoice_timestamp", ["invoice_no"]
    ).select(
        F.sha2(LINE_KEY, 256).alias("return_key"),
        F.abs(F.col("quantity").cast("bigint")).alias("returned_units"),
        F.sha2(f"match.{LINE_KEY}", 256).alias("sale_key"),
        F.col("match.quantity").cast("bigint").alias("sold_units"),
        F.datediff("invoice_timestamp", "match.invoice_timestamp").alias(
            "days_to_return"
        ),
    )
