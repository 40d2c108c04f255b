"""Reports on issues that distort daily sales: restatements and country spelling variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.times import month_start
from orderloom.orders.cleaning import DERIVED_FIELDS
from orderloom.orders.sales import line_total_aggregates, filter_lines_with_country


def compute_restatements(history: DataFrame) -> DataFrame:
    """Compute the net change in each order month's sales by days since the order date.

    Each line version in ``history`` adds its amount at ``valid_from`` and reverses it at
    ``valid_to``. ``reported_amount`` is the monthly total with each day's sales taken as of
    ``days_after`` days later, so its last value is the month's final total.
    """
    amount = F.expr(DERIVED_FIELDS["line_amount"])
    deltas = F.stack(F.lit(2), "valid_from", amount, "valid_to", -amount).alias(
        "time", "amount"
    )
    days_after = F.greatest(F.datediff("time", "order_date"), F.lit(0))
    cumulative_window = Window.partitionBy("order_month").orderBy("days_after")
    return (
        filter_lines_with_country(history)
        .select("order_date", deltas)
        .dropna(subset="time")
        .groupBy(
            month_start("order_date").alias("order_month"),
            days_after.alias("days_after"),
        )
        .agg(money.total("amount").alias("net_change"))
        .filter(F.col("net_change") != 0)
        .withColumn(
            "reported_amount", money.total("net_change", over=cumulative_window)
        )
    )


def find_country_spelling_variants(lines: DataFrame) -> DataFrame:
    """Return the sales for each less common spelling of a country, with its ``usual_spelling``.

    Spellings refer to the same country if they match after normalizing case and whitespace.
    """
    normalized = F.lower(F.trim(F.regexp_replace("country", r"[\t\p{Zs}]+", " ")))
    by_frequency = Window.partitionBy(normalized).orderBy(
        F.desc("order_lines_count"), "country"
    )
    totals = (
        filter_lines_with_country(lines)
        .groupBy("country")
        .agg(*line_total_aggregates())
    )
    top_spelling = F.first("country").over(by_frequency).alias("usual_spelling")
    return totals.select(top_spelling, "*").filter("country != usual_spelling")
