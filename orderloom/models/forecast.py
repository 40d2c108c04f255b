"""Forecast daily orders per country from weekday seasonality and a linear trend.

The model has a closed-form solution, so all countries are fitted at once by window aggregates.
Each window partition holds one row per day for a single country.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.storage.scratch import materialize

# Regularizes the trend of low-volume countries, where even doubling within a year is unlikely.
_GROWTH_PENALTY = 365.0**2

_FULL_WEIGHT = 10**6


def forecast_orders(
    daily_sales: DataFrame, start: str, days: int, half_life_days: float = 180
) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each country that had orders before it.

    The fit uses every day since the first order and treats missing days as zero orders. A day's
    weight halves every ``half_life_days``. Rows on or after ``start`` only populate
    ``actual_orders``.
    """
    by_country = Window.partitionBy("country")
    by_weekday = Window.partitionBy("country", F.weekday("order_date"))
    is_train = F.col("day") < 0
    weight = F.col("weight")
    baseline = F.col("profile")
    time = F.col("time")

    def weighted_mean(name: str, window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum(weight * F.col(name)).over(window), F.sum(weight).over(window)
        )

    # Weights are integers so that they can be used as percentile frequencies.
    decay_weight = F.when(
        is_train, F.ceil(_FULL_WEIGHT * 2 ** (F.col("day") / half_life_days))
    )
    # Demand spikes are unpredictable, so clip them to the upper end of the normal range.
    median = F.percentile("orders", 0.5, F.zeroifnull(weight)).over(by_weekday)
    clipped_orders = F.least("orders", 1.25 * median + 3 * F.sqrt(median + 1))
    numerator = F.sum(weight * (F.col("calm") - baseline) * time).over(by_country)
    denominator = F.sum(weight * baseline * time * time).over(by_country)
    trend = (
        F.zeroifnull(numerator / (denominator + _FULL_WEIGHT * _GROWTH_PENALTY)) * time
    )
    return (
        _fill_missing_days(daily_sales, start, days)
        .withColumn("weight", decay_weight)
        .withColumn("calm", clipped_orders)
        .withColumn(
            "profile",
            F.coalesce(
                weighted_mean("calm", by_weekday),
                weighted_mean("calm", by_country),
                F.lit(0.0),
            ),
        )
        .withColumn(
            "time", F.col("day") - F.zeroifnull(weighted_mean("day", by_country))
        )
        .withColumn("change", trend)
        # A negative trend decays exponentially so that the forecast never drops below zero.
        .withColumn(
            "forecast_orders",
            F.expr("profile * if(change < 0, exp(change), 1 + change)"),
        )
        .filter(~is_train)
        .select(
            "country",
            "order_date",
            F.col("orders").alias("actual_orders"),
            "forecast_orders",
        )
    )


def _fill_missing_days(daily_sales: DataFrame, start: str, days: int) -> DataFrame:
    """Return zero-filled ``orders`` for every country and ``day`` offset from ``start``."""
    start_date = F.lit(start).cast("date")
    day = F.col("day")
    counts = daily_sales.select(
        "country", F.datediff("order_date", start_date).alias("day"), "orders_count"
    )
    counts = materialize(counts, "daily-orders")
    return (
        counts.filter(day < 0)
        .select("country")
        .distinct()
        .withColumn("first_day", counts.select(F.min(day)).scalar())
        .withColumn("day", F.explode(F.sequence("first_day", F.lit(days - 1))))
        .join(counts, ["country", "day"], "left")
        .repartition("country")
        .withColumn("order_date", F.date_add(start_date, day))
        .withColumn("orders", F.zeroifnull("orders_count"))
    )
