"""Model queries over the tables in a data directory, with a training cutoff date where needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.analytics.customers import compute_customer_metrics
from orderloom.models.cancellation import score_cancellations
from orderloom.models.forecast import forecast_orders
from orderloom.models.recommendations import recommend_products
from orderloom.models.segments import segment_customers
from orderloom.sources.layers import Layers


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, start: str = "2025-12-01", days: int = 28
) -> DataFrame:
    """Forecast daily orders per country from a start date, alongside the actuals."""
    return forecast_orders(Layers(spark, data_dir).daily_sales, start, days)


def cancellation_risk(
    spark: SparkSession, data_dir: str, train_before: str = "2025-10-01"
) -> DataFrame:
    """Train on lines ordered before a cutoff date and score the deletion risk of later lines."""
    return score_cancellations(Layers(spark, data_dir).changes, train_before)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        compute_customer_metrics(Layers(spark, data_dir).lines), segments
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, train_before: str = "2025-11-01"
) -> DataFrame:
    """Recommend ten products per customer, training on the active lines before a cutoff date."""
    lines = Layers(spark, data_dir).lines
    return recommend_products(
        lines.filter(F.col("order_date") < F.lit(train_before).cast("date"))
    )
