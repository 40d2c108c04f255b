"""Customer segmentation by recency, order count and spend (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import run_concurrently

RFM_FEATURES = ("recency_days", "orders_count", "gross_sales_amount")


def segment_customers(
    customers: DataFrame, segments: int, num_runs: int = 3
) -> DataFrame:
    """Assign a k-means ``segment`` to each customer with a finite spend.

    The features are heavy-tailed and differ in unit, so they are log-transformed and standardized.
    k-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is kept.
    """
    is_finite = F.col("gross_sales_amount") < float("inf")
    customers = customers.filter(is_finite).select("customer_id", *RFM_FEATURES)
    log_features = [F.log1p(name) for name in RFM_FEATURES]
    stats = customers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(0))

    scaled = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        features_df.sparkSession, *(partial(e.fit, features_df) for e in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
