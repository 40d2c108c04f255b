"""Predict from an order line's first event the risk that it ends up cancelled or deleted."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import has_text
from orderloom.operators.cdc import IS_DELETE
from orderloom.orders.changes import (
    LINE_KEY,
    ORDER_LINES,
    is_last_change_delete,
    with_hashed_key,
)
from orderloom.storage.scratch import materialize

# The model's input features for an order line.
NUMERIC_FEATURES = ("is_guest", "has_promo", "log_quantity", "log_price")
CATEGORICAL_FEATURES = ("event_source", "order_status")

# Each categorical feature is hashed into this many buckets, including null and unseen values.
_NUM_HASH_BUCKETS = 128


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression with a weight per numeric feature, then per categorical hash bucket."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def fit(cls, lines: DataFrame) -> Self:
        """Fit the model on the output of ``build_line_features``.

        Lines with identical features and label are first aggregated into one weighted row, so the
        solver iterates over a table that barely grows with the data.
        """
        label = F.col("ended_deleted").cast("double").alias("label")
        grouped = lines.groupBy(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, label).agg(
            F.count("*").alias("weight")
        )
        # A pseudocount of 0.5 per class keeps the fit finite when a class, or all data, is missing.
        classes = lines.sparkSession.range(0, 2, numPartitions=1)
        prior = classes.selectExpr("double(id) AS label", "0.5D AS weight")
        examples = materialize(
            grouped.unionByName(prior, allowMissingColumns=True), "risk-cells"
        )
        features = F.concat(
            F.array(*map(F.zeroifnull, NUMERIC_FEATURES)),
            *map(_one_hot, CATEGORICAL_FEATURES)
        )
        regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
        model = regression.fit(
            examples.withColumn("features", array_to_vector(features))
        )
        return cls(model.intercept, model.coefficients.toArray())

    def risk(self) -> Column:
        """Return a line's deletion probability as a native expression over its features."""
        weights = F.lit(self.weights)
        logit = F.lit(self.intercept)
        for index, name in enumerate(NUMERIC_FEATURES):
            logit += weights[index] * F.col(name)
        for index, name in enumerate(CATEGORICAL_FEATURES):
            logit += weights[
                len(NUMERIC_FEATURES) + index * _NUM_HASH_BUCKETS + _hash_bucket(name)
            ]
        return 1 / (1 + F.exp(-logit))


def score_cancellations(changes: DataFrame, train_before: str) -> DataFrame:
    """Return ``risk`` and the actual label of lines first ordered on or after ``train_before``."""
    lines = materialize(build_line_features(changes), "opened-lines")
    is_train = F.col("order_date") < F.lit(train_before).cast("date")
    risk = RiskModel.fit(lines.filter(is_train)).risk().alias("risk")
    return with_hashed_key(
        lines.filter(~is_train).select(LINE_KEY, "ended_deleted", risk)
    )


def build_line_features(changes: DataFrame) -> DataFrame:
    """Return the first-change features and the label of each line that starts with an upsert."""
    first_change = F.min(
        F.struct(*ORDER_LINES.change_order, "invoice_timestamp", "customer_id")
    )
    return (
        ORDER_LINES.pack(changes)
        .groupBy(LINE_KEY)
        .agg(
            first_change.alias("first"), is_last_change_delete().alias("ended_deleted")
        )
        .select(LINE_KEY, "ended_deleted", "first.*")
        .filter(~F.col(IS_DELETE))
        .withColumns(
            {
                "order_date": F.to_date("invoice_timestamp"),
                "is_guest": F.isnull("customer_id").cast("double"),
                "has_promo": has_text("promo_code").cast("double"),
                "log_quantity": _quantized_log("quantity"),
                "log_price": _quantized_log("unit_price"),
            }
        )
        .select(
            LINE_KEY,
            "ended_deleted",
            "order_date",
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES
        )
    )


def _quantized_log(name: str) -> Column:
    """Round log1p of a non-negative column to steps of 0.25; NaN and infinity hit the cap of 10."""
    return F.rint(F.least(F.log1p(name), F.lit(10.0)) * 4) / 4


def _hash_bucket(category: str) -> Column:
    return F.pmod(F.hash(category), _NUM_HASH_BUCKETS)


def _one_hot(category: str) -> Column:
    zeros = F.array_repeat(F.lit(0.0), _NUM_HASH_BUCKETS - 1)
    return F.array_insert(zeros, _hash_bucket(category) + 1, 1.0)
