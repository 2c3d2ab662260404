"""Segment accounts by posting frequency and average amount."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.plans.turnover import posting_sides
from saldo.scratch import materialize_with


def segment_accounts(
    postings: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return three features and a k-means cluster (``segment_no``) for each account with postings.

    The features are log-transformed, so they have comparable magnitudes without scaling.
    """
    mean_amount = F.try_divide(F.sum(F.abs("amount")).cast("double"), F.count("amount"))
    features = {
        "debit_activity": F.log1p(F.count_if(~F.col("is_credit"))),
        "credit_activity": F.log1p(F.count_if("is_credit")),
        "amount_level": F.log1p(zero_if_null(mean_amount)),
    }
    accounts, metrics = materialize_with(
        posting_sides(postings)
        .groupBy("account_rk")
        .agg(*[value.alias(name) for name, value in features.items()]),
        accounts=F.count("*"),
    )
    if not metrics["accounts"]:
        return accounts.withColumn("segment_no", F.lit(0))
    features_df = accounts.withColumn("features", array_to_vector(F.array(*features)))
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment_no").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
