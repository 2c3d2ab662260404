"""Payment holiday propensity model: logistic regression on each deal's earliest version."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.functions.money import signed_log
from saldo.operators.joins import LookupTable
from saldo.scratch import materialize, materialize_with

CATEGORICAL_COLUMNS = ("deal_type_cd", "product_rk", "department_rk")

_NUM_FOLDS = 5
# Pseudo-count of deals used to smooth each category's holiday rate towards the overall rate.
_PRIOR_DEALS = 30


def score_holiday_propensity(
    deals: DataFrame, holidays: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on deals that began before the cutoff and score the rest with a holiday ``probability``.

    Categories are target-encoded as smoothed holiday rates, so model size is independent of their
    cardinality and unseen categories get the overall rate. Training deals use out-of-fold rates
    to avoid overfitting to noisy categories.
    """
    is_training = F.isnotnull("fold")
    deal_features, metrics = materialize_with(
        _build_deal_features(deals, holidays, cutoff_date),
        deals=F.count_if(is_training),
        holidays=F.count_if(is_training & F.col("had_holiday")),
    )
    base_rate = (metrics["holidays"] + 1) / (metrics["deals"] + 2)
    if metrics["holidays"] in (0, metrics["deals"]):
        scoring_df = deal_features.filter(~is_training)
        return scoring_df.select(
            "deal_rk", "had_holiday", F.lit(base_rate).alias("probability")
        )

    amount_features = {
        "log_sum": zero_if_null(signed_log("deal_sum")),
        "no_sum": F.isnull("deal_sum").cast("int"),
    }
    feature_columns = [
        *amount_features,
        *[f"{name}_odds" for name in CATEGORICAL_COLUMNS],
    ]
    encoded_df = materialize(
        _with_target_encoding(deal_features, base_rate).withColumns(amount_features)
    )
    training_df = encoded_df.filter(is_training).select(
        F.col("had_holiday").cast("double").alias("label"),
        array_to_vector(F.array(*feature_columns)).alias("features"),
    )
    # Constrain category coefficients to be non-negative so a higher rate never lowers the odds.
    # The other bounds are finite because Spark can't scale an infinite bound on a constant feature.
    lower_bounds = [-1e6] * len(amount_features) + [0.0] * len(CATEGORICAL_COLUMNS)
    model = LogisticRegression(
        regParam=1e-3,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(lower_bounds), lower_bounds),
    ).fit(training_df)
    weights = zip(feature_columns, model.coefficients.tolist(), strict=True)
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return encoded_df.filter(~is_training).select("deal_rk", "had_holiday", probability)


def _build_deal_features(
    deals: DataFrame, holidays: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return one row per deal with hashed categories. Only training deals have a ``fold``."""
    holiday_deals = holidays.select(
        "deal_rk", F.lit(True).alias("had_holiday")
    ).distinct()
    fold = F.pmod(F.xxhash64("deal_rk"), F.lit(_NUM_FOLDS)).cast("int")
    return (
        deals.groupBy("deal_rk")
        .agg(
            F.min(
                F.struct("effective_from_date", "deal_sum", *CATEGORICAL_COLUMNS)
            ).alias("earliest")
        )
        .select("deal_rk", "earliest.*")
        .join(holiday_deals, "deal_rk", "left")
        .select(
            "deal_rk",
            F.isnotnull("had_holiday").alias("had_holiday"),
            "deal_sum",
            *[
                F.xxhash64(F.lit(name), name).alias(name)
                for name in CATEGORICAL_COLUMNS
            ],
            F.when(F.col("effective_from_date") < cutoff_date, fold).alias("fold"),
        )
    )


def _with_target_encoding(deal_features: DataFrame, base_rate: float) -> DataFrame:
    """Add each category's smoothed holiday log-odds, computed from out-of-fold training deals."""

    def compute_log_odds(excluded_fold: int) -> Column:
        is_out_of_fold = F.col("fold") != excluded_fold
        had_holiday = F.col("had_holiday")
        positives = F.count_if(is_out_of_fold & had_holiday) + _PRIOR_DEALS * base_rate
        negatives = F.count_if(is_out_of_fold & ~had_holiday) + _PRIOR_DEALS * (
            1 - base_rate
        )
        return F.log(positives / negatives)

    # Deals being scored use the last array element, which is computed from all folds.
    exploded_df = deal_features.withColumn(
        "category", F.explode(F.array(*CATEGORICAL_COLUMNS))
    )
    log_odds_by_fold = F.array(*map(compute_log_odds, range(_NUM_FOLDS + 1))).alias(
        "odds"
    )
    encodings = materialize(exploded_df.groupBy("category").agg(log_odds_by_fold))
    lookup = LookupTable(encodings, ["category"], exploded_df.select("category"))
    fold_log_odds = F.get("odds", F.coalesce("fold", F.lit(_NUM_FOLDS)))
    for name in CATEGORICAL_COLUMNS:
        deal_features = (
            lookup.join(deal_features, [name])
            .withColumn(f"{name}_odds", fold_log_odds)
            .drop("odds")
        )
    return deal_features
