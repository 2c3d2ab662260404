"""Approximate statistics for a large ledger, from fixed-size sketches built per task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import MONEY_TYPE
from saldo.operators.joins import lookup_join
from saldo.operators.running import with_running_total
from saldo.operators.validity import join_as_of
from saldo.plans.turnover import ACCOUNT_VALIDITY, posting_sides
from saldo.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The sketch and its sampled points each add a relative rank error of about 1 / the value below.
_QUANTILE_ACCURACY = 10_000
_QUANTILE_POINTS = 4_000
# An amount modulo this width has at most 15 digits, so it round-trips through a double exactly.
_BAND_WIDTH = 10_000_000
_TASKS_PER_MERGE = 256
# A frequent-items sketch's error is below 3.5 * rows / counters; this leaves a wide margin.
_COUNTERS_PER_HOT_ACCOUNT = 40


def active_accounts(postings: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and trailing-window distinct account counts for each day with postings.

    Each day's HyperLogLog sketch is built once and merged into the windows that include it.
    """
    daily_sketches = (
        posting_sides(postings)
        .withColumn("merge", _sketch_merge_group())
        .groupBy("oper_date", "merge")
        .agg(
            F.count_if("is_credit").alias("posting_count"),
            F.hll_sketch_agg("account_rk", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    is_same_day = F.col("age") == 0
    sketch = F.col("sketch")
    daily_estimate, window_estimate = (
        F.hll_sketch_estimate(F.hll_union_agg(c))
        for c in (F.when(is_same_day, sketch), sketch)
    )
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy(F.date_add("oper_date", "age").alias("oper_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("posting_count"))).alias("posting_count"),
            daily_estimate.alias("active_accounts"),
            window_estimate.alias(f"active_accounts_{window_days}d"),
        )
        .filter("posting_count IS NOT NULL")
    )


def estimate_amount_quantiles(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate debit amount quantiles per debit account currency; each is an observed amount.

    Spark's sketch stores doubles, which lose precision on large amounts. Amounts are therefore
    bucketed into bands, and each band sketches the offsets from its start. Every sketch yields
    exact amounts at evenly spaced ranks, weighted by the number of rows each represents, and the
    quantiles are computed from those weighted points.
    """
    debits = postings.filter("debet_amount IS NOT NULL").selectExpr(
        "oper_date", "debet_account_rk AS account_rk", "debet_amount AS amount"
    )
    debits = join_as_of(
        debits, accounts, ACCOUNT_VALIDITY, "oper_date", ["currency_rk"]
    )
    # Wrap the currency in a struct to make the join key null-safe.
    points = materialize(
        _build_quantile_points(debits.withColumn("currency", F.struct("currency_rk")))
    )
    counts = points.groupBy("currency").agg(F.sum("rows").alias("amount_count"))
    ranked = with_running_total(points, "currency", ["amount"], F.col("rows"))
    cumulative_share = F.col("running_total") / F.col("amount_count")
    return (
        lookup_join(ranked, counts, ["currency"])
        .groupBy("currency.currency_rk", "amount_count")
        .agg(
            *[
                F.min(F.when(cumulative_share >= q, F.col("amount"))).alias(name)
                for name, q in QUANTILES.items()
            ]
        )
    )


def _build_quantile_points(debits: DataFrame) -> DataFrame:
    band_offset = F.col("amount") % _BAND_WIDTH
    midpoints = ", ".join(
        f"{(n + 0.5) / _QUANTILE_POINTS}D" for n in range(_QUANTILE_POINTS)
    )
    ranks = F.expr(f"array({midpoints})")
    sketch = F.percentile_approx(band_offset.cast("double"), ranks, _QUANTILE_ACCURACY)
    count, point = F.col("count"), F.col("point")
    num_points = F.least(count, F.lit(_QUANTILE_POINTS))
    sampled_offset = F.get(
        "sketch", ((point + 0.5) / num_points * _QUANTILE_POINTS).cast("int")
    )
    return (
        debits.withColumns(
            {"band": F.col("amount") - band_offset, "merge": _sketch_merge_group()}
        )
        .groupBy("currency", "band", "merge")
        .agg(F.count("*").alias("count"), sketch.alias("sketch"))
        .withColumn("point", F.explode(F.sequence(F.lit(0), num_points - 1)))
        .select(
            "currency",
            (F.col("band") + sampled_offset.cast(MONEY_TYPE))
            .cast(MONEY_TYPE)
            .alias("amount"),
            (
                F.floor((point + 1) * count / num_points)
                - F.floor(point * count / num_points)
            ).alias("rows"),
        )
    )


def find_hot_accounts(postings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all accounts with at least ``min_share`` of the postings on the credit or debit side.

    The result may include false positives, but none with less than half of that share.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(1 / threshold)
    counters = top_k * _COUNTERS_PER_HOT_ACCOUNT
    sides = {"C": "credit_account_rk", "D": "debet_account_rk"}
    sketch_exprs = [
        f"approx_top_k_accumulate({sides[side]}, {counters}) AS {side}"
        for side in sides
    ]
    estimate_exprs = [
        f"approx_top_k_estimate(approx_top_k_combine({side}, {counters}), {top_k}) AS {side}"
        for side in sides
    ]
    return (
        postings.withColumn("merge", _sketch_merge_group())
        .groupBy("merge")
        .agg(F.count("*").alias("postings"), *map(F.expr, sketch_exprs))
        .agg(F.sum("postings").alias("total_postings"), *map(F.expr, estimate_exprs))
        .unpivot("total_postings", ["C", "D"], "side", "frequent")
        .select("side", F.inline("frequent"), "total_postings")
        .toDF("side", "account_rk", "estimated_postings", "total_postings")
        .filter(F.col("estimated_postings") >= threshold * F.col("total_postings"))
    )


def _sketch_merge_group() -> Column:
    """Return a group ID for merging per-task sketches in stages, so no task receives them all."""
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
