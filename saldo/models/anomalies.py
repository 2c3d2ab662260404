"""Anomaly scores that measure how far a posting deviates from its payer's usual behavior."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.functions.accounts import ledger_account
from saldo.functions.money import signed_log
from saldo.operators.joins import lookup_join
from saldo.operators.keys import count_rows_per_key
from saldo.operators.skew import SALT_COLUMN, SHARD_COUNT_COLUMN, HotKeys
from saldo.scratch import materialize, materialize_with
from saldo.session import get_shuffle_partitions

_PAYER = "debet_account_rk"
_PAYEE = "credit_account_rk"
_PAIR_KEY = (_PAYER, _PAYEE)
_WEEKDAY_COLUMNS = [f"weekday_{n}" for n in range(7)]

# Weight of the peer-group prior in an account's statistics, as a pseudo-count of postings.
_PRIOR_POSTINGS = 5
# Keeps scores finite for accounts that always pay the same amount.
_MIN_VARIANCE = 0.01


def score_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every posting with an ``anomaly_score``, its three components and the ``main_reason``.

    The components are negative log-likelihood ratios, so they are additive and 0 means typical:

    * ``amount_score``: half the squared z-score of the log debit amount;
    * ``day_score``: how much rarer its weekday is than the account's busiest;
    * ``counterparty_score``: for a one-off payee, how rarely the account pays one-off payees.

    Each posting is compared with the account's other postings (leave-one-out), so an outlier can't
    mask itself by inflating the variance. Statistics for accounts with few postings are shrunk
    toward their peer group: accounts with the same ledger account and currency.

    The postings are shuffled once, before the join with payer statistics widens the rows.
    """
    features = {
        "log_amount": signed_log("debet_amount"),
        "weekday": F.weekday("oper_date"),
    }
    pair_counts, metrics = materialize_with(
        count_rows_per_key(postings, _PAIR_KEY), total=zero_if_null(F.sum("row_count"))
    )
    hot_keys = HotKeys(postings.select(_PAYER))
    payer_stats = hot_keys.replicate(
        _compute_payer_stats(postings.withColumns(features), pair_counts, accounts),
        [_PAYER],
    )
    enriched = (
        _partition_by_payer(postings, pair_counts, metrics["total"], hot_keys)
        .join(payer_stats.hint("merge"), [_PAYER, SALT_COLUMN], "left")
        .withColumns(features)
    )

    components = {
        "amount_score": _amount_score(),
        "day_score": _day_score(),
        "counterparty_score": _counterparty_score(),
    }
    amount, day, counterparty = map(F.col, components)
    max_score = F.greatest(*components)
    reason = (
        F.when(amount == max_score, "amount")
        .when(day == max_score, "day")
        .otherwise("counterparty")
    )
    return (
        enriched.withColumns(components)
        .select(*postings.columns, *components)
        .withColumns(
            {"anomaly_score": amount + day + counterparty, "main_reason": reason}
        )
    )


def _partition_by_payer(
    postings: DataFrame, pair_counts: DataFrame, total_rows: int, hot_keys: HotKeys
) -> DataFrame:
    """Repartition postings by payer and ``SALT_COLUMN``, adding their payer-payee ``row_count``.

    Hot payers are salted by payee, so each pair can be counted within one partition. A pair that
    would fill over half a partition is salted by row instead and uses its precomputed count. There
    are at most twice as many such pairs as partitions, so they are safe to broadcast.
    """
    half_partition = max(
        total_rows / get_shuffle_partitions(postings.sparkSession) / 2, 1
    )
    large_pairs = pair_counts.filter(F.col("row_count") > half_partition)
    row_hash = F.hash(F.spark_partition_id(), *postings.columns)
    salt_hash = F.when(F.isnull("row_count"), F.hash(_PAYEE)).otherwise(row_hash)
    has_both_accounts = F.isnotnull(_PAYER) & F.isnotnull(_PAYEE)
    window_count = F.count(F.when(has_both_accounts, 1)).over(
        Window.partitionBy(_PAYER, SALT_COLUMN, _PAYEE)
    )
    return (
        hot_keys.marked(postings, [_PAYER])
        .join(F.broadcast(large_pairs), list(_PAIR_KEY), "left")
        .withColumn(SALT_COLUMN, F.pmod(salt_hash, SHARD_COUNT_COLUMN))
        .drop(SHARD_COUNT_COLUMN)
        .repartition(_PAYER, SALT_COLUMN)
        .withColumn("row_count", F.coalesce("row_count", window_count))
    )


def _amount_score() -> Column:
    log_amount = F.col("log_amount")
    other_count = F.col("amounts") - 1
    mean = (F.col("amount_sum") - log_amount) / other_count
    variance = (
        F.col("amount_squares") - log_amount * log_amount
    ) / other_count - mean * mean
    return zero_if_null(
        (log_amount - mean)
        * (log_amount - mean)
        / F.greatest(variance, F.lit(_MIN_VARIANCE))
        / 2
    )


def _day_score() -> Column:
    other_counts = [
        F.col(name) - (F.col("weekday") == n).cast("int")
        for n, name in enumerate(_WEEKDAY_COLUMNS)
    ]
    return F.log(F.greatest(*other_counts) / F.get(F.array(*other_counts), "weekday"))


def _counterparty_score() -> Column:
    is_one_off = F.col("row_count") <= 1
    return F.when(is_one_off, F.log(F.col("postings") / F.col("one_offs"))).otherwise(
        0.0
    )


def _compute_payer_stats(
    postings: DataFrame, pair_counts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute each payer's statistics, smoothed with its peer-group prior.

    All statistics are sums, so accounts roll up to peer groups without another pass.
    """
    log_amount = F.col("log_amount")
    moments = {"amount_sum": log_amount, "amount_squares": log_amount * log_amount}
    aggregations = {
        "postings": F.count("*"),
        "amounts": F.count(log_amount),
        **{name: zero_if_null(F.sum(value)) for name, value in moments.items()},
        **{
            name: F.count_if(F.col("weekday") == n)
            for n, name in enumerate(_WEEKDAY_COLUMNS)
        },
    }
    peer_groups = accounts.groupBy(F.col("account_rk").alias(_PAYER)).agg(
        F.max_by(F.xxhash64(ledger_account(), "currency_rk"), "data_actual_date").alias(
            "peers"
        )
    )
    one_offs = pair_counts.groupBy(_PAYER).agg(
        F.count_if(F.col("row_count") == 1).alias("one_offs")
    )
    payer_stats = materialize(
        postings.groupBy(_PAYER)
        .agg(*[value.alias(name) for name, value in aggregations.items()])
        .join(one_offs, _PAYER)
        .join(peer_groups, _PAYER, "left")
        .fillna({"peers": 0})
    )
    peer_means = {
        "amounts": F.lit(1),
        **{
            name: zero_if_null(F.try_divide(F.sum(name), F.sum("amounts")))
            for name in moments
        },
        **{
            name: (F.sum(name) + 1) / (F.sum("postings") + len(_WEEKDAY_COLUMNS))
            for name in _WEEKDAY_COLUMNS
        },
    }
    priors = payer_stats.groupBy("peers").agg(
        *[
            (_PRIOR_POSTINGS * value).alias(f"prior_{name}")
            for name, value in peer_means.items()
        ]
    )
    smoothed = [
        (F.col(name) + F.col(f"prior_{name}")).alias(name) for name in peer_means
    ]
    return lookup_join(payer_stats, priors, ["peers"]).select(
        _PAYER, "postings", "one_offs", *smoothed
    )
