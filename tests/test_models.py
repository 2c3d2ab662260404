"""Tests that evaluate models against simple baselines on held-out data and cover edge cases."""

import math
import random
import re
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from saldo.models.anomalies import score_postings
from saldo.models.forecast import forecast_volumes
from saldo.models.propensity import score_holiday_propensity
from saldo.models.segments import segment_accounts
from saldo.periods import Period
from saldo.queries import insights
from saldo.queries.sql import get_query_sql
from saldo.schemas import ACCOUNTS, DEALS, HOLIDAYS, POSTINGS
from tests.support import (
    account,
    executed_plans,
    frame,
    jan,
    posting,
    rows,
    run_sql,
    settings,
)

HISTORY = Period(jan(1), jan(28))
HORIZON = Period(jan(29), jan(35))
CUTOFF_DATE = date(2023, 9, 1)


def area_under_curve(scores, labels):
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_segments_are_compact_and_accounts_are_nearest_own_centroid(
    spark, sample_tables
):
    results = np.array(
        insights.account_activity_segments(spark, sample_tables()).collect()
    )
    features, (segment_ids, labels) = results[:, 1:4], np.unique(
        results[:, 4], return_inverse=True
    )
    centroids = np.array(
        [features[labels == n].mean(axis=0) for n in range(len(segment_ids))]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert set(segment_ids) <= set(range(8))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((features - centroids[labels]) ** 2).sum() <= (
        (features - features.mean(axis=0)) ** 2
    ).sum() / 2


def test_segmentation_handles_fewer_accounts_than_segments(spark):
    postings = [
        posting(1, debit=1, credit=2, amount=amount) for amount in (-2, 4, None)
    ]
    postings = frame(
        spark, POSTINGS, [*postings, posting(1, debit=3, credit=3, amount=None)]
    )

    features = np.expm1([row[1:4] for row in rows(segment_accounts(postings))])

    assert features == pytest.approx(np.array([(3, 0, 3), (0, 3, 3), (1, 1, 0)]))
    assert rows(segment_accounts(postings.limit(0))) == []


def test_propensity_holdout_auc_is_no_worse_than_deal_amount_baseline(
    spark, sample_tables
):
    statement = (
        "SELECT deal_rk, first(deal_sum ORDER BY effective_from_date) FROM rd_deal_info"
    )
    deal_amounts = dict(run_sql(sample_tables("sf0.1"), f"{statement} GROUP BY ALL")[1])

    scored = insights.loan_holiday_propensity(spark, sample_tables("sf0.1")).collect()

    deal_keys, labels, probabilities = zip(*scored, strict=True)
    baseline_auc = area_under_curve(
        [deal_amounts[key] or 0 for key in deal_keys], labels
    )
    assert area_under_curve(probabilities, labels) >= baseline_auc - 0.01


def test_propensity_learns_categorical_features_without_label_leakage(spark):
    rng = random.Random(0)
    deals = [
        {
            "deal_rk": n,
            "product_rk": n % 2,
            "effective_from_date": CUTOFF_DATE - timedelta(n < 400),
        }
        for n in range(402)
    ]
    deals.append({"deal_rk": 402, "product_rk": 77, "effective_from_date": CUTOFF_DATE})
    train_holidays = [
        (n,) for n in range(400) if rng.random() < (0.8 if n % 2 else 0.1)
    ]

    def predict(holidays):
        tables = frame(spark, DEALS, deals), frame(spark, HOLIDAYS, holidays)
        return [row[2] for row in rows(score_holiday_propensity(*tables, CUTOFF_DATE))]

    p_low, p_high, p_unseen = predict(train_holidays)
    assert 0 < p_low < 0.2 < p_unseen < 0.7 < p_high < 1
    assert predict([*train_holidays, (400,), (None,)]) == pytest.approx(
        [p_low, p_high, p_unseen]
    )
    assert predict([]) == pytest.approx([1 / 402] * 3)


def test_forecast_error_is_within_tolerance_of_best_baseline(spark, sample_tables):
    statement = f"SELECT debet_ledger_account, oper_date FROM ({get_query_sql('priced_postings')})"
    counts = Counter(run_sql(sample_tables(), statement)[1])
    train_ledgers = {
        ledger for ledger, day in counts if ledger is not None and day in HISTORY
    }

    forecasts = insights.posting_volume_forecast(spark, sample_tables()).collect()

    actuals = [
        (ledger, day, counts[ledger, day])
        for ledger in sorted(train_ledgers)
        for day in HORIZON.days
    ]
    assert sorted(row[:3] for row in forecasts) == actuals
    mean_baseline_error = sum(
        abs(n - np.mean([counts[key, d] for d in HISTORY.days]))
        for key, _, n in actuals
    )
    seasonal_naive_error = sum(
        abs(n - counts[key, day - timedelta(7)]) for key, day, n in actuals
    )
    forecast_error = sum(
        abs(row.actual_count - row.forecast_count) for row in forecasts
    )
    assert forecast_error <= 1.25 * min(mean_baseline_error, seasonal_naive_error)


def test_forecast_is_unaffected_by_missing_day_or_future_postings(spark):
    history_days = [
        day for day in range(1, 29) if jan(day).weekday() < 5 and day != 24
    ] * 10
    postings = [
        posting(day, debit=1, credit=2, amount=1) for day in history_days + [29] * 500
    ]
    tables = frame(spark, POSTINGS, postings), frame(spark, ACCOUNTS, [account(1)])

    forecasts = [row[3] for row in rows(forecast_volumes(*tables, HISTORY, HORIZON))]

    assert forecasts == pytest.approx([10, 10, 10, 10, 10, 0, 0])


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = random.Random(0)
    workdays = [day for day in range(1, 29) if jan(day).weekday() < 5]
    normal_postings = [
        posting(
            day,
            debit=payer,
            credit=payer + 10,
            amount=rng.randint(50, 200) * 100**payer,
        )
        for payer in range(3)
        for day in workdays * 10
    ]
    anomalies = [
        posting(3, debit=0, credit=10, amount=1_000_000),
        posting(7, debit=1, credit=11, amount=10_000),
        posting(3, debit=2, credit=10, amount=1_000_000),
    ]
    tables = frame(spark, POSTINGS, normal_postings + anomalies), frame(
        spark, ACCOUNTS, [account(0)]
    )

    scored = sorted(
        score_postings(*tables).collect(), key=lambda row: -row.anomaly_score
    )

    assert len(scored) == len(normal_postings + anomalies)
    top_anomalies = {(row.debet_account_rk, row.main_reason) for row in scored[:3]}
    assert top_anomalies == {(0, "amount"), (1, "day"), (2, "counterparty")}


def test_scoring_shuffles_postings_once_without_profile_columns(
    spark, awkward_tables, no_broadcast
):
    with executed_plans(spark) as plans, settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        insights.posting_anomaly_scores(spark, awkward_tables).collect()

    (shuffled_columns,) = re.findall(
        r"\) Exchange\nInput(.*loaded_at#.*)", "\n".join(plans)
    )
    assert "weekday" not in shuffled_columns


def test_one_off_payees_are_detected_across_shards_of_skewed_payer(spark):
    payees = [1] * 20 + [*range(10, 70)] * 2 + [*range(100, 160)]
    postings = [
        posting(1, debit=0, credit=payee, amount=n) for n, payee in enumerate(payees)
    ]
    tables = frame(spark, POSTINGS, postings), frame(spark, ACCOUNTS, [account(0)])

    actual = rows(score_postings(*tables), "credit_account_rk", "counterparty_score")

    one_off_score = pytest.approx(math.log(200 / 60))
    assert actual == [
        (payee, one_off_score if payee >= 100 else 0) for payee in sorted(payees)
    ]


def test_all_edge_case_postings_get_finite_scores(spark, awkward_tables, either_join):
    scores = rows(
        insights.posting_anomaly_scores(spark, awkward_tables), "anomaly_score"
    )

    assert [(len(scores),)] == run_sql(
        awkward_tables, "SELECT count(*) FROM ft_posting_f"
    )[1]
    assert all(0 <= score < math.inf for (score,) in scores)
