"""Tests for physical plan properties that keep the main computations efficient on large tables."""

import re

import pytest

from saldo.jobs.continuity_repair import repair_continuity
from saldo.plans.balances import daily_balances
from saldo.plans.clients import deduplicate
from saldo.plans.continuity import with_adjacent_rows
from saldo.plans.turnover import account_turnover
from saldo.queries import catalogue
from saldo.queries.ledger import top_accounts_by_turnover
from saldo.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    CLIENTS,
    DAILY_SUMS,
    DELIVERY_LINES,
    POSTINGS,
    RATES,
    TURNOVER_MART,
)
from saldo.sources.warehouse import Warehouse, read_table, read_tables
from tests.support import (
    JANUARY,
    executed_plans,
    populate_warehouse,
    jan,
    get_executed_plan,
    posting,
    count_table_scans,
)


def test_turnover_uses_predicate_pushdown_column_pruning_and_partial_aggregation(
    spark, sample_tables
):
    tables = read_tables(spark, sample_tables(), POSTINGS, ACCOUNTS, RATES)
    plan = get_executed_plan(account_turnover(*tables, JANUARY.days))

    (scan,) = [line for line in plan.splitlines() if POSTINGS.name in line]
    assert "GreaterThanOrEqual(oper_date,2018-01-01)" in scan
    assert "loaded_at" not in scan
    assert re.search(r"Exchange hashpartitioning\(oper_date.*\n.*partial_sum", plan)


def test_single_day_rerun_prunes_posting_partitions(warehouse):
    populate_warehouse(
        warehouse,
        {POSTINGS: [posting(day, debit=1, credit=2, amount=1) for day in (1, 2)]},
    )
    turnover = account_turnover(
        *map(warehouse.read, (POSTINGS, ACCOUNTS, RATES)), [jan(2)]
    )

    assert re.search(
        r"PartitionFilters: \[[^]]*2018-01-02", get_executed_plan(turnover)
    )


def test_balances_shuffle_once_before_exploding_days(spark, warehouse, sample_tables):
    populate_warehouse(
        warehouse, {TURNOVER_MART: [(jan(1), 1)], BALANCE_MART: [(jan(0), 1)]}
    )
    accounts = read_table(spark, sample_tables(), ACCOUNTS)
    marts = map(warehouse.read, (TURNOVER_MART, BALANCE_MART))

    plan = get_executed_plan(daily_balances(accounts, *marts, JANUARY))

    assert re.findall(r"Generate|Exchange hash", plan) == ["Generate", "Exchange hash"]


def test_client_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_tables
):
    plan = get_executed_plan(deduplicate(read_table(spark, sample_tables(), CLIENTS)))
    assert re.findall(r"Exchange|partial_max|Window", plan) == [
        "Exchange",
        "partial_max",
    ]


def test_top_accounts_apply_window_group_limit_before_shuffle(spark, sample_tables):
    plan = get_executed_plan(top_accounts_by_turnover(spark, sample_tables()))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("name", "table", "passes"),
    [
        ("delivery_rejects", DELIVERY_LINES, 2),
        ("load_audit_log", DELIVERY_LINES, 2),
        ("repeated_postings", POSTINGS, 1),
        ("posting_rub_amounts", POSTINGS, 2),
        ("double_entry_check", POSTINGS, 2),
    ],
)
def test_query_avoids_redundant_scans_of_large_table(
    spark, sample_tables, no_broadcast, name, table, passes
):
    with executed_plans(spark) as plans:
        catalogue()[name](spark, sample_tables()).write.format("noop").mode(
            "append"
        ).save()
    assert count_table_scans(table, plans) == passes


def test_continuity_repair_and_verification_each_use_one_window(spark, sample_tables):
    warehouse = Warehouse.scratch(spark, sample_tables())
    assert (
        get_executed_plan(with_adjacent_rows(warehouse.read(DAILY_SUMS))).count(
            "Exchange"
        )
        == 1
    )

    with executed_plans(spark) as plans:
        repair_continuity(warehouse)

    assert sum("Window" in plan for plan in plans) == 2
