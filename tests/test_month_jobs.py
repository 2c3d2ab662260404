"""Tests for reruns, stops and failures of daily marts, reports, restatements and month-end close."""

from datetime import datetime
from functools import partial
from itertools import product

import pytest

from saldo.jobs import daily_marts, month_end, restatements
from saldo.jobs.daily_marts import DailyMartsRun, MissingDaysError, MissingPostingsError
from saldo.jobs.reporting import build_reports
from saldo.periods import Period
from saldo.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    CHART_OF_ACCOUNTS,
    DELIVERY_LINES,
    POSTING_FEED,
    POSTINGS,
    RATE_FEED,
    SOURCE_BALANCES,
    TRIAL_BALANCE,
    TURNOVER_MART,
)
from saldo.session import run_concurrently
from saldo.sources.warehouse import Warehouse
from tests.support import (
    account,
    delivered,
    fail,
    populate_warehouse,
    frame,
    jan,
    posting,
    rows,
    get_audit_statuses,
)

FIVE_DAYS = Period(jan(1), jan(5))


@pytest.fixture(autouse=True)
def one_account(warehouse):
    """Seed an account with an opening balance of 100 and debits of 1, 3 and 5 on Jan 1, 3 and 5."""
    postings = [posting(day, debit=1, credit=9, amount=day) for day in (1, 3, 5)]
    opening_balances = [(jan(0), 1, 1, 100)]
    populate_warehouse(
        warehouse,
        {ACCOUNTS: [account(1)], SOURCE_BALANCES: opening_balances, POSTINGS: postings},
    )


def by_day(warehouse, column):
    return [value for _, value in rows(warehouse.read(BALANCE_MART), "on_date", column)]


def test_run_resumes_after_stop_and_failure_without_recomputing_days(
    warehouse, monkeypatch
):
    DailyMartsRun(warehouse).resume(FIVE_DAYS, stop_before_balances_of=jan(3))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(daily_marts, "daily_balances", fail)
        DailyMartsRun(warehouse).resume(FIVE_DAYS)

    restarted = Warehouse(warehouse.spark, warehouse.root)
    assert DailyMartsRun(restarted).resume(FIVE_DAYS) == 3
    assert DailyMartsRun(restarted).resume(FIVE_DAYS) == 0

    assert by_day(warehouse, "balance_out") == [100, 101, 101, 104, 104, 109]
    assert by_day(warehouse, "run_no") == [1, 1, 1, 3, 3, 3]
    turnover = warehouse.read(TURNOVER_MART).filter("account_rk = 1")
    assert rows(turnover, "on_date", "run_no") == [
        (jan(1), 1),
        (jan(3), 1),
        (jan(5), 2),
    ]
    assert get_audit_statuses(warehouse, "daily_marts") == [
        "STOPPED",
        "FAILED",
        "COMPLETED",
        "COMPLETED",
    ]


def test_missing_days_raise_instead_of_defaulting_to_zero(warehouse):
    DailyMartsRun(warehouse).fill_turnover(FIVE_DAYS.days)

    with pytest.raises(MissingDaysError, match="2017-12-31"):
        DailyMartsRun(warehouse).fill_balances(FIVE_DAYS)
    with pytest.raises(MissingDaysError, match="2018-01-06"):
        build_reports(warehouse, [jan(32)])


def test_open_period_warns_when_source_balances_are_missing(warehouse, caplog):
    assert DailyMartsRun(warehouse).open_period(Period(jan(2), jan(3))) == 0
    assert "no balances for this day" in caplog.text


def test_late_posting_propagates_to_subsequent_periods(spark, warehouse):
    first_period = Period(jan(1), jan(3))
    second_period = Period(jan(4), jan(5))
    DailyMartsRun(warehouse).build(first_period)
    DailyMartsRun(warehouse).build(second_period)
    assert by_day(warehouse, "balance_out") == [100, 101, 101, 104, 104, 109]

    closed_at = datetime(2018, 1, 4)
    late_posting = posting(2, debit=9, credit=1, amount=50, loaded_at=closed_at)
    warehouse.append(POSTINGS, frame(spark, POSTINGS, [late_posting]))
    changes = restatements.apply_late_postings(warehouse, first_period, closed_at)

    assert rows(changes) == [
        (jan(2), 1, 101, 51, 101, 51),
        (jan(3), 1, 104, 54, 104, 54),
    ]
    assert by_day(warehouse, "balance_out") == [100, 101, 51, 54, 54, 59]
    assert by_day(warehouse, "run_no") == [1, 1, 3, 3, 3, 3]
    assert (
        rows(restatements.apply_late_postings(warehouse, first_period, closed_at)) == []
    )


def test_report_rerun_overwrites_only_its_period_and_lists_duplicate_keys(warehouse):
    DailyMartsRun(warehouse).build(Period(jan(1), jan(32)))
    assert build_reports(warehouse, [jan(32), jan(33)]).repeated_keys == []

    entries = [
        {"chapter": c, "ledger_account": 10000, "start_date": jan(ord(c))} for c in "АБ"
    ]
    populate_warehouse(warehouse, {CHART_OF_ACCOUNTS: entries})
    summary = build_reports(warehouse, [jan(33)])

    assert summary.repeated_keys == [(jan(1), jan(32), "10000", "А", 2)]
    assert (summary.row_count, [row.chapter for row in summary.preview]) == (
        2,
        ["А", "Б"],
    )
    assert rows(
        warehouse.read(TRIAL_BALANCE), "to_date", "chapter", "balance_out_total"
    ) == [
        (jan(31), None, 109),
        (jan(32), "А", 109),
        (jan(32), "Б", 109),
    ]


def test_rate_correction_retry_recovers_from_failure_after_load(warehouse, monkeypatch):
    DailyMartsRun(warehouse).build(Period(jan(1), jan(59)))
    build_reports(warehouse, [jan(32), jan(60)])
    rates = delivered(
        1, RATE_FEED, "data_actual_date;currency_rk;reduced_cource", "05.01.2018;1;2"
    )
    populate_warehouse(warehouse, {DELIVERY_LINES: rates})
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(daily_marts, "account_turnover", fail)
        restatements.apply_rate_corrections(warehouse, jan(32))

    changes = restatements.apply_rate_corrections(warehouse, jan(32))

    assert rows(changes, "measure", "old_value", "new_value") == [
        ("balance_out_total", 109, 114),
        ("turn_deb_total", 9, 14),
    ]
    opening_balances = rows(
        warehouse.read(TRIAL_BALANCE), "from_date", "balance_in_total"
    )
    assert opening_balances == [(jan(1), 100), (jan(32), 114)]


def test_month_close_stops_on_failure_and_resumes_from_failed_stage(
    warehouse, tmp_path, monkeypatch
):
    export_path = tmp_path / "report.csv"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(daily_marts, "daily_balances", fail)
        month_end.close_month(warehouse, jan(32), export_path)
    assert not export_path.exists()

    assert month_end.close_month(warehouse, jan(32), export_path) == [
        "balances",
        "report",
        "export",
    ]
    first_export = export_path.read_text(encoding="utf-8")
    assert first_export.endswith(";109.00000000;109.00000000\n")

    assert month_end.close_month(warehouse, jan(32), export_path)[0] == "load"
    assert export_path.read_text(encoding="utf-8") == first_export
    assert get_audit_statuses(warehouse, "month_end_close balances") == [
        "FAILED",
        "COMPLETED",
        "COMPLETED",
    ]


def test_month_close_from_start_loads_files_received_after_failure(
    warehouse, tmp_path, monkeypatch
):
    run_close = partial(
        month_end.close_month, warehouse, jan(32), tmp_path / "report.csv"
    )
    monkeypatch.setattr(daily_marts, "account_turnover", fail)
    with pytest.raises(RuntimeError):
        run_close()
    lines = "oper_date;debet_account_rk;credit_account_rk", "2018-01-09;1;9"
    populate_warehouse(warehouse, {DELIVERY_LINES: delivered(1, POSTING_FEED, *lines)})

    with pytest.raises(RuntimeError):
        run_close(from_start=True, append_postings=True)

    assert rows(warehouse.read(POSTINGS), "oper_date") == [
        (jan(day),) for day in (1, 3, 5, 9)
    ]


def read_published_marts(warehouse):
    marts = TURNOVER_MART, BALANCE_MART, TRIAL_BALANCE
    return [rows(warehouse.read(mart).drop("run_no")) for mart in marts]


def test_two_month_restatement_matches_full_rebuild_for_all_rules(
    spark, warehouse, tmp_path
):
    header = "data_actual_date;data_actual_end_date;currency_rk;reduced_cource"
    rates = "31.12.2017;31.12.2017;1;4", "05.01.2018;;1;2", "05.02.2018;06.02.2018;1;3"
    postings = [
        posting(day, debit=1, credit=2, amount=day) for day in (1, 5, 20, 36, 37, 50)
    ]
    inputs = {
        ACCOUNTS: [account(1), account(2, kind="?"), account(3, kind="?")],
        SOURCE_BALANCES: [(jan(0), key, 1, 100) for key in (1, 2, 3)],
        POSTINGS: postings,
        DELIVERY_LINES: delivered(1, RATE_FEED, header, *rates),
    }
    populate_warehouse(warehouse, inputs)
    closed_at = datetime(2018, 3, 1)
    late_postings = frame(
        spark, POSTINGS, [posting(9, debit=2, credit=9, amount=7, loaded_at=closed_at)]
    )

    def build_warehouse(name, source_root, rules):
        target = Warehouse(spark, tmp_path / name, source_root)
        for table in inputs:
            target.create(table)
        DailyMartsRun(target, **rules).build(Period(jan(1), jan(59)))
        build_reports(target, [jan(32), jan(60)])
        return target

    def assert_matches_rebuild(rate_in_force, unknown_is_passive):
        rules = {
            "rate_in_force": rate_in_force,
            "unknown_is_passive": unknown_is_passive,
        }
        restated = build_warehouse(
            f"restated-{rate_in_force}-{unknown_is_passive}", warehouse.root, rules
        )
        restatements.apply_rate_corrections(restated, jan(32))
        restated.append(POSTINGS, late_postings)
        restatements.apply_late_postings(restated, Period(jan(1), jan(31)), closed_at)
        rebuilt = build_warehouse(
            f"rebuilt-{rate_in_force}-{unknown_is_passive}", restated.root, rules
        )
        assert read_published_marts(restated) == read_published_marts(rebuilt)

    run_concurrently(
        spark,
        *[
            partial(assert_matches_rebuild, *rules)
            for rules in product((False, True), repeat=2)
        ],
    )


def test_restatement_rejects_days_with_missing_postings(warehouse):
    DailyMartsRun(warehouse).build(FIVE_DAYS)
    marts_before = read_published_marts(warehouse)
    closed_at = datetime(2018, 2, 1)
    late_posting = posting(3, debit=1, credit=8, amount=1, loaded_at=closed_at)
    populate_warehouse(warehouse, {POSTINGS: [late_posting], SOURCE_BALANCES: []})

    with pytest.raises(MissingPostingsError, match="2018-01-05"):
        DailyMartsRun(warehouse).restate_rates([jan(0), jan(5)])
    with pytest.raises(MissingPostingsError, match="2018-01-03"):
        restatements.apply_late_postings(warehouse, FIVE_DAYS, closed_at)

    assert read_published_marts(warehouse) == marts_before


def test_month_close_with_carry_forward_rejects_incomplete_prior_month(
    warehouse, tmp_path
):
    DailyMartsRun(warehouse).build(FIVE_DAYS)

    with pytest.raises(MissingDaysError, match="2018-01-31"):
        month_end.close_month(
            warehouse, jan(60), tmp_path / "report.csv", carry_forward=True
        )

    assert get_audit_statuses(warehouse, "month_end_close") == ["FAILED"]
    assert get_audit_statuses(warehouse, "month_end_close load") == []
