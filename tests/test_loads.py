"""Tests for file ingestion, validation and loading. All data, including bad lines, is synthetic."""

import os

import pytest

from saldo.jobs import intake, loads
from saldo.jobs.file_log import FILE_LOG, read_file_log
from saldo.operators.keys import DuplicateKeyError
from saldo.schemas import (
    DELIVERY_LINES,
    OPEN_END_DATE,
    POSTING_FEED,
    POSTINGS,
    PRODUCT_FEED,
    PRODUCTS,
    SOURCE_BALANCE_FEED,
    SOURCE_BALANCES,
)
from saldo.sources.deliveries import Delivery
from tests.support import (
    delivered,
    fail,
    populate_warehouse,
    jan,
    posting,
    rows,
    get_audit_statuses,
)

BALANCE_FILES = [
    *delivered(
        1,
        SOURCE_BALANCE_FEED,
        "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT",
        "31.12.2017;1;7;1 000,5",
        "2017-12-31;1;;2",
        "",
        "2017-12-31;3;7;3",
    ),
    *delivered(
        2, SOURCE_BALANCE_FEED, "balance_out,account_rk,on_date", '"4,5",3,31.12.2017'
    ),
    *delivered(
        3,
        SOURCE_BALANCE_FEED,
        "on_date;account_rk;balance_out",
        "2017-12-31;2;99",
        "2017-12-31;2",
        "31.02.2017;2;1.204,50",
        "31.02.2017;2;1",
    ),
    *delivered(4, SOURCE_BALANCE_FEED, "on_date;account_rk;surprise", "2017-12-31;2;1"),
]
STORED_BALANCES = [(jan(0), 1, 5, 10), (jan(0), 2, 5, 20)]


def posting_file(file_id, copies):
    header = "oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount"
    return delivered(file_id, POSTING_FEED, header, *["2018-01-01;2;1;5;5"] * copies)


def test_merge_applies_accepted_files_in_order_and_is_idempotent(warehouse):
    populate_warehouse(
        warehouse, {DELIVERY_LINES: BALANCE_FILES, SOURCE_BALANCES: STORED_BALANCES}
    )
    expected = [(jan(0), 1, None, 2), (jan(0), 2, 5, 20), (jan(0), 3, 7, 4.5)]

    for rows_before in (2, 3):
        result = loads.load_feed(warehouse, SOURCE_BALANCE_FEED)
        assert result == loads.LoadResult(2, 2, 4, 2, rows_before, 3)
        assert rows(warehouse.read(SOURCE_BALANCES)) == expected


def test_merge_does_not_rewrite_unaffected_partitions(warehouse):
    populate_warehouse(
        warehouse,
        {DELIVERY_LINES: BALANCE_FILES, SOURCE_BALANCES: [(jan(-31), 1, 5, 10)]},
    )
    november_files = set(warehouse.read(SOURCE_BALANCES).inputFiles())

    result = loads.load_feed(warehouse, SOURCE_BALANCE_FEED)

    assert (result.rows_before, result.rows_after) == (1, 3)
    assert november_files < set(warehouse.read(SOURCE_BALANCES).inputFiles())


def test_bad_lines_are_quarantined_with_first_rejection_reason(warehouse):
    populate_warehouse(warehouse, {DELIVERY_LINES: BALANCE_FILES})

    assert intake.quarantine_bad_lines(warehouse, [SOURCE_BALANCE_FEED]) == 4
    assert rows(warehouse.read(intake.QUARANTINE), "file_id", "line_no", "reason") == [
        (3, 3, "malformed"),
        (3, 4, "number"),
        (3, 5, "required"),
        (4, 2, "header"),
    ]


def test_reload_skips_feed_without_files_and_truncates_on_header_only_file(warehouse):
    existing_tables = {
        POSTINGS: [posting(1, debit=1, credit=2, amount=5)],
        PRODUCTS: [(1, "a", jan(1))],
    }
    populate_warehouse(
        warehouse, {DELIVERY_LINES: posting_file(1, copies=0), **existing_tables}
    )

    results = loads.load_feeds(warehouse, [POSTING_FEED, PRODUCT_FEED], loads.reload)

    assert list(results.values()) == [(1, 0, 0, 0, 1, 0, 0), (0, 0, 0, 0, 1, 1, 0)]
    assert rows(warehouse.read(PRODUCTS)) == [(1, "a", jan(1), None)]


def test_failed_load_preserves_table_and_does_not_block_other_feeds(warehouse):
    lines = BALANCE_FILES + posting_file(9, 1)
    duplicate_rows = STORED_BALANCES * 2
    populate_warehouse(
        warehouse, {DELIVERY_LINES: lines, SOURCE_BALANCES: duplicate_rows}
    )

    def merge_with_key_check(*args):
        return loads.merge(*args, verify_key=True)

    with pytest.raises(DuplicateKeyError):
        loads.load_feeds(
            warehouse, [SOURCE_BALANCE_FEED, POSTING_FEED], merge_with_key_check
        )

    assert rows(warehouse.read(SOURCE_BALANCES)) == sorted(duplicate_rows)
    assert get_audit_statuses(warehouse, SOURCE_BALANCES.name) == ["FAILED"]
    assert warehouse.read(POSTINGS).count() == 1
    file_statuses = rows(read_file_log(warehouse), "file_id", "status")
    assert file_statuses == [*[(n, "FAILED") for n in (1, 2, 3, 4)], (9, "COMPLETED")]


def test_append_keeps_duplicate_lines_but_skips_already_loaded_files(warehouse):
    populate_warehouse(warehouse, {POSTINGS: [posting(1, debit=1, credit=2, amount=5)]})

    for lines, expected_count in [
        (posting_file(5, 2), 2),
        (posting_file(5, 2) + posting_file(4, 3), 3),
    ]:
        populate_warehouse(warehouse, {DELIVERY_LINES: lines})
        assert (
            loads.load_feed(warehouse, POSTING_FEED, loads.append).rows_processed
            == expected_count
        )

    assert rows(loads.reconcile_postings(warehouse)) == [(jan(1), 1, 5, 6, 30, 30)]


def test_file_log_persists_across_failure_and_rerun(warehouse, monkeypatch):
    populate_warehouse(warehouse, {DELIVERY_LINES: BALANCE_FILES})
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Delivery, "rows", fail)
        intake.stage_deliveries(warehouse, [SOURCE_BALANCE_FEED])

    assert intake.stage_deliveries(warehouse, [SOURCE_BALANCE_FEED]) == 2

    columns = "start_time", "file_id", "status", "rows_processed", "first_bad_line"
    assert [record[1:] for record in rows(read_file_log(warehouse), *columns)] == [
        *[(file_id, "FAILED", 0, None) for file_id in (1, 2, 3, 4)],
        (1, "COMPLETED", 2, None),
        (2, "COMPLETED", 1, None),
        (3, "FAILED", 0, 3),
        (4, "FAILED", 0, 2),
    ]
    assert warehouse.read_log(FILE_LOG).filter("status = 'IN PROGRESS'").count() == 8
    assert warehouse.read(intake.get_staging_table(SOURCE_BALANCE_FEED)).count() == 4


def test_file_ids_are_stable_and_monotonically_increasing(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_file(name, mtime):
        (inbox / name).write_text(f"{name} at {mtime}")
        os.utime(inbox / name, (mtime, mtime))

    def ingest_files():
        intake.receive_files(warehouse, inbox)
        return rows(warehouse.read(DELIVERY_LINES), "file_id", "line_text")

    assert ingest_files() == []

    write_file("c", 100)
    write_file("a", 200)
    write_file("b", 200)
    assert ingest_files() == [(1, "c at 100"), (2, "a at 200"), (3, "b at 200")]

    write_file("a", 300)
    write_file("d", 50)
    assert ingest_files() == [
        (1, "c at 100"),
        (3, "b at 200"),
        (4, "d at 50"),
        (5, "a at 300"),
    ]


def test_redelivered_file_is_not_appended_twice(warehouse, tmp_path):
    file_path = tmp_path / "inbox" / POSTING_FEED.file_name
    file_path.parent.mkdir()
    file_path.write_text("\n".join(line for *_, line in posting_file(1, copies=2)))

    for mtime in (100, 200):
        os.utime(file_path, (mtime, mtime))
        intake.receive_files(warehouse, file_path.parent)
        assert loads.load_feed(warehouse, POSTING_FEED, loads.append).rows_after == 2


def test_reload_reports_invalid_dates_before_defaulting_to_open_end_date(warehouse):
    header = "product_rk;effective_from_date;effective_to_date"
    lines = (
        "1;01.01.2018;31.02.2018",
        "2;01.01.2018;",
        "3;01.01.2018;x",
        "3;01.01.2018;2018-01-05",
    )
    existing_rows = [(1, "a", jan(1), jan(9))]
    populate_warehouse(
        warehouse,
        {
            DELIVERY_LINES: delivered(1, PRODUCT_FEED, header, *lines),
            PRODUCTS: existing_rows,
        },
    )

    assert loads.load_feed(warehouse, PRODUCT_FEED, loads.reload).dates_lost == 2

    invalid_dates = warehouse.read(loads.get_invalid_dates_table(PRODUCT_FEED))
    assert rows(invalid_dates, "line_no", "field_value", "is_final", "stored_date") == [
        (2, "31.02.2018", True, jan(9)),
        (4, "x", False, None),
    ]
    assert rows(warehouse.read(PRODUCTS))[0] == (1, None, jan(1), OPEN_END_DATE)
    details = warehouse.audit.read().first().details
    assert (
        details["invalid_effective_to_date"],
        details["empty_effective_to_date"],
    ) == ("2", "1")

    populate_warehouse(warehouse, {DELIVERY_LINES: delivered(2, PRODUCT_FEED, header)})
    loads.load_feed(warehouse, PRODUCT_FEED)
    assert rows(warehouse.read(loads.get_invalid_dates_table(PRODUCT_FEED))) == []
