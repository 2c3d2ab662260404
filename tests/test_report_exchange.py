"""Tests for trial balance CSV export and import. The malformed files are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from saldo.jobs import report_exchange
from saldo.jobs.file_log import read_file_log
from saldo.jobs.report_exchange import IMPORTED_REPORTS, REPORT_COPY
from saldo.operators.keys import DuplicateKeyError
from saldo.schemas import DELIVERY_LINES, TRIAL_BALANCE, TRIAL_BALANCE_FEED
from saldo.sources.report_files import Dialect
from tests.support import delivered, populate_warehouse, jan, rows, get_audit_statuses

MAX_AMOUNT = "999999999999999.99999999"
REPORT = [
    (jan(1), jan(31), None, "00123", "А", *[0] * 24),
    (jan(1), jan(31), "", "00123", "А", "-1e-8", MAX_AMOUNT),
    (jan(1), jan(31), ' ;"\n,', "20002", "П", *range(24)),
]
HEADER = "from_date;to_date;ledger_account;characteristic;turn_deb_rub"
LINE = "2016-01-01;2016-01-31;10001;А;1.5e3"


def test_export_overwrites_target_with_single_sorted_file(warehouse, tmp_path):
    populate_warehouse(warehouse, {TRIAL_BALANCE: REPORT[:2]})
    path = tmp_path / "report.csv"
    path.write_text("an earlier export\n" * 1000)

    assert report_exchange.export_report(warehouse, path) == 2

    assert path.read_text(encoding="utf-8").split("\n") == [
        ";".join(TRIAL_BALANCE.columns),
        f"2018-01-01;2018-01-31;;00123;А;-0.00000001;{MAX_AMOUNT}" + ";" * 22,
        "2018-01-01;2018-01-31;;00123;А" + ";0.00000000" * 24,
        "",
    ]


@pytest.mark.parametrize("dialect", [Dialect(), Dialect(",", byte_order_mark=True)])
def test_file_round_trip_changes_only_edited_values(warehouse, tmp_path, dialect):
    populate_warehouse(warehouse, {TRIAL_BALANCE: REPORT})
    new_values = {"balance_in_rub": F.col("balance_in_rub") + 1}

    (edit,) = report_exchange.adjust_report_via_file(
        warehouse, tmp_path, new_values, 1, dialect
    )

    expected_change = Decimal("-0.00000001"), Decimal("0.99999999")
    assert (edit.old_balance_in_rub, edit.new_balance_in_rub) == expected_change
    diff_df = report_exchange.compare_with_copy(warehouse)
    assert rows(diff_df) == [(*REPORT[1][:5], "balance_in_rub", *expected_change)]


@pytest.mark.parametrize(
    ("bad_line", "error"),
    [
        (LINE, DuplicateKeyError),
        (LINE + ";", PySparkException),
        (LINE.replace("01-31", "02-31"), PySparkException),
    ],
    ids=["repeated key", "malformed", "impossible date"],
)
def test_failed_import_leaves_report_copy_unchanged(
    warehouse, tmp_path, bad_line, error
):
    populate_warehouse(warehouse, {REPORT_COPY: REPORT})
    (tmp_path / "bad.csv").write_text(
        "\n".join([HEADER, LINE, bad_line]), encoding="utf-8"
    )

    with pytest.raises(error):
        report_exchange.import_report_file(warehouse, tmp_path / "bad.csv")

    assert warehouse.read(REPORT_COPY).count() == len(REPORT)
    assert get_audit_statuses(warehouse, REPORT_COPY.name) == ["FAILED"]


def test_delivered_reports_are_imported_atomically_per_file(warehouse):
    last_lines = [
        "2016-01-01;2016-01-31;10002;А;1,5",
        LINE,
        "01.01.2016;2016-01-31;10002;А;1",
        "2016-01-01;2016-01-31; ;А;1",
    ]
    files = [
        delivered(n, TRIAL_BALANCE_FEED, HEADER, LINE, line)
        for n, line in enumerate(last_lines)
    ]
    populate_warehouse(
        warehouse, {DELIVERY_LINES: [line for file in files for line in file]}
    )

    assert report_exchange.import_delivered_reports(warehouse) == 2

    imported = rows(
        warehouse.read(IMPORTED_REPORTS), "file_id", "ledger_account", "turn_deb_rub"
    )
    assert imported == [(0, "10001", 1500), (0, "10002", None)]
    assert rows(read_file_log(warehouse), "file_id", "error_message") == [
        (0, None),
        (1, "bad lines: 1 (repeated key)"),
        (2, "bad lines: 1 (date)"),
        (3, "bad lines: 1 (null key)"),
    ]
