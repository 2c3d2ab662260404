"""End-to-end CLI tests, from synthetic files on disk to an exported trial balance."""

import pytest

from saldo import cli
from saldo.jobs.report_exchange import REPORT_COPY
from saldo.schemas import BALANCE_MART
from tests.support import jan, rows

FILES = {
    "md_account_d.csv": """\
DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE
2018-01-01;2018-12-31;1;11111840000000000001;А;2;840
2018-01-01;2018-12-31;2;22222810000000000002;П;1;810
""",
    "md_ledger_account_s.csv": "chapter;ledger_account;start_date\nА;11111;2010-01-01\n",
    "md_exchange_rate_d.csv": "data_actual_date,currency_rk,reduced_cource\n2018-01-09,2,60\n",
    "ft_balance_f.csv": "on_date;account_rk;currency_rk;balance_out\n31.12.2017;2;1;1 000,50\n",
    "ft_posting_f.csv": """\
oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount
09.01.2018;2;1;600;10
""",
    "md_currency_d.csv": "currency_rk;data_actual_date\nnot a number;2018-01-01\n",
}


@pytest.fixture
def saldo(warehouse):
    return lambda *args: cli.main(["--warehouse", warehouse.root, *map(str, args)])


def test_end_to_end_from_ingestion_to_edited_trial_balance(
    saldo, warehouse, tmp_path, capsys
):
    inbox_dir = tmp_path / "inbox"
    report_path = tmp_path / "report.csv"
    inbox_dir.mkdir()
    for name, text in FILES.items():
        (inbox_dir / name).write_text(text, encoding="cp1251")

    assert saldo("init") == saldo("receive", inbox_dir) == 0
    assert saldo("load", "detail") == cli.EXIT_FILES_REJECTED
    assert (
        saldo("marts", "2018-01-01..2018-01-31") == saldo("report", "2018-02-01") == 0
    )
    assert saldo("export", report_path) == 0

    records = [
        line.split(";")
        for line in report_path.read_text(encoding="utf-8").splitlines()[1:]
    ]
    assert [(*record[2:5], record[-1]) for record in records] == [
        ("А", "11111", "А", "600.00000000"),
        ("", "22222", "П", "1600.50000000"),
    ]

    report_path.write_bytes(
        report_path.read_bytes().replace(b"1600.50000000\n", b"1700\n")
    )
    assert saldo("import", report_path) == 0
    assert "r_balance_out_total|1600.50000000 |1700.00000000" in capsys.readouterr().out

    assert saldo("adjust", tmp_path, "turn_deb_val=turn_deb_val / 2", "--first", 1) == 0
    assert rows(warehouse.read(REPORT_COPY), "turn_deb_val") == [(0,), (300,)]

    output_path = tmp_path / "turnover"
    assert (
        saldo(
            "query",
            "account_turnover_mart",
            "period=2018-01-09",
            "--output",
            output_path,
        )
        == 0
    )
    assert rows(warehouse.spark.read.parquet(str(output_path)))[0] == (
        jan(9),
        1,
        0,
        0,
        10,
        600,
    )


def test_jobs_run_on_warehouse_initialized_from_source(
    saldo, warehouse, awkward_tables, capsys
):
    assert saldo("init", "--source", awkward_tables) == 0
    commands = [
        ["seed", "2017-12-31"],
        ["turnover", "2018-01-01", "--rate-in-force"],
        ["balances", "2018-01-01", "--unknown-is-passive"],
        ["restate-postings", "2018-01-01", "2018-02-01T00:00"],
        ["dedup-clients"],
        ["refresh-loans"],
        ["preview-reload"],
        ["compact", "dm_client"],
        ["superseded", "dm_client"],
        ["stream", "clients", awkward_tables],
        ["show", "live_client"],
        ["reconcile", "2018-01-01"],
        [
            "sql",
            "SELECT count(*) AS joined FROM live_client JOIN dm_client USING (client_rk)",
        ],
        ["audit"],
    ]

    assert [saldo(*command) for command in commands] == [0] * len(commands)

    stdout = capsys.readouterr().out
    assert "rows_seen" in stdout
    assert "|joined|" in stdout
    assert stdout.count("dm_client/write_id=") == 1
    assert set(rows(warehouse.audit.read(), "status")) == {("COMPLETED",)}
    assert set(rows(warehouse.read(BALANCE_MART), "on_date")) == {(jan(0),), (jan(1),)}


def test_lists_queries_and_rejects_unknown_names(saldo, capsys):
    assert saldo("query") == 0
    assert "f101_report: " in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query"):
        saldo("query", "nonsense")
    with pytest.raises(SystemExit, match="the query has: report_date"):
        saldo("query", "f101_report", "day=2018-01-01")
